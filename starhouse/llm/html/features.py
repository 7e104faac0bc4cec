"""Model features describing each node's subtree, attributes, ancestors, siblings and position.

Features use only the length of a text, never its content, so they are language-independent.
"""

import numpy as np

from starhouse.llm.arrays import lengths_to_offsets
from starhouse.llm.html.cues import BOILERPLATE_CUES, CUE_FLAGS
from starhouse.llm.html.tree import HEADING_TAGS, PAGE, TEXT, Forest

_TAGS_BY_KIND = {
    "page": {PAGE},
    "text": {TEXT},
    "prose": {"p", "blockquote", "pre", "figure", "figcaption"},
    "title": {"h1"},
    "heading": HEADING_TAGS - {"h1"},
    "list": {"ul", "ol", "dl", "li", "dd", "dt"},
    "table": {"table", "caption", "tr", "td", "th"},
    "article": {"article"},
    "main": {"main"},
    "header": {"header", "hgroup"},
    "form": {"form"},
    "margin": {"nav", "menu", "aside", "footer", "dialog", "search"},
}
_KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(_TAGS_BY_KIND)}
_TAG_TO_KIND_ID = {
    tag: _KIND_IDS[kind] for kind, tags in _TAGS_BY_KIND.items() for tag in tags
}

# Sentinel distance for nodes with no matching ancestor.
_MAX_DISTANCE = 99


def subtree_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node and its descendants."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[ends] - prefix_sums[:-1]


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    parents, ends, depths, cues = map(
        np.array, (forest.parents, forest.ends, forest.depths, forest.cues)
    )
    nodes = np.arange(len(parents))
    kinds = np.array([_TAG_TO_KIND_ID.get(tag, -1) for tag in forest.tags])
    is_kind = {kind: kinds == kind_id for kind, kind_id in _KIND_IDS.items()}

    def sum_subtree(values: np.ndarray | list[int]) -> np.ndarray:
        return subtree_sums(values, ends)

    def find_ancestor(mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, or else its page root."""
        ancestors = np.where(mask, nodes, parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def distance_to_ancestor(mask: np.ndarray) -> np.ndarray:
        ancestors = find_ancestor(mask)
        return np.where(
            mask[ancestors],
            np.minimum(depths - depths[ancestors], _MAX_DISTANCE - 1),
            _MAX_DISTANCE,
        )

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parents, values * ~is_kind["page"], len(nodes))

    roots = find_ancestor(is_kind["page"])
    own_chars = np.array([len(text) for text in forest.texts])
    own_prose_chars = own_chars - forest.link_chars
    chars = sum_subtree(own_chars)
    prose_chars = sum_subtree(own_prose_chars)
    block_counts = sum_subtree(is_kind["text"])
    link_density = (chars - prose_chars) / np.maximum(chars, 1)
    page_share = prose_chars / np.maximum(prose_chars[roots], 1)
    elements = np.where(is_kind["text"], parents, nodes)

    has_boilerplate_cue = (
        is_kind["margin"] | is_kind["form"] | (cues & BOILERPLATE_CUES > 0)
    )
    is_header = is_kind["header"] | (cues & CUE_FLAGS["header"] > 0)
    is_content = (
        is_kind["article"]
        | is_kind["main"]
        | ((cues & CUE_FLAGS["content"] > 0) & ~has_boilerplate_cue & ~is_header)
    )
    title_counts = sum_subtree(is_kind["title"])
    # An element that looks like boilerplate but contains the title is more likely a page wrapper.
    is_boilerplate = has_boilerplate_cue & (title_counts == 0)
    boilerplate_distance = distance_to_ancestor(is_boilerplate)
    content_distance = distance_to_ancestor(is_content)
    boilerplate_ancestors = find_ancestor(has_boilerplate_cue)

    # The article body is usually the element with the most non-boilerplate prose within two levels.
    clean_prose_chars = own_prose_chars * (boilerplate_distance == _MAX_DISTANCE)
    body_scores = sum_children(clean_prose_chars + sum_children(clean_prose_chars))
    max_body_scores = np.zeros(len(nodes))
    np.maximum.at(max_body_scores, roots, body_scores)
    is_body = (body_scores == max_body_scores[roots]) & (body_scores > 0)
    ancestors_with_body = find_ancestor(sum_subtree(is_body) > 0)
    ancestors_with_title = find_ancestor(title_counts > 0)
    # A node's branch is the subtree that connects it to the path from the page root to that body.
    branch_roots = find_ancestor(
        (ancestors_with_body == parents) | (ancestors_with_body == nodes)
    )
    sibling_counts = sum_children(np.ones(len(nodes)))[parents]
    _, sibling_groups = np.unique(
        parents * (len(_KIND_IDS) + 1) + kinds, return_inverse=True
    )

    def sum_preceding_on_page(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[roots]

    features = [
        is_kind["text"],
        *(mask[elements] for kind, mask in is_kind.items() if kind != "text"),
        *(cues[elements] & CUE_FLAGS[cue] > 0 for cue in ("content", "header")),
        # Subtree features.
        chars,
        block_counts,
        prose_chars / np.maximum(block_counts, 1),
        chars / (ends - nodes + sum_subtree(forest.inline_tags)),
        link_density,
        page_share,
        sum_subtree(clean_prose_chars) / np.maximum(prose_chars, 1),
        title_counts,
        sum_subtree(is_content),
        # Ancestor features.
        depths,
        boilerplate_distance,
        content_distance,
        boilerplate_distance - content_distance,
        distance_to_ancestor(has_boilerplate_cue),
        distance_to_ancestor(is_header),
        distance_to_ancestor(is_kind["article"]),
        distance_to_ancestor(is_kind["margin"]),
        distance_to_ancestor(cues & CUE_FLAGS["comment"] > 0),
        page_share[boilerplate_ancestors],
        sum_subtree(is_kind["article"] | is_kind["main"])[boilerplate_ancestors],
        link_density[parents[elements]],
        page_share[parents[elements]],
        # Sibling features.
        sibling_counts[elements],
        np.bincount(sibling_groups)[sibling_groups[elements]],
        sum_children(is_kind["title"])[parents[elements]],
        (chars / np.maximum(chars[parents], 1))[elements],
        (chars[parents] / np.maximum(sibling_counts, 1))[elements],
        (sum_children(is_kind["prose"])[parents] / np.maximum(sibling_counts, 1))[
            elements
        ],
        # Page position features.
        depths - depths[ancestors_with_title],
        depths[ancestors_with_title],
        depths - depths[ancestors_with_body],
        depths[ancestors_with_body],
        distance_to_ancestor(is_body),
        link_density[branch_roots],
        title_counts[branch_roots],
        block_counts[branch_roots],
        sum_preceding_on_page(is_kind["title"]),
        title_counts[roots] - sum_preceding_on_page(is_kind["title"]),
        sum_preceding_on_page(is_body),
        sum_preceding_on_page(own_prose_chars) / np.maximum(prose_chars[roots], 1),
        sum_subtree(is_content & (boilerplate_distance == _MAX_DISTANCE))[roots],
        sum_subtree(is_kind["article"] & (boilerplate_distance == _MAX_DISTANCE))[
            roots
        ],
    ]
    return np.array(features, np.float32)
