"""Parse HTML pages into trees of block elements with visible text blocks as leaves.

Accepts any string, including HTML with missing or unmatched end tags and arbitrarily deep nesting.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from starhouse.llm.html.cues import BOILERPLATE_CUES, CUE_FLAGS, extract_cues

PAGE, TEXT = "#page", "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML elements, grouped by how they render.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Void elements, document-level wrappers, and formatting tags, which are often left unclosed.
_IGNORED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr body head html "
    "b big code em font i nobr s small strike strong tt u".split()
)

_TEXT_ONLY_TAGS = HEADING_TAGS | {"p"}
_PROSE_TAGS = _TEXT_ONLY_TAGS | {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "li",
    "pre",
    "td",
    "th",
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, declaration or tag without backtracking. Groups: slash, tag name, attributes.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Forest:
    """Nodes of multiple pages in document order, so each subtree is a contiguous index range.

    Parallel lists store each node's tag, parent (itself for a page root), depth, subtree end and
    cue flags. Leaves also store their text, link character count and inline tag count.
    """

    tags: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    inline_tags: list[int] = field(default_factory=list)
    pages: list[int] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        """Parse HTML pages into a forest with one tree per page."""
        forest = cls()
        for html in pages:
            _PageParser(forest).read(html)
        return forest

    def add(
        self,
        tag: str,
        parent: int,
        cues: int = 0,
        text: str = "",
        link_chars: int = 0,
        inline_tags: int = 0,
    ) -> int:
        """Append a node with no children and return its index."""
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent < node else 0)
        self.ends.append(node + 1)
        self.cues.append(cues)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.inline_tags.append(inline_tags)
        return node


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    hidden: bool


class _PageParser:
    def __init__(self, forest: Forest):
        self.forest = forest
        forest.pages.append(forest.add(PAGE, len(forest.tags)))
        self.stack = [_OpenElement(PAGE, forest.pages[-1], False, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = self.inline_tags = 0

    def read(self, html: str) -> None:
        position = int(html.startswith("\ufeff"))
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            slash, name, attributes = markup.groups()
            if not name:
                continue
            tag = name.lower()
            if tag in _BREAK_TAGS:
                self._end_text_block()
            elif slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END:
                if not attributes.endswith("/"):
                    position = _RAW_TEXT_END[tag].search(html, position).end()
            elif tag in _IGNORED_TAGS or (tag == "svg" and attributes.endswith("/")):
                self.inline_tags += 1
            else:
                self._start_tag(tag, extract_cues(attributes) if attributes else 0)
        self._text(html[position:])
        while len(self.stack) > 1:
            self._close_innermost()
        self._end_text_block()
        self.forest.ends[self.stack[0].block] = len(self.forest.tags)

    def _text(self, raw_text: str) -> None:
        current_element = self.stack[-1]
        if current_element.hidden or (not self.pieces and raw_text.isspace()):
            return
        if "&#" in raw_text:
            raw_text = _OVERLONG_REFERENCE.sub(r"&#\1", raw_text)
        self.pieces.append(unescape(raw_text))
        if current_element.in_link:
            self.link_chars += len(self.pieces[-1].strip())

    def _end_text_block(self) -> None:
        current_element = self.stack[-1]
        if current_element.hidden:
            return
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.link_chars, len(text))
                self.forest.add(
                    TEXT, current_element.block, 0, text, link_chars, self.inline_tags
                )
            self.pieces.clear()
        self.link_chars = self.inline_tags = 0

    def _start_tag(self, tag: str, cues: int) -> None:
        tags = self.forest.tags
        if tag == self.stack[-1].tag and (
            tag in _TEXT_ONLY_TAGS or tag in _IMPLIED_END_TAGS
        ):
            self._close_innermost()
        if tag in _BLOCK_TAGS and not self.stack[-1].hidden:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                parent_tag := tags[self.stack[-1].block]
            ) in _TEXT_ONLY_TAGS or parent_tag in tags_to_close:
                self._close_innermost()

        _, block, in_link, hidden = self.stack[-1]
        hidden = hidden or tag in _NON_TEXT_TAGS or bool(cues & CUE_FLAGS["hidden"])
        # Treat a standalone inline element with boilerplate cues as a block.
        is_standalone = (
            cues & BOILERPLATE_CUES
            and not self.pieces
            and tags[block] not in _PROSE_TAGS
        )
        if not hidden and (tag in _BLOCK_TAGS or is_standalone):
            self._end_text_block()
            block = self.forest.add(tag, block, cues)
        else:
            self.inline_tags += 1
        self.stack.append(_OpenElement(tag, block, in_link or tag == "a", hidden))
        self.open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _TEXT_ONLY_TAGS:
            self._end_text_block()

    def _close_innermost(self) -> str:
        tag, block, _, _ = self.stack[-1]
        if block != self.stack[-2].block:
            self._end_text_block()
            self.forest.ends[block] = len(self.forest.tags)
        self.stack.pop()
        self.open_tags[tag] -= 1
        return tag
