"""Extract a page's main text by scoring nodes with boosted trees, then selecting them jointly.

A node's score is the log odds that it contains main text. Classifying nodes independently could
keep a paragraph of a dropped sidebar, or drop the wrapper of a kept article. Instead, the extractor
selects the set of nodes with the highest total score that includes each selected node's ancestors.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.html.boosting import BoostedTrees
from starhouse.llm.html.features import node_features, subtree_sums
from starhouse.llm.html.layouts import generate_example_pages
from starhouse.llm.html.tree import Forest
from starhouse.llm.workers import apply_kernel, sanitise_text

MAX_TRAINING_PAGES = 4000


@dataclass(frozen=True)
class Extractor:
    """A trained model that extracts the main text from HTML pages."""

    model: BoostedTrees

    @classmethod
    def fit(cls, examples: Iterable[tuple[str, str]]) -> "Extractor":
        """Train on one or more (HTML, main text) pairs. The main text has one line per block."""
        pages, main_texts = zip(*examples)
        forest = Forest.parse(pages)
        is_main = np.zeros(len(forest.tags), bool)
        for root, main_text in zip(forest.pages, main_texts):
            span, main_lines = slice(root, forest.ends[root]), set(
                main_text.split("\n")
            ) - {""}
            is_main[span] = [text in main_lines for text in forest.texts[span]]
        contains_main = subtree_sums(is_main, np.array(forest.ends)) > 0
        return cls(BoostedTrees.fit(node_features(forest), contains_main))

    def main_text(self, html: Column | str) -> Column:
        """Extract the article text from a full page, removing markup and boilerplate.

        Character references are decoded, whitespace within a block collapses to one space, and
        blocks are joined by newlines in document order; ``<br>`` ends a block. Null input and pages
        without main text give an empty string. A node whose total score is exactly 0 is dropped.

        Pages are processed independently, regardless of length or depth, so duplicate rows get the
        same text, an empty table stays empty, and other columns have no effect.
        """
        return apply_kernel(self._main_texts, sanitise_text(html), "string")

    def extract(self, pages: Iterable[str]) -> list[str]:
        """Extract the main text from a batch of pages. See ``main_text``."""
        forest = Forest.parse(pages)
        if not forest.pages:
            return []
        keep_mask = select_best_subtrees(
            forest.parents, self.model.log_odds(node_features(forest)).tolist()
        )
        page_spans = (slice(root, forest.ends[root]) for root in forest.pages)
        return [
            "\n".join(filter(None, compress(forest.texts[span], keep_mask[span])))
            for span in page_spans
        ]

    def _main_texts(self, pages: pa.Array) -> pa.Array:
        return pa.array(self.extract(pages.to_pylist()), pa.string())


def select_best_subtrees(parents: list[int], scores: list[float]) -> list[bool]:
    """Return the node mask that maximises the total score while keeping each kept node's parent.

    Parents must precede their children, and a root is its own parent.
    """
    subtree_scores = list(scores)
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def fit_extractor(
    labelled_df: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    max_pages: int = MAX_TRAINING_PAGES,
) -> Extractor:
    """Train on a hash-based sample of at most ``max_pages`` rows with both columns non-null."""
    examples_df = labelled_df.select(html_col, text_col).toDF("html", "text").dropna()
    sample_rows = examples_df.orderBy(F.xxhash64("html", "text")).take(max_pages)
    if not sample_rows:
        raise ValueError("there is no annotated page to learn from")
    return Extractor.fit(sample_rows)


@cache
def default_extractor() -> Extractor:
    """Return a model trained on synthetic layouts. Training is deterministic and takes seconds."""
    return Extractor.fit(generate_example_pages(MAX_TRAINING_PAGES))
