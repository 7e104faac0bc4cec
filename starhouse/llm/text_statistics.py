"""Character, word and line statistics for text in any language with space-delimited words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    count_flags_per_segment,
    lengths_to_row_indices,
    to_struct_array,
    rolling_hashes,
)
from starhouse.llm.columns import with_struct_fields
from starhouse.llm.texts import CAPITAL, LETTER, MARK, Spans, TextBatch
from starhouse.llm.workers import apply_kernel, sanitise_text

REPEAT_NGRAM_SIZE = 5

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any five-word window that occurs twice or more",
    "n_lines": "lines with a word",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_distinct_words": "different words",
    "n_doubled_words": "words that equal the word before",
    "n_plain_words": "words that start with a letter and end with one, but for one mark",
    "n_short_words": "plain words of at most three bytes, as most function words are",
    "n_sentence_ends": "plain words that end with . ! or ?",
}

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text, replacing columns with the same names.

    All counts are 0 for null texts and texts without words. No shuffle is required.
    """
    schema = f"struct<{', '.join(f'{name}:bigint' for name in STATISTICS)}>"
    return with_struct_fields(
        docs, apply_kernel(_compute_statistics_struct, sanitise_text(text_col), schema)
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for a batch of texts."""
    batch = TextBatch(texts)
    words = batch.words
    lines = batch.lines
    char_classes = batch.kinds
    word_keys = _hash_spans_per_text(words)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, batch.offsets[:-1], dtype=np.int32).astype(
            np.int64
        )

    def count_words(mask: np.ndarray) -> np.ndarray:
        return count_flags_per_segment(mask, words.offsets)

    last_pos = _previous_char_offsets(batch, words.ends)
    trimmed_last_pos = np.where(
        char_classes[last_pos] == MARK,
        _previous_char_offsets(batch, last_pos),
        last_pos,
    )
    is_plain = char_classes[words.starts] & char_classes[trimmed_last_pos] & LETTER > 0
    return {
        "n_words": words.counts,
        "word_chars": count_chars(char_classes > 0),
        "n_symbols": count_chars(_IS_SYMBOL.take(batch.bytes)),
        "n_dup_lines": lines.counts - _count_distinct_spans(lines),
        "n_repeat_words": count_words(_repeated_ngram_mask(words, word_keys)),
        "n_lines": lines.counts,
        "n_letters": count_chars(char_classes & LETTER > 0),
        "n_capitals": count_chars(char_classes & CAPITAL > 0),
        "n_distinct_words": _count_distinct_spans(words),
        "n_doubled_words": count_words(word_keys[1:] == word_keys[:-1]),
        "n_plain_words": count_words(is_plain),
        "n_short_words": count_words(is_plain & (words.ends - words.starts <= 3)),
        "n_sentence_ends": count_words(
            is_plain & _ENDS_SENTENCE[batch.bytes[last_pos]]
        ),
    }


def _compute_statistics_struct(texts: pa.Array) -> pa.Array:
    return to_struct_array(compute_text_statistics(texts))


def _previous_char_offsets(batch: TextBatch, positions: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of the UTF-8 character that precedes each position."""
    starts = positions - 1
    while (
        continuation_indices := np.flatnonzero(batch.bytes[starts] & 0xC0 == 0x80)
    ).size:
        starts[continuation_indices] -= 1
    return starts


def _hash_spans_per_text(spans: Spans) -> np.ndarray:
    """Salt span hashes with the text index so that equal spans match only within the same text."""
    return (
        spans.hashes
        + lengths_to_row_indices(spans.counts).view(np.uint64) * GOLDEN_RATIO_64
    )


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _count_distinct_spans(spans: Spans) -> np.ndarray:
    cumulative_distinct = (
        np.maximum.accumulate(_dictionary_encode(_hash_spans_per_text(spans))) + 1
    )
    return np.diff(np.append(0, cumulative_distinct)[spans.offsets])


def _repeated_ngram_mask(words: Spans, word_keys: np.ndarray) -> np.ndarray:
    # An n-gram that crosses a text boundary mixes keys from different texts, so it is unique.
    ngram_ids = _dictionary_encode(rolling_hashes(word_keys, REPEAT_NGRAM_SIZE))
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    mask = np.zeros(len(words.hashes), bool)
    for shift in range(REPEAT_NGRAM_SIZE):
        mask[starts + shift] = True
    return mask
