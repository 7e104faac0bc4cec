"""Vectorised character classification and word and line splitting for batches of texts.

Words are delimited by ASCII whitespace. Words and lines are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from starhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Character class bit flags. ASCII whitespace and UTF-8 continuation bytes have no flags set.
LETTER, CAPITAL, DIGIT, MARK = 1, 2, 4, 8

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table of character class flags, indexed by Unicode code point."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    char_classes = np.select(
        [
            is_letter & np.strings.isupper(characters),
            is_letter,
            np.strings.isdigit(characters),
        ],
        [LETTER | CAPITAL, LETTER, DIGIT],
        MARK,
    ).astype(np.uint8)
    char_classes[list(b" \t\n\v\f\r")] = 0
    return char_classes


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Spans:
    """Hashed byte ranges in a batch. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)


class TextBatch:
    """Texts concatenated into one UTF-8 byte array, each terminated by a line feed."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        # Pad the buffer so that an eight-byte read from any position stays in bounds.
        self._padded = b"\n".join([*encoded, bytes(8)])
        self.bytes = np.frombuffer(self._padded, np.uint8)[:-8]

    @cached_property
    def kinds(self) -> np.ndarray:
        """The character class flags for each byte, set only on the first byte of a character."""
        char_classes = character_kinds().take(self.bytes)
        non_ascii_positions = np.flatnonzero(self.bytes >= 0x80)
        non_ascii_bytes = self.bytes[non_ascii_positions]
        char_classes[non_ascii_positions] = 0
        decoded = code_points(non_ascii_bytes.tobytes().decode())
        char_classes[non_ascii_positions[non_ascii_bytes >= 0xC0]] = character_kinds()[
            decoded
        ]
        return char_classes

    @cached_property
    def words(self) -> Spans:
        """The spans of all words in the batch."""
        in_word = (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    @cached_property
    def lines(self) -> Spans:
        """The spans of all non-blank lines. Only a line feed terminates a line."""
        ends = np.flatnonzero(self.bytes == 0x0A)
        starts = np.append(0, ends + 1)
        has_word = np.diff(np.searchsorted(self.words.starts, starts)) > 0
        return self._spans(starts[:-1][has_word], ends[has_word])

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Hash byte ranges in eight-byte chunks, salting each with its distance from the end."""
        chunk_counts = (ends - starts + 7) >> 3
        positions = concat_ranges(starts, chunk_counts, 8)
        remaining = np.repeat(ends, chunk_counts) - positions
        uint64_view = np.ndarray(len(self.bytes), "<u8", self._padded, strides=(1,))
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        salted = mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)
        hashes = np.diff(
            np.cumsum(salted)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
        )
        return Spans(starts, ends, hashes, np.searchsorted(starts, self.offsets))
