"""Shingle sets, MinHash signatures and odd sketches for near-duplicate detection.

An odd sketch is a bitmap in which each MinHash sample flips one bit (Mitzenmacher, Pagh and Pham,
"Efficient Estimation for High Similarities using Odd Sketches", 2014). Samples that two sets share
cancel in the XOR of their sketches, so its population count depends only on those that differ.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    to_struct_array,
    value_counts,
    rolling_hashes,
)
from starhouse.llm.texts import TextBatch
from starhouse.llm.workers import apply_kernel, sanitise_text

_SKETCH_TYPE = (
    "struct<size:bigint, digest:binary, buckets:array<bigint>, sketch:array<bigint>>"
)
# Bytes of text per slice, small enough that the shingles stay in CPU cache across all permutations.
_SLICE_SIZE = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and LSH parameters for candidate generation.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. For a pair exactly at the threshold, ``miss_rate`` bounds
    both the probability of sharing no band of ``band_samples`` samples and that of failing the
    sketch filter. Both false negative rates fall steeply above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    samples: int = 512
    band_samples: int = 6
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError("percent, miss_rate or shingle_words is out of range")
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a positive multiple of 64")
        if self.bands * self.band_samples > self.samples:
            raise ValueError(
                f"{self.bands} bands need more samples or a lower band_samples"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_rate``."""
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_samples
        return (
            math.ceil(math.log(self.miss_rate, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    @cached_property
    def max_distance(self) -> int:
        """The Hamming distance that near-duplicates exceed with probability at most ``miss_rate``.

        The number of differing samples is binomial, and each flips two random bits of the XOR.
        """
        set_bit_ratio = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def apply_bit_flip(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_ratio), 1) + np.roll(
                pmf * set_bit_ratio, -1
            )

        match_prob = self.percent / 100
        pmf = np.append(1.0, np.zeros(self.sketch_bits))
        for _ in range(self.samples):
            pmf = match_prob * pmf + (1 - match_prob) * apply_bit_flip(
                apply_bit_flip(pmf)
            )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate))

    def shingles(self, text: Column | str) -> Column:
        """Return the distinct shingles of a text as 64-bit hashes.

        ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields a single
        shingle containing all of them. Null texts and texts without words yield no shingles.
        """
        return apply_kernel(self._shingle_lists, sanitise_text(text), "array<bigint>")

    def sketch(self, text: Column | str) -> Column:
        """Summarise a text's shingles as ``size``, ``digest``, LSH ``buckets`` and ``sketch``."""
        return apply_kernel(
            self._sketches, sanitise_text(text), _SKETCH_TYPE, _SLICE_SIZE
        )

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance between two sketches."""
        word_indices = range(self.sketch_bits // 64)
        return sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in word_indices)

    def estimate(self, distance: Column) -> Column:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = F.greatest(1 - 2 * distance / self.sketch_bits, F.lit(1e-9))
        return F.greatest(
            1 + self.sketch_bits / (4 * self.samples) * F.log(parity_bias), F.lit(0.0)
        )

    def is_plausible(self, left: Column, right: Column) -> Column:
        """Check whether two structs of ``size`` and ``sketch`` are near-duplicate candidates."""
        sizes = left["size"], right["size"]
        similarity = self.estimate(self.distance(left["sketch"], right["sketch"]))
        return (100 * F.least(*sizes) >= self.percent * F.greatest(*sizes)) & (
            similarity >= self.estimate(F.lit(self.max_distance))
        )

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = F.size(F.array_intersect(left, right)).cast("bigint")
        return self.suffices(
            intersection_size, F.size(left).cast("bigint") + F.size(right)
        )

    def suffices(self, intersection_size: Column, size_sum: Column) -> Column:
        """Check the Jaccard threshold given the intersection size and the sum of both set sizes."""
        return (100 + self.percent) * intersection_size >= self.percent * size_sum

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TextBatch(pc.ascii_lower(texts)).words
        # Zero-pad each text so that shingles never span two texts and short texts fill a window.
        starts = lengths_to_offsets(words.counts + self.shingle_words - 1)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes
        windows = rolling_hashes(padded_hashes, self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sets = [
            value_counts(windows[start : start + count])[0]
            for start, count in zip(starts, counts)
        ]
        return np.concatenate(sets), lengths_to_offsets(
            [len(shingles) for shingles in sets]
        )

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self._shingle_sets(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    def _min_hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature, hashing every minimum with its permutation id."""
        permutation_ids = np.arange(self.samples, dtype=np.uint64)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty_rows]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_values = np.empty((self.samples, len(non_empty_rows)), np.uint32)
        # The values are already hashed, so an odd multiplier is a sufficiently random permutation.
        for row, multiplier in zip(
            min_values, mix64(permutation_ids).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        signatures[non_empty_rows] = min_values.T
        return mix64(signatures | permutation_ids << 32)

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self._shingle_sets(texts)
        signatures = self._min_hashes(shingles, offsets)
        n_texts = len(signatures)
        n_bits = self.sketch_bits

        banded = signatures[:, : self.bands * self.band_samples].reshape(
            n_texts, self.bands, -1
        )
        bit_indices = (signatures % n_bits).view(np.int64) + n_bits * np.arange(
            n_texts
        )[:, None]
        is_odd = (
            np.bincount(bit_indices.ravel(), minlength=n_texts * n_bits).astype(
                np.uint8
            )
            & 1
        )
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        return to_struct_array(
            {
                "size": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "buckets": matrix_to_list_array(banded.sum(axis=2).view(np.int64)),
                "sketch": matrix_to_list_array(
                    np.packbits(is_odd).view(np.int64).reshape(n_texts, -1)
                ),
            }
        )
