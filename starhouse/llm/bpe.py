"""Byte-level byte-pair encoding and decoding with a given vocabulary of ranks.

Texts are split into pieces by a pattern. The distinct pieces of a batch are bucketed by length, and
each bucket is merged as one padded matrix. Nothing is shuffled.
"""

import base64
import os
from collections.abc import Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from starhouse.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from starhouse.llm.pair_merging import NO_TOKEN, PairTable, merge_long_piece, merge_rows
from starhouse.llm.workers import apply_kernel, sanitise_text

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The pattern that this vocabulary was trained with: contractions, words, numbers, marks, spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The longest piece, in bytes, of each bucket. A matrix costs the square of its width, so the rare
# pieces beyond the last are merged one by one, with the same result.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024, 2048)

# Larger slices share more of their pieces.
_SLICE_SIZE = 2**21


class Tokenizer:
    """Encodes and decodes columns. ``ranks`` must hold every single byte."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not capture groups")

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Read lines of a base-64 token and its rank, by default from ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def size(self) -> int:
        """The first id above all tokens, which is free to serve as a separator."""
        return len(self._tokens)

    def encode(self, text: Column | str) -> Column:
        """The token ids of a whole text, however long. Null and empty texts have none.

        No text stands for a special token. Each row is encoded by itself, so repeated rows get the
        same ids, an empty table stays empty, and other columns play no part.
        """
        return apply_kernel(
            self.encode_batch, sanitise_text(text), "array<int>", _SLICE_SIZE
        )

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for. Null if they are, or if one is null or unknown."""
        return apply_kernel(self.decode_batch, ids, "binary")

    def encode_checked(self, text: Column | str) -> Column:
        """A struct of the ``token_ids``, ``n_tokens`` and whether decoding ``round_trips``."""
        returns = "struct<token_ids:array<int>, n_tokens:bigint, round_trips:boolean>"
        return apply_kernel(
            self._checked_batch, sanitise_text(text), returns, _SLICE_SIZE
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """``encode`` for an Arrow array without nulls."""
        split = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        pieces = pa.array(
            list(chain.from_iterable(split)), pa.binary()
        ).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        first_pieces = lengths_to_offsets([len(found) for found in split])
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[first_pieces])

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """``decode`` for an Arrow array."""
        flat = ids.flatten()
        is_known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, self.size))
        tokens = self._tokens.take(pc.if_else(is_known, flat, None))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
        )

    def _checked_batch(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_batch(texts)
        return to_struct_array(
            {
                "token_ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trips": pc.equal(
                    self.decode_batch(ids), texts.cast(pa.binary())
                ),
            }
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # A piece that is a token stands for itself, whatever merging would make of it.
        whole = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        buckets = np.searchsorted(BUCKET_WIDTHS, pc.binary_length(pieces).to_numpy())
        members = [np.flatnonzero(whole != NO_TOKEN)]
        encoded = [to_list_array(whole[members[0]], np.arange(len(members[0]) + 1))]
        for bucket in np.unique(buckets[whole == NO_TOKEN]):
            members.append(np.flatnonzero((buckets == bucket) & (whole == NO_TOKEN)))
            merge = (
                self._merge_as_matrix
                if bucket < len(BUCKET_WIDTHS)
                else self._merge_singly
            )
            encoded.append(merge(pieces.take(members[-1])))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(members), kind="stable")
        )

    def _merge_as_matrix(self, pieces: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        content = np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
        ids = np.full((len(pieces), lengths.max() + 2), NO_TOKEN, np.int32)
        ids[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = self._byte_ids[
            content
        ]
        merged = merge_rows(ids, self._pairs)
        is_token = merged != NO_TOKEN
        return to_list_array(merged[is_token], lengths_to_offsets(is_token.sum(axis=1)))

    def _merge_singly(self, pieces: pa.Array) -> pa.ListArray:
        merged = [merge_long_piece(piece, self._ranks) for piece in pieces.to_pylist()]
        return pa.array(merged, pa.list_(pa.int32()))

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            token: rank for rank, token in enumerate(self._tokens.to_pylist()) if token
        }
