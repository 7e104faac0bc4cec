"""Vectorised byte-pair encoding (BPE) merges over pieces stored as rows of padded matrices.

A token's id is its rank, so the rank of a pair is also the id of the token that it merges into.
"""

import heapq
from collections.abc import Mapping

import numpy as np

from starhouse.llm.arrays import GOLDEN_RATIO_64

# Sentinel used as matrix padding and as the rank of pairs that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max

_EMPTY_SLOT = -1


class PairTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token's id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(2**self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(2**self._bits, NO_TOKEN, np.int32)

        keys = left << 32 | right
        slots = self._home_slots(keys)
        while keys.size:
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_TOKEN`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home_slots(keys)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while collisions.size:
            slots[collisions] = self._next(slots[collisions])
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != _EMPTY_SLOT)
            ]
        return self._ranks[slots].reshape(left.shape)

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def merge_rows(ids: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Apply all BPE merges to each row. Input and output rows begin and end with ``NO_TOKEN``.

    Each pass merges the leftmost lowest-ranked pair in every row and shrinks the matrix by one
    column. Rows with nothing left to merge are excluded from later passes.
    """
    merged_rows = np.full_like(ids, NO_TOKEN)
    source_rows = np.arange(len(ids))
    ranks = pair_table.ranks(ids[:, :-1], ids[:, 1:])
    while True:
        merge_pos = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
        active = merged_ids != NO_TOKEN
        if not active.all():
            merged_rows[source_rows[~active], : ids.shape[1]] = ids[~active]
            source_rows = source_rows[active]
            ids = ids[active]
            ranks = ranks[active]
            merge_pos = merge_pos[active]
            merged_ids = merged_ids[active]
        if not source_rows.size:
            return merged_rows

        rows = np.arange(len(merge_pos))
        prefix_mask = np.arange(ranks.shape[1]) < merge_pos[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        ids[rows, merge_pos] = merged_ids
        ranks[rows, merge_pos - 1] = pair_table.ranks(
            ids[rows, merge_pos - 1], merged_ids
        )
        ranks[rows, merge_pos] = pair_table.ranks(merged_ids, ids[rows, merge_pos + 1])


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge one piece in the same order as ``merge_rows``, using a heap to avoid repeated scans."""
    end_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_end = {start + 1: start for start in range(len(piece))}
    merge_heap: list[tuple[int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, end))

    for boundary in range(1, len(piece)):
        push_candidate(boundary)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        boundary = end_by_start.get(start)
        if end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]
