"""Exact top-k search by inner product, with columnar branch-and-bound.

Queries and candidates are hash-partitioned into blocks, and each task processes one block of each
(a tile). It stores the vectors in columnar layout and accumulates scores one group of dimensions at
a time. The contribution of the remaining dimensions is bounded by the product of the two residual
norms. Candidates whose upper bound is below a query's k-th best score are pruned, and the rest are
compacted (after de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.dedup import top_n_per_key
from starhouse.scratch import stage

# Below this squared norm, no inner product of two vectors overflows 64 bits.
MAX_SQUARED_NORM = 9e18

_MATCH_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = np.iinfo(np.int64).min + 1
# Maximum number of queries and candidates that a task scores in one batch.
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 64, 2048
# While more than this fraction of pairs remains, a dense matrix product beats sparse scoring.
_DENSITY_THRESHOLD = 0.05


def quantise(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it; null if non-finite or out of range."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


@dataclass(frozen=True)
class BlockSizes:
    """Limits on the queries and candidates per task, and the dimensions scored per step.

    Every vector is replicated once per block of the other side, so large blocks reduce shuffling.
    Blocks of wide vectors are capped at about ``components`` values, which bounds task memory.
    """

    queries: int = 16384
    candidates: int = 65536
    dimensions: int = 8
    components: int = 2**22

    def counts(
        self, num_queries: int, num_candidates: int, width: int, k: int
    ) -> tuple[int, int]:
        """Return the minimum numbers of query and candidate blocks that satisfy these limits."""

        def count_blocks(num_rows: int, max_rows: int, values_per_row: int) -> int:
            rows_per_block = min(max_rows, max(self.components // values_per_row, 1))
            return max(-(-num_rows // rows_per_block), 1)

        return (
            count_blocks(num_queries, self.queries, width + k),
            count_blocks(num_candidates, self.candidates, max(width, 1)),
        )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own: bool = True,
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Keys and components are integers, and scores are exact. Ties go to the smaller key, and a query
    with fewer than ``k`` candidates gets them all. With ``exclude_own``, candidates that share the
    query's key are excluded. Inputs are not deduplicated, so a duplicate query gets its results
    twice and a duplicate candidate can take two ranks. Shorter vectors are zero-padded.

    A row is skipped if its key, its vector or a component is null, or if the norm is too large
    for 64-bit scores. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, candidate_df = (
        stage(_filter_valid_vectors(df, key_col, vector_col))
        for df in (queries, candidates)
    )
    row_counts, widths = zip(
        _get_matrix_shape(query_df), _get_matrix_shape(candidate_df)
    )
    query_blocks, candidate_blocks = blocks.counts(*row_counts, max(widths), k)
    # With fewer tiles than cores, split the candidates further, which replicates only the queries.
    num_cores = query_df.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(candidate_blocks, num_cores // query_blocks)

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("serial"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table, candidate_table, k, exclude_own, blocks.dimensions
        )

    tile_cols = ["query_block", "candidate_block"]
    left = query_df.select(
        assign_block(query_blocks), explode_blocks(candidate_blocks), "*"
    )
    right = candidate_df.select(
        explode_blocks(query_blocks), assign_block(candidate_blocks), "key", "vector"
    )
    matches = (
        left.toDF(*tile_cols, *query_df.columns)
        .groupBy(*tile_cols)
        .cogroup(right.toDF(*tile_cols, "key", "vector").groupBy(*tile_cols))
        .applyInArrow(search, _MATCH_SCHEMA)
    )
    top_matches = top_n_per_key(
        matches, ["query"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(key_col).cast("bigint"), F.col(vector_col).cast("array<bigint>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_valid = F.col("key").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    valid_df = typed_df.toDF("key", "vector").filter(is_valid)
    return valid_df.withColumn("serial", F.monotonically_increasing_id())


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimensionality."""
    num_rows, width = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return num_rows, width or 0


@dataclass(frozen=True)
class _Columns:
    """Vectors in columnar layout.

    ``values[step, d, i]`` is dimension ``d`` of that step in vector ``i``, and ``rest[step, i]`` is
    an upper bound on that vector's residual norm over all later steps.
    """

    keys: np.ndarray
    values: np.ndarray
    rest: np.ndarray
    longest: float

    @classmethod
    def of(cls, table: pa.Table, num_steps: int, step_width: int) -> "_Columns":
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        matrix = np.zeros((len(table), num_steps * step_width))
        components = pc.list_flatten(table["vector"]).to_numpy()
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
        values = np.ascontiguousarray(matrix.T).reshape(
            num_steps, step_width, len(table)
        )
        squared_norms = np.einsum("sdi,sdi->si", values, values)
        # The margin ensures that the norms remain upper bounds despite rounding errors.
        suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]) * (
            1 + 1e-9
        )
        residual_norms = np.vstack([suffix_norms[1:], np.zeros(len(table))])
        return cls(
            table["key"].to_numpy(), values, residual_norms, suffix_norms.max(initial=0)
        )

    def __getitem__(self, index: slice | np.ndarray) -> "_Columns":
        return _Columns(
            self.keys[index],
            self.values[:, :, index],
            self.rest[:, index],
            self.longest,
        )

    def as_integers(self) -> "_Columns":
        return _Columns(
            self.keys, self.values.astype(np.int64), self.rest, self.longest
        )


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    exclude_own: bool,
    step_width: int,
) -> pa.Table:
    tables = query_table, candidate_table.sort_by("key")
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )
    num_steps = -(-width // step_width)
    queries, candidates = (
        _Columns.of(table, num_steps, step_width) for table in tables
    )
    # Floating point is much faster, and exact as long as all sums stay below 2**53.
    if queries.longest * candidates.longest >= 2**53:
        queries = queries.as_integers()
        candidates = candidates.as_integers()

    results = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(queries.keys), _QUERIES_AT_ONCE):
        top_k = _select_top_k(
            queries[offset : offset + _QUERIES_AT_ONCE], candidates, k, exclude_own
        )
        results.append(top_k + [[offset], [0], [0]])
    query_idx, candidate_keys, scores = np.hstack(results)
    columns = [
        query_table["serial"].to_numpy()[query_idx],
        queries.keys[query_idx],
        candidate_keys,
        scores,
    ]
    return pa.table(columns, ["query", "query_id", "vec_id", "score"])


def _select_top_k(
    queries: _Columns, candidates: _Columns, k: int, exclude_own: bool
) -> np.ndarray:
    """Return a 3-row array (query index, candidate key, score) with up to ``k`` columns per query.

    Candidates are scanned in ascending key order, in batches that double in size. Each batch is
    pruned against the score thresholds set by earlier batches, which also win any ties.
    """
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.keys), _NO_SCORE)
    start = 0
    while start < len(candidates.keys):
        end = start + min(max(start, 2 * k), _CANDIDATES_AT_ONCE)
        new_pairs = _find_pairs_above_threshold(
            thresholds, queries, candidates[start:end]
        )
        if exclude_own:
            new_pairs = new_pairs[:, queries.keys[new_pairs[0]] != new_pairs[1]]
        top_k = np.hstack([top_k, new_pairs])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k, start = top_k[:, ranks < k], end
    return top_k


def _find_pairs_above_threshold(
    thresholds: np.ndarray, queries: _Columns, candidates: _Columns
) -> np.ndarray:
    """Return the query index, candidate key and score of each pair above its query's threshold."""
    # The margin covers rounding errors in sums too large to be exact in floating point.
    min_scores = thresholds - 1e-9 * queries.longest * candidates.longest
    steps = iter(range(len(queries.values)))

    scores = np.zeros((len(queries.keys), len(candidates.keys)), queries.values.dtype)
    for step in steps:
        scores += queries.values[step].T @ candidates.values[step]
        upper_bounds = np.outer(queries.rest[step], candidates.rest[step])
        upper_bounds += scores
        active = upper_bounds >= min_scores[:, None]
        if np.count_nonzero(active) <= _DENSITY_THRESHOLD * active.size:
            break
        if not (mask := active.any(axis=0)).all():
            candidates = candidates[mask]
            scores = scores[:, mask]
            active = active[:, mask]

    query_idx, candidate_idx = np.nonzero(active)
    pair_scores = scores[query_idx, candidate_idx]
    for step in steps:
        factors = (
            queries.values[step][:, query_idx],
            candidates.values[step][:, candidate_idx],
        )
        pair_scores += np.einsum("di,di->i", *factors)
        residual_bounds = (
            queries.rest[step, query_idx] * candidates.rest[step, candidate_idx]
        )
        keep = pair_scores + residual_bounds >= min_scores[query_idx]
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        pair_scores = pair_scores[keep]

    pairs = np.stack(
        [query_idx, candidates.keys[candidate_idx], pair_scores.astype(np.int64)]
    )
    return pairs[:, pairs[2] > thresholds[query_idx]]
