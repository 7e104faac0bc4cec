from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import jobs
from starhouse.llm.specs import NEAREST_VECTORS_SQL
from starhouse.llm.top_k import BlockSizes, top_inner_products
from tests.llm.corpus import query_corpus, with_extra_columns, write_corpus
from tests.support import collect_multiset

RANDOM = np.random.default_rng(0)
VECTORS = {
    "even": RANDOM.integers(-20, 20, (900, 37)).tolist(),
    "of all lengths": (
        RANDOM.normal(0, 9, (900, 24)) * RANDOM.lognormal(size=(900, 1))
    ).tolist(),
    "full of ties": RANDOM.integers(0, 2, (600, 3)).tolist() + [[1, 1, 1]] * 300,
    "beyond doubles": (RANDOM.integers(-3, 3, (300, 9)) + 900_000_000).tolist(),
    "ragged": [RANDOM.integers(-5, 5, size % 20).tolist() for size in range(300)],
}


def make_vectors_df(spark, rows):
    vec_ids = [vec_id for vec_id, _ in rows]
    vectors = [vector for _, vector in rows]
    columns = [pa.array(vec_ids, pa.int64()), pa.array(vectors, pa.list_(pa.int64()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "vector"]))


def brute_force_top_k(queries, candidates, k: int) -> Counter:
    matches = Counter()
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        matches.update(
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(scored[:k])
        )
    return matches


@pytest.mark.parametrize("kind", VECTORS)
def test_top_k_matches_brute_force(spark, kind):
    vec_ids = np.random.default_rng(1).permutation(len(VECTORS[kind])) - 100
    rows = [
        (int(vec_id), list(map(int, vector)))
        for vec_id, vector in zip(vec_ids, VECTORS[kind])
    ]
    queries = make_vectors_df(spark, rows[::7])
    candidates = make_vectors_df(spark, rows)
    result = top_inner_products(queries, candidates, 5, blocks=BlockSizes(100, 500, 4))
    assert collect_multiset(result) == brute_force_top_k(rows[::7], rows, 5)


@pytest.mark.parametrize(("width", "k"), [(0, 1), (64, 20), (4096, 20), (64, 10_000)])
def test_components_and_matches_per_block_are_bounded(width, k):
    limits = BlockSizes()
    n_queries = 10**7
    n_candidates = 10**9
    n_query_blocks, n_candidate_blocks = limits.counts(
        n_queries, n_candidates, width, k
    )
    assert n_queries / n_query_blocks <= min(
        limits.queries, limits.components / (width + k)
    )
    assert n_candidates / n_candidate_blocks <= limits.candidates
    assert n_candidates / n_candidate_blocks * width <= limits.components


def test_vectors_wider_than_block_are_not_truncated(spark):
    rows = [(1, [1] * 50), (2, [0] * 49 + [7]), (3, [2, 2]), (4, [])]
    vectors = make_vectors_df(spark, rows)
    result = top_inner_products(vectors, vectors, 2, blocks=BlockSizes(components=10))
    assert collect_multiset(result) == brute_force_top_k(rows, rows, 2)


def test_drops_invalid_rows_and_keeps_duplicates(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [-3, -1]), (3, [0, 0])]
    invalid_rows = [(None, [9, 9]), (4, None), (5, [9, None]), (6, [2**40, 0])]
    vectors = with_extra_columns(
        make_vectors_df(spark, valid_rows + invalid_rows),
        "serial",
        "score",
        "query_block",
    )
    assert collect_multiset(
        top_inner_products(vectors, vectors, 20)
    ) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_self_matches_are_optional_and_empty_inputs_return_no_rows(spark):
    single = make_vectors_df(spark, [(1, [2])])
    empty = make_vectors_df(spark, [])
    assert collect_multiset(
        top_inner_products(single, single, 3, exclude_own=False)
    ) == {(1, 1, 1, 4): 1}
    for queries, candidates in [
        (single, single),
        (single, empty),
        (empty, single),
        (empty, empty),
    ]:
        assert top_inner_products(queries, candidates, 3).count() == 0


def test_job_matches_reference_sql(spark, medium_folder):
    result = jobs.nearest_vectors(spark, medium_folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_multiset(result) == Counter(
        query_corpus(medium_folder, NEAREST_VECTORS_SQL)
    )


def test_job_quantizes_with_floor_and_drops_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.51, 0.02]),
        (2, [nan, 1]),
        (20, [inf, 1]),
        (40, None),
    ]
    rows += [(3, [None, 1]), (4, [-inf, 1]), (5, [3e38, 1])]
    result = jobs.nearest_vectors(spark, write_corpus(tmp_path, embeddings=rows))
    assert collect_multiset(result) == {(0, 1, 1, 64 * 32 - 1): 1}
