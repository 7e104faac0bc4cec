from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from starhouse.llm import jobs, lookups, near_duplicates
from starhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starhouse.llm.odd_sketches import SimilarityConfig
from starhouse.llm.specs import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    query_corpus,
    with_extra_columns,
    split_words,
)
from tests.support import collect_multiset, make_df, get_physical_plan, settings


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def group_by_brute_force(texts: list[str | None]) -> Counter:
    shingles = [shingle_set(text) for text in texts]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([groups[left], groups[right]])
            groups = [low if group == high else group for group in groups]
    return Counter(
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    )


def make_numbered_words(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, start + count))


def make_edge_case_texts() -> list[str | None]:
    rng = Random(1)
    # With 45 shingles per text, a 5-word shift gives a Jaccard similarity of exactly 0.8,
    # and a 6-word shift falls just below the threshold.
    chain = [make_numbered_words("c", start, 49) for start in range(0, 100, 5)]
    broken_chain = [make_numbered_words("b", start, 49) for start in range(0, 60, 6)]
    shared_prefix = make_numbered_words("p", 0, 60)
    prefixed_texts = [
        f"{shared_prefix} {make_numbered_words(f'own{i}_', 0, i % 30)}"
        for i in range(90)
    ]
    revisions = [make_numbered_words("d", 0, 80).split()]
    for step in range(120):
        revision = list(rng.choice(revisions))
        for _ in range(rng.choice([1, 1, 2, 3])):
            revision[rng.randrange(80)] = f"edit{step}"
        revisions.append(revision)
    # The template itself is not in the corpus, so variants match only if their edits overlap.
    edits = [set(rng.sample(range(100), rng.choice([2, 2, 3]))) for _ in range(150)]
    variants = [
        " ".join(
            f"v{i}_{pos}" if pos in edited_positions else f"t{pos}"
            for pos in range(100)
        )
        for i, edited_positions in enumerate(edits)
    ]
    long_pair = [make_numbered_words("l", start, 120_000) for start in (0, 9000)]
    prefix_only_match = (
        make_numbered_words("l", 0, 3000) + " " + make_numbered_words("m", 0, 3000)
    )
    texts = [
        *chain,
        *broken_chain,
        *prefixed_texts,
        *map(" ".join, revisions),
        *long_pair,
        prefix_only_match,
    ]
    texts += variants + EDGE_CASE_TEXTS * 2 + chain[:1] * 150
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    texts = make_edge_case_texts()
    docs = with_extra_columns(
        make_documents_df(spark, enumerate(texts)), "size", "node", "kept", "document"
    )
    assert collect_multiset(near_duplicate_groups(docs)) == group_by_brute_force(texts)


def test_job_matches_reference_sql(spark, medium_folder):
    result = jobs.near_duplicates(spark, medium_folder)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_multiset(result) == Counter(
        query_corpus(medium_folder, NEAR_DUPLICATE_GROUPS_SQL)
    )


DUPLICATE_KEY_ROWS = [
    (5, "a b"),
    (5, "a b"),
    (5, "c"),
    (3, "C"),
    (None, "A B"),
    (None, "d"),
    (7, None),
]


def test_rows_with_null_or_duplicate_keys_are_grouped_by_text(spark):
    assert collect_multiset(
        near_duplicate_groups(make_documents_df(spark, DUPLICATE_KEY_ROWS))
    ) == {
        (5, 1, 5, True): 2,
        (5, 1, 3, False): 1,
        (3, 1, 3, True): 1,
        (None, 1, 5, False): 1,
        (None, 1, None, True): 1,
        (7, 0, 7, True): 1,
    }


@pytest.mark.parametrize("few_keys", [0, 100])
def test_deduplication_keeps_one_complete_row_per_group(spark, monkeypatch, few_keys):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", few_keys)
    docs = with_extra_columns(
        make_documents_df(spark, [*DUPLICATE_KEY_ROWS, (8, None), (9, "")]), "leader"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated.select("doc_id", "text", "leader")) == Counter(
        (doc_id, text, "leader")
        for doc_id, text in [
            (5, "a b"),
            (3, "C"),
            (None, "d"),
            (7, None),
            (8, None),
            (9, ""),
        ]
    )


def test_deduplication_avoids_shuffling_texts_when_duplicates_are_few(spark):
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, enumerate(["a b", "A B", "c"]))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2]
    final_plan = get_physical_plan(deduplicated).partition("== Initial Plan ==")[0]
    assert "LeftAnti" in final_plan and "ShuffleQueryStage" not in final_plan


def test_returns_no_groups_for_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("shift", [0, 5, 25, 50])
def test_odd_sketches_estimate_high_jaccard_similarity(spark, shift):
    config = SimilarityConfig(shingle_words=1)
    pairs = [
        (
            make_numbered_words(f"s{pair_id}_", 0, 450),
            make_numbered_words(f"s{pair_id}_", shift, 450),
        )
        for pair_id in range(200)
    ]
    sketches = make_df(spark, "a string, b string", pairs).select(
        config.sketch("a").alias("a"), config.sketch("b").alias("b")
    )
    error = config.estimate(config.distance(F.col("a.sketch"), F.col("b.sketch")))
    error -= (450 - shift) / (450 + shift)
    is_candidate = config.is_plausible(F.col("a"), F.col("b"))
    is_candidate &= F.arrays_overlap("a.buckets", "b.buckets")
    bias, stddev, all_are_candidates = sketches.agg(
        F.avg(error), F.stddev(error), F.every(is_candidate)
    ).first()
    assert abs(bias) < 0.006 and stddev < 0.025 and all_are_candidates


def test_rejects_config_that_cannot_meet_false_negative_rate():
    assert (1 - 0.8**6) ** SimilarityConfig().bands < 1e-6
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(percent=50)
    assert SimilarityConfig(percent=100).max_distance == 0
