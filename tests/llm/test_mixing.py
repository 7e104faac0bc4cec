from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from starhouse.llm import jobs
from starhouse.llm.mixing import Mixture, mix_documents, named_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    uses_python_udf,
    with_extra_columns,
    split_words,
    write_corpus,
)
from tests.support import collect_multiset, make_df, settings

DOC_SIZE_SCHEMA = "doc_id bigint, source string, tokens bigint"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while len(targets) < len(sizes):
        uncapped = [source for source in sizes if source not in targets]
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = [
            source for source in uncapped if rate * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {source: rate * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in over_cap}
    return targets


def test_job_meets_redistributed_targets_to_nearest_word(spark, tmp_path):
    rng = Random(5)
    sources = (
        ["hot"] * 150
        + ["Z"] * 30
        + ["a"] * 2
        + ["é"] * 13
        + ["\U0001f600"] * 25
        + ["～"]
    )
    texts = [(prose(rng, rng.randint(1, 90)), source) for source in sources]
    texts += [(text, None) for text in EDGE_CASE_TEXTS] + [
        ("", "wordless"),
        ("w " * 9000, "hot"),
    ]
    rows = [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]
    rows += [(0, "a b c", None, "same")] * 900 + [(None, "a b", None, "hot")] * 3
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix_plan = jobs.source_mix(spark, write_corpus(tmp_path, documents=rows))
    assert not uses_python_udf(mix_plan)

    expected_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    ]
    assert collect_multiset(mix_plan.select("doc_id", "size", "source")) == Counter(
        expected_sizes
    )
    rows_by_source = defaultdict(list)
    for row in mix_plan.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = [*sorted(filter(None, sizes)), None]
    targets = compute_expected_targets(
        sizes, {name: 1 + i % 3 for i, name in enumerate(sorted_sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=0.5001
        )
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(int(min(epochs)) + 1, 3)
        assert sum(count % 1 > 0 for count in epochs) <= 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_df(
        spark,
        DOC_SIZE_SCHEMA,
        [(doc_id, "ab"[doc_id % 2], 1 + doc_id % 7) for doc_id in range(400)],
    )

    def collect_allocations(df, seed: int) -> Counter:
        mixture = Mixture(named_weights({"a": 1, "b": 3}), seed=seed)
        return collect_multiset(
            plan_mix(df, mixture, F.col("tokens")).select("doc_id", "taken")
        )

    baseline = collect_allocations(docs, 0)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_allocations(docs.repartition(5), 0) == baseline
    assert collect_allocations(docs, 1) != baseline


def test_plan_skips_unweighted_sources_and_invalid_sizes_and_respects_max_epochs(spark):
    rows = [(1, "a", 10), (2, "other", 500), (3, None, 7), (4, "a", None), (5, "a", -3)]
    docs = with_extra_columns(
        make_df(spark, DOC_SIZE_SCHEMA, rows), "taken", "origin", "serial", "epochs"
    )
    mix_plan = plan_mix(
        docs, Mixture(named_weights({"a": 1, None: 5}), max_epochs=2), F.col("tokens")
    )
    assert dict(mix_plan.select("doc_id", "taken").collect()) == {
        1: 20,
        2: 0,
        3: 14,
        4: 0,
        5: 0,
    }
    assert collect_multiset(mix_plan.select("origin", "`a.b`")) == {
        ("origin", "a.b"): 5
    }


def test_upsamples_documents_and_truncates_last_copy_to_budget(spark):
    rows = [
        (1, " one\ttwo\nthree  four ", "x", "a"),
        (2, "w " * 6, "y", "b"),
        (3, None, "z", "a"),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "size", "others", "words_left"
    )
    mixed = mix_documents(docs, Mixture(named_weights({"a": 1})))
    assert mixed.dtypes == docs.dtypes and not uses_python_udf(mixed)
    assert collect_multiset(mixed.select("doc_id", "text", "lang", "size")) == {
        (1, rows[0][1], "x", "size"): 2,
        (1, " one\ttwo", "x", "size"): 1,
    }


def test_truncates_long_text_at_large_word_offset(spark):
    docs = make_documents_df(spark, [(1, "word " * 300_000, None, "a")])
    mixed = mix_documents(docs, Mixture(named_weights({"a": 1}), scale=0.9))
    assert [len(split_words(row.text)) for row in mixed.collect()] == [270_000]


def test_job_returns_no_rows_for_empty_input(spark, tmp_path):
    assert jobs.source_mix(spark, write_corpus(tmp_path)).count() == 0
