from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import jobs, lookups
from starhouse.llm.quality_classifier import (
    fit_discriminant,
    join_labels,
    build_training_examples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    read_corpus_rows,
    with_extra_columns,
    write_corpus,
)
from tests.support import collect_multiset, make_df


def make_examples_df(spark, features, labels):
    table = pa.table(
        [
            pa.array(list(features), pa.list_(pa.float64())),
            pa.array(labels, pa.int32()),
        ],
        ["features", "label"],
    )
    return spark.createDataFrame(table)


def test_scores_match_qda_formula_and_separate_classes_with_equal_means(spark):
    rng = np.random.default_rng(0)
    positives = rng.normal(0, 0.3, (300, 3))
    negatives = rng.normal(0, 3, (100, 3))
    features = np.vstack([positives, negatives]) @ rng.normal(size=(3, 3))
    labels = np.repeat([1, 0], [300, 100])
    examples = make_examples_df(spark, features, labels)
    model = fit_discriminant(examples, pooling=0.02, shrinkage=0.01, width=3)
    scores = examples.select(model.score("features")).toArrow()[0].to_numpy()

    class_covariances = [
        np.cov(features[labels == label].T, bias=True) for label in (0, 1)
    ]
    pooled_covariance = 0.25 * class_covariances[0] + 0.75 * class_covariances[1]

    def density(label: int) -> np.ndarray:
        covariance = 0.99 * (0.98 * class_covariances[label] + 0.02 * pooled_covariance)
        covariance += np.diag(0.01 * np.diag(pooled_covariance) + 1e-4)
        centered = features - features[labels == label].mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        return np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(covariance))

    assert scores == pytest.approx(
        301 * density(1) / (301 * density(1) + 101 * density(0))
    )
    assert np.mean((scores > 0.5) == labels) > 0.95


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, None], 1 / 3), ([0, 1], 0.5)]
)
def test_score_equals_smoothed_prior_with_insufficient_or_identical_examples(
    spark, labels, score
):
    model = fit_discriminant(
        make_examples_df(spark, [[1.0, 2.0]] * len(labels), labels), width=2
    )
    unseen = make_examples_df(spark, [[5.0, 5.0]], [None])
    assert unseen.select(model.score("features")).first()[0] == pytest.approx(score)


def test_join_labels_deduplicates_and_drops_conflicting_or_invalid_labels(spark):
    rows = [(doc_id, f"f{doc_id}") for doc_id in [1, 2, 3, None]]
    features = with_extra_columns(
        make_df(spark, "id bigint, features string", rows), "label"
    )
    label_rows = [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, 7), (None, 1), (4, 0)]
    labels = with_extra_columns(
        make_df(spark, "id bigint, mark int", label_rows), "features"
    )
    assert collect_multiset(join_labels(features, labels, "id", "mark")) == {
        ("f1", 1): 1
    }


@pytest.mark.parametrize("few_keys", [0, 100])
def test_training_examples_match_with_and_without_broadcast(
    spark, monkeypatch, few_keys
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", few_keys)
    rows = [(1, "a"), (1, "a"), (2, "a b"), (3, None), (4, "a b c d"), (None, "a b c")]
    docs = with_extra_columns(
        make_df(spark, "id bigint, text string", rows), "label", "features"
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (None, 1), (5, 0)]
    examples = build_training_examples(
        docs, make_df(spark, "id bigint, mark int", label_rows), "id", "mark"
    )
    word_counts_and_labels = [
        (round(np.expm1(row.features[0])), row.label) for row in examples.collect()
    ]
    assert sorted(word_counts_and_labels) == [(0, 0), (1, 1), (1, 1)]


def test_job_predicts_held_out_labels(spark, medium_folder):
    scored = {
        row.doc_id: row for row in jobs.quality_scores(spark, medium_folder).collect()
    }
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    held_out_rows = [
        row
        for row in read_corpus_rows(medium_folder, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out_rows
            if row["quality"] == quality
        ]
        assert predictions.count(quality) > 0.9 * len(predictions)


def test_job_ignores_held_out_labels_and_scores_edge_case_rows(spark, tmp_path_factory):
    rng = Random(4)
    texts = [
        (prose if doc_id % 3 else junk)(rng, rng.randint(40, 400))
        for doc_id in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 60_000)]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[1])]

    def compute_scores(flip_held_out: bool) -> list:
        labels = [
            (
                doc_id,
                int(
                    (doc_id % 3 > 0)
                    != (flip_held_out and crc32(b"%d" % doc_id) % 5 == 0)
                ),
            )
            for doc_id in range(150)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return [row.score for row in jobs.quality_scores(spark, corpus_dir).collect()]

    baseline = compute_scores(False)
    assert baseline == pytest.approx(compute_scores(True))
    assert len(baseline) == len(rows) and all(0 <= score <= 1 for score in baseline)
    assert baseline[-2:] == pytest.approx([baseline[1]] * 2)


def test_job_returns_no_rows_for_empty_input(spark, tmp_path):
    assert jobs.quality_scores(spark, write_corpus(tmp_path)).count() == 0
