from random import Random
from zlib import crc32

import numpy as np
import pytest

from starhouse.llm import jobs, language_id
from starhouse.llm.language_id import FilterConfig, fit_language_filters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    prose,
    read_corpus_rows,
    with_extra_columns,
    write_corpus,
)


def extract_ngrams(text: str | None) -> list[str]:
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    padded = f" {' '.join(words)} "
    return [
        padded[start : start + n]
        for n in (3, 5)
        for start in range(len(padded) - n + 1)
    ]


def test_scores_match_exact_ngram_hit_rates_across_multiple_planes(spark):
    rng = Random(7)

    def generate_text(lang_index: int, length: int) -> str:
        return "".join(
            rng.choices("abcdefghijklmnopqrstuvw"[lang_index:][:5] + "É ,", k=length)
        )

    training_rows = [
        (doc_id, generate_text(doc_id, 900 - 40 * doc_id), f"l{doc_id:02}")
        for doc_id in range(18)
    ]
    ngrams_by_lang = {
        lang: set(extract_ngrams(text)) for _, text, lang in training_rows
    }
    filters = fit_language_filters(
        make_documents_df(spark, training_rows), FilterConfig(min_ratio=0)
    )
    texts = [
        generate_text(doc_id % 18, 1 + doc_id) for doc_id in range(120)
    ] + EDGE_CASE_TEXTS

    docs = with_extra_columns(
        make_documents_df(spark, enumerate(texts)), "score", "lang_pred"
    )
    for row in filters.identify(docs).collect():
        ngrams = extract_ngrams(row.text)
        hits = {
            lang: sum(ngram in ngrams_by_lang[lang] for ngram in ngrams)
            for lang in filters.languages
        }
        assert (row.n_ngrams, row["a.b"]) == (len(ngrams), "a.b")
        assert (
            row.lang_pred == "und"
            if not ngrams
            else hits[row.lang_pred] == max(hits.values())
        )
        assert row.score == pytest.approx(
            max(hits.values()) / max(len(ngrams), 1), abs=1e-6
        )


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    rng = Random(8)
    noise = "".join(rng.choices("αβγδεζηθικλμ ", k=6000))
    training_rows = [(0, noise, "crowded"), (1, prose(rng, 12, "aa"), "sparse")]
    filters = fit_language_filters(
        make_documents_df(spark, training_rows), FilterConfig(slots=2**13)
    )
    assert (
        filters.false_positive_rates[0] > 0.7 > 0.01 > filters.false_positive_rates[1]
    )

    unknown_text = "".join(rng.choices("абвгдежзиклмн ", k=50_000))
    docs = make_documents_df(spark, [(0, prose(rng, 3000, "aa")), (1, unknown_text)])
    sparse_row, unknown_row = filters.identify(docs).collect()
    assert sparse_row.lang_pred == "sparse" and sparse_row.score < 0.7
    assert unknown_row.score < 0.1


def test_identification_tolerates_label_noise_and_uses_full_text(spark):
    rng = Random(9)
    training_rows = [
        (0, prose(rng, 300, lang), lang) for lang in SYLLABLES for _ in range(30)
    ]
    training_rows += [
        (0, prose(rng, 600, "bb"), "aa"),
        (0, None, "dd"),
        (0, "words", None),
    ]
    filters = fit_language_filters(
        with_extra_columns(make_documents_df(spark, training_rows), "gram")
    )
    assert sorted(filters.languages) == list(SYLLABLES)

    texts = [prose(rng, 8, "bb"), prose(rng, 20_000, "aa") + prose(rng, 90_000, "cc")]
    predictions = filters.identify(make_documents_df(spark, enumerate(texts)))
    assert [row.lang_pred for row in predictions.collect()] == ["bb", "cc"]


def test_ties_resolve_to_language_with_more_training_text(spark):
    training_rows = [(0, "same words", "few")] + [(0, "same words", "many")] * 2
    filters = fit_language_filters(make_documents_df(spark, training_rows))
    predictions = filters.identify(
        make_documents_df(spark, [(0, "same words"), (1, "ξένο")])
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [
        ("many", 1),
        ("many", 0),
    ]


def test_filters_are_independent_of_partitioning_when_counts_exceed_task_limit(spark):
    rng = Random(10)
    alphabet = "abcdefghijklmnopqrstuvwxyz "
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=10**5)), "ab"[doc_id % 2])
        for doc_id in range(16)
    ]
    config = FilterConfig(min_share=2e-6)
    single_partition = fit_language_filters(
        make_documents_df(spark, rows).repartition(1), config
    )
    multi_partition = fit_language_filters(
        make_documents_df(spark, rows).repartition(8), config
    )
    assert single_partition.planes.any() and np.array_equal(
        single_partition.planes, multi_partition.planes
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_filters(
            make_documents_df(spark, [(0, "text", lang) for lang in "abc"])
        )


def test_job_predicts_languages_of_held_out_rows(spark, medium_folder):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_corpus_rows(medium_folder, "documents")
    }
    result = jobs.document_languages(spark, medium_folder).collect()
    assert len(result) == len(labels) and all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )


def test_job_excludes_held_out_rows_from_training(spark, tmp_path):
    held_out_by_id = {
        doc_id: crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(20)
    } | {None: False}
    rows = [
        (doc_id, *(["secret"] if is_held_out else ["open"]) * 2)
        for doc_id, is_held_out in held_out_by_id.items()
    ]
    result = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.doc_id: row.held_out for row in result} == held_out_by_id
    assert {row.lang_pred for row in result} == {"open"}


@pytest.mark.parametrize("rows", [[], [(0, "no language stated")]])
def test_language_is_undetermined_without_training_data(spark, tmp_path, rows):
    result = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert [(row.lang_pred, row.score) for row in result] == [("und", 0)] * len(rows)
