from collections import Counter
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from starhouse.llm.bpe import Tokenizer
from starhouse.scratch import scratch_scope, get_shared_root, stage
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    junk,
    prose,
    with_extra_columns,
    split_words,
    write_corpus,
)

# Use enough junk documents for the labelled subset to cover every junk type.
CLEAN, JUNK = range(120), range(400, 560)
NEAR_COPY = 300
EXACT_COPY = 301
FOREIGN = 302
LETTERLESS = (303, 304, 305)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """Return the input and each stage's output, keyed by name, for a corpus with known bad rows."""
    rng = Random(12)

    def make_row(doc_id: int, generate_text, n_words: int) -> tuple:
        lang = list(SYLLABLES)[doc_id % 3]
        return (
            doc_id,
            generate_text(rng, n_words, lang),
            lang,
            ["a", "b", "c", None][doc_id % 4],
        )

    rows = [
        make_row(doc_id, prose, int(rng.lognormvariate(5.5, 1)) + 30)
        for doc_id in CLEAN[:-1]
    ]
    rows += [make_row(CLEAN[-1], prose, 30_000)]
    rows += [make_row(doc_id, junk, rng.randint(60, 400)) for doc_id in JUNK]
    rows += [
        (NEAR_COPY, rows[0][1] + " kaki", "aa"),
        (EXACT_COPY, *rows[1][1:]),
        rows[2],
    ]
    rows += [(FOREIGN, "ξένη γλώσσα εδώ"), *zip(LETTERLESS, [None, "", "12 34"])]
    rows += [(None, prose(rng, 200))]
    labels = [
        (doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK) if doc_id % 5 < 4
    ]
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), labels=labels)

    docs = with_extra_columns(
        make_documents_df(spark, rows), "score", "features", "size", "kept", "n_tokens"
    )
    results = {"input": docs}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = docs = stage(transform(spark, docs, corpus_dir))
    return results


def collect_doc_ids(docs) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_filter_removes_only_expected_documents(outputs):
    ids_by_stage = [collect_doc_ids(docs) for docs in list(outputs.values())[:4]]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        Counter([FOREIGN, *LETTERLESS]),
        Counter(JUNK),
        Counter([NEAR_COPY, EXACT_COPY, 2]),
    ]


def test_stages_before_tokenization_preserve_schema(outputs):
    for docs in list(outputs.values())[:-1]:
        assert docs.dtypes == outputs["input"].dtypes
        assert tuple(docs.select("score", "size", "`a.b`").first()) == (
            "score",
            "size",
            "a.b",
        )


def test_mixing_preserves_total_word_count_and_matches_source_weights(outputs):
    def count_words_by_source(docs) -> Counter:
        word_counts = Counter()
        for row in docs.collect():
            word_counts[row.source] += len(split_words(row.text))
        return word_counts

    total = count_words_by_source(outputs["near_dedup"]).total()
    targets = {"a": total / 7, "b": 2 * total / 7, "c": 3 * total / 7, None: total / 7}
    assert count_words_by_source(outputs["source_mixing"]) == pytest.approx(
        targets, abs=0.5
    )
    assert (
        outputs["source_mixing"]
        .filter("n_chars IS DISTINCT FROM length(text)")
        .isEmpty()
    )


def test_tokens_decode_to_mixed_documents(outputs):
    tokens = outputs["byte_pair_encoding"]
    decoded = tokens.select(
        "doc_id", Tokenizer.from_file().decode("token_ids").cast("string")
    )
    mixed = outputs["source_mixing"].select("doc_id", "text")
    assert Counter(map(tuple, decoded.collect())) == Counter(
        map(tuple, mixed.collect())
    )
    assert tokens.filter("NOT round_trips OR n_tokens != size(token_ids)").isEmpty()


def test_filters_without_usable_training_data_keep_all_texts_with_letters(
    spark, tmp_path
):
    corpus_dir = write_corpus(tmp_path, labels=[(doc_id, 0) for doc_id in range(9)])
    docs = make_documents_df(spark, [*enumerate(["some words"] * 8), (8, "?!")])
    for transform in (corpus_pipeline.filter_languages, corpus_pipeline.filter_quality):
        docs = transform(spark, docs, corpus_dir)
    assert collect_doc_ids(docs) == Counter(range(8))


def test_pipeline_handles_empty_corpus_and_cleans_up_scratch_data(spark, tmp_path):
    def list_scratch_files() -> set:
        return set(
            Path(get_shared_root(spark).removeprefix("file:")).rglob("*.parquet")
        )

    initial_files = list_scratch_files()
    with scratch_scope(spark):
        result = corpus_pipeline.run(spark, write_corpus(tmp_path))
        assert "token_ids" in result.columns and result.count() == 0
        assert len({file.parent for file in list_scratch_files() - initial_files}) == 1
    assert list_scratch_files() == initial_files
