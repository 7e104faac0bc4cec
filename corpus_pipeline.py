"""Five-stage pipeline that converts raw documents into training tokens.

Each stage is checkpointed as Parquet in the shared scratch directory and read back by the next, so
losing an executor only requires recomputing the current stage. Usage:

    spark-submit corpus_pipeline.py FOLDER OUTPUT

FOLDER must contain ``documents.parquet`` and ``labels.parquet``, and OUTPUT must not exist yet.

All stages read the full text regardless of length, return empty output for empty input, and pass
extra columns through. Duplicate rows are processed identically, except during deduplication.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.bpe import Tokenizer
from starhouse.llm.columns import temp_column_name, with_struct_fields
from starhouse.llm.jobs import DEFAULT_MIXTURE, MIN_QUALITY_SCORE, read_table
from starhouse.llm.language_id import fit_language_filters
from starhouse.llm.mixing import mix_documents
from starhouse.llm.near_duplicates import drop_near_duplicates
from starhouse.llm.quality_classifier import (
    fit_discriminant,
    build_training_examples,
    quality_features,
)
from starhouse.scratch import scratch_scope
from starhouse.session import build_session

# Minimum fraction of a text's n-grams that must match a trained language for it to be accepted.
MIN_LANGUAGE_SCORE = 0.2


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the corpus's language labels.

    If no document has a language label, all texts containing a letter are kept.
    """
    filters = fit_language_filters(docs)
    min_score = MIN_LANGUAGE_SCORE if filters.languages else 0
    pred_col = temp_column_name()
    is_accepted = (F.col(pred_col)["n_ngrams"] > 0) & (
        F.col(pred_col)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_col, filters.predict("text"))
        .filter(is_accepted)
        .drop(pred_col)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop low-scoring documents.

    Null text is scored as an empty string. If either class has no examples, nothing is dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    model = fit_discriminant(build_training_examples(docs, labels, "doc_id", "quality"))
    if not model.tells_apart:
        return docs
    return docs.filter(model.score(quality_features("text")) >= MIN_QUALITY_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% overlap of 5-word shingles).

    Duplicate rows are reduced to one. Texts that are null or have no words never match other texts.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, truncating at most one document per source.

    A null source is treated as a separate source. Texts that are null or have no words are dropped.
    """
    mixed_docs = mix_documents(docs, DEFAULT_MIXTURE)
    return mixed_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and a round-trip check flag.

    Null and empty texts produce no tokens. Each input row yields one output row, and the three new
    columns overwrite any existing columns with the same names.
    """
    return with_struct_fields(docs, Tokenizer.from_file().encode_checked("text")).drop(
        "text"
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output."""
    return _materialize_stages(len(STAGES), spark, sf_dir)


def _materialize_stages(
    stage_count: int, spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Materialize the first ``stage_count`` stages, releasing intermediate results after use."""
    if stage_count == 0:
        return read_table(spark, sf_dir, "documents")
    _, stage_fn = STAGES[stage_count - 1]
    with scratch_scope(spark) as checkpoint:
        return checkpoint(
            stage_fn(spark, _materialize_stages(stage_count - 1, spark, sf_dir), sf_dir)
        )


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument("folder")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
