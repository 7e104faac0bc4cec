"""Corpus jobs over a folder of ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.arrays import to_struct_array
from starhouse.llm.bpe import Tokenizer
from starhouse.llm.columns import with_struct_fields
from starhouse.llm.html.extraction import Extractor, default_extractor
from starhouse.llm.language_id import fit_language_filters
from starhouse.llm.mixing import Mixture, cyclic_weights, plan_mix, word_count
from starhouse.llm.near_duplicates import near_duplicate_groups
from starhouse.llm.odd_sketches import SimilarityConfig
from starhouse.llm.quality_classifier import (
    fit_discriminant,
    join_labels,
    quality_features,
)
from starhouse.llm.quality_rules import fit_label_model
from starhouse.llm.sharding import with_shards
from starhouse.llm.text_statistics import with_text_statistics
from starhouse.llm.top_k import quantise, top_inner_products
from starhouse.llm.workers import apply_kernel
from starhouse.scratch import stage, temporary_folder

DEFAULT_MIXTURE = Mixture(cyclic_weights((1, 2, 3)))
# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether CRC-32 of the ``doc_id`` string maps to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicates(
    spark: SparkSession,
    folder: str,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=4),
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), similarity)


def quality_verdicts(
    spark: SparkSession, folder: str, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Flag the documents to keep using a weighted vote of the quality rules.

    Documents that are too short or too repetitive are rejected regardless of the vote.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text_stats = stage(with_text_statistics(docs).drop("text"))
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    predictions = fit_label_model(text_stats).judge(text_stats)
    return predictions.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        *("quality_probability", "objections"),
    )


def document_shards(
    spark: SparkSession, folder: str, num_shards: int = 24, seed: int = 0
) -> DataFrame:
    """Build a shuffled shard manifest with each document's record size, checksum, shard and slot.

    A record is UTF-8 text with an eight-byte length prefix; null is stored as an empty string.
    Shards are balanced by ``rows``, which defines no reassignment for an added shard, so
    ``grown_shard`` is always null.
    """
    content = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    with temporary_folder(spark, "records") as scratch_dir:
        sharded = with_shards(
            stage(records, scratch_dir), records.columns, num_shards, seed
        )
    return sharded.selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def quality_scores(
    spark: SparkSession, folder: str, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5).alias("held_out")
    features = stage(
        docs.select("doc_id", held_out, quality_features("text").alias("features"))
    )
    labels = read_table(spark, folder, "labels")
    model = fit_discriminant(
        join_labels(features.filter("NOT held_out"), labels, "doc_id", "quality")
    )
    scored = features.select(
        "doc_id", "held_out", model.score("features").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def token_digests(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer.from_file(rank_file)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return_type = "struct<n_tokens:bigint, ids_sha256:string, decoded_sha256:string>"
    digests = apply_kernel(
        partial(_compute_token_digests, tokenizer),
        tokenizer.encode("text"),
        return_type,
    )
    return with_struct_fields(docs, digests).drop("text")


def _compute_token_digests(tokenizer: Tokenizer, ids: pa.Array) -> pa.Array:
    packed_ids = [row.values.to_numpy().astype("<u4") for row in ids]
    decoded = tokenizer.decode_batch(ids).to_pylist()
    return to_struct_array(
        {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": pa.array(
                [hashlib.sha256(row).hexdigest() for row in packed_ids]
            ),
            "decoded_sha256": pa.array(
                [hashlib.sha256(text).hexdigest() for text in decoded]
            ),
        }
    )


def source_mix(
    spark: SparkSession, folder: str, mixture: Mixture = DEFAULT_MIXTURE
) -> DataFrame:
    """Return the number of words the mixture samples from each document, including repeats."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    mix_plan = plan_mix(doc_sizes, mixture, F.col("size"))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(
    spark: SparkSession, folder: str, extractor: Extractor | None = None
) -> DataFrame:
    """Extract each page's main text and compute its length in code points."""
    text = (extractor or default_extractor()).main_text("html").alias("text")
    extracted = read_table(spark, folder, "pages").select("page_id", "url", text)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 20, query_step: int = 20, scale: int = 64
) -> DataFrame:
    """Find the top ``k`` quantised embeddings by inner product for every ``query_step``-th id."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", scale).alias("vector"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, k
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the language labels of 75% of the documents."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(2, 4))
    filters = fit_language_filters(docs.filter("NOT held_out"))
    return filters.identify(docs).select("doc_id", "held_out", "lang_pred", "score")
