"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved with one bit per language in each slot, so ANDing an n-gram's slots yields a bitmask of
all matching languages. The predicted language is the one with the most hits after correcting for
its filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.arrays import (
    count_flags_per_segment,
    matrix_to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    to_struct_array,
    value_counts,
    rolling_hashes,
)
from starhouse.llm.columns import with_struct_fields
from starhouse.llm.texts import LETTER, character_kinds, code_points
from starhouse.llm.workers import apply_kernel, ship_library, iter_slices, sanitise_text
from starhouse.scratch import stage, temporary_folder

UNDETERMINED = "und"

# Caps the size of the filters, which use one bit per language per slot and are sent to every task.
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "struct<lang_pred:string, score:double, n_ngrams:bigint>"
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Bytes of text per slice, small enough for the hashes to fit in the CPU cache.
_SLICE_SIZE = 2**17
_NGRAM_BATCH_SIZE = 2**20
# A task pre-aggregates its buffered n-gram counts once they exceed this many rows.
_MAX_PENDING_COUNTS = 2**20


@dataclass(frozen=True)
class FilterConfig:
    """N-gram selection thresholds and Bloom filter parameters.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share``,
    which bounds the number of entries, and at least ``min_ratio`` times that in any other language.
    Without ``min_ratio``, quotations and label noise would add every n-gram to every filter.
    """

    orders: Sequence[int] = (3, 5)
    min_share: float = 1e-6
    min_ratio: float = 0.2
    slots: int = 2**21
    hashes: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.slots < 2**31 or self.slots % 8:
            raise ValueError("slots must be a positive multiple of 8 below 2**31")

    def slots_of(self, ngram_hashes: np.ndarray) -> list[np.ndarray]:
        """Return the n-grams' slot indices for each hash function, using double hashing."""
        low = ngram_hashes.astype(np.uint32)
        high = (ngram_hashes >> 32).astype(np.uint32)
        derived_hashes = (
            (low + index * high).astype(np.int64) for index in range(self.hashes)
        )
        return [value * self.slots >> 32 for value in derived_hashes]

    def ngrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram hashes and their source row indices in batches of bounded size.

        Texts are normalised to lowercase letters, with one space before, between and after words.
        """
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in padded])
        characters = code_points("".join(padded))
        is_letter = (character_kinds()[characters] & LETTER).view(bool)
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
        letters = np.where(is_letter, characters, ord(" "))[keep_mask]
        row_indices = lengths_to_row_indices(
            count_flags_per_segment(keep_mask, offsets)
        )
        for start, order in product(
            range(0, len(letters), _NGRAM_BATCH_SIZE), self.orders
        ):
            chunk = slice(start, start + _NGRAM_BATCH_SIZE + order - 1)
            ngram_hashes = rolling_hashes(letters[chunk].astype(np.uint64), order)
            start_rows = row_indices[chunk][: len(ngram_hashes)]
            end_rows = row_indices[chunk][order - 1 :]
            yield ngram_hashes[start_rows == end_rows], start_rows[
                start_rows == end_rows
            ]


class LanguageFilters:
    """Bloom filters for ``languages``. Each row of ``planes`` packs the slots of eight filters."""

    def __init__(
        self, languages: Sequence[str], planes: np.ndarray, config: FilterConfig
    ):
        self.languages = list(languages)
        self.planes = planes
        self.design = config
        set_bits = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in planes
        ]
        fill_ratios = np.concatenate(set_bits)[: len(languages)] / config.slots
        self.false_positive_rates = np.minimum(fill_ratios**config.hashes, 1 - 1e-9)

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``n_ngrams`` for the full text.

        The score, from 0 to 1, is the fraction of n-grams found in the language's filter, corrected
        for false positives. Ties go to the language with more training text. Returns ``und`` with a
        score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        return apply_kernel(
            self._predictions, sanitise_text(text), _PREDICTION_SCHEMA, _SLICE_SIZE
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the fields from ``predict`` as columns, replacing any with the same names.

        Texts are never truncated, duplicate rows get the same prediction, and empty input produces
        empty output.
        """
        return with_struct_fields(docs, self.predict(text))

    def _hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total n-gram count and its filter hit count per language."""
        totals = np.zeros(len(texts), np.int64)
        hits = np.zeros((len(texts), len(self.planes), 8))
        for ngram_hashes, row_indices in self.design.ngrams(texts):
            slots = self.design.slots_of(ngram_hashes)
            totals += np.diff(np.searchsorted(row_indices, np.arange(len(texts) + 1)))
            for index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    row_indices << 8 | masks, minlength=256 * len(texts)
                )
                hits[:, index] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        return totals, hits.reshape(len(texts), -1)[:, : len(self.languages)]

    def _predictions(self, texts: pa.Array) -> pa.Array:
        totals, hits = self._hits(texts)
        fp_rates = self.false_positive_rates
        corrected_rates = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )
        # Append a column for the undetermined label.
        scores = np.pad(np.clip(corrected_rates, 0, 1), ((0, 0), (0, 1)))
        best_indices = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        return to_struct_array(
            {
                "lang_pred": labels.take(best_indices),
                "score": scores.max(axis=1),
                "n_ngrams": totals,
            }
        )


def fit_language_filters(
    docs: DataFrame,
    config: FilterConfig = FilterConfig(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageFilters:
    """Fit filters on all n-grams of labelled rows that contain a letter, including duplicates.

    Tasks pre-aggregate counts before the shuffle, and only non-zero filter slots are collected.
    """
    spark = docs.sparkSession
    ship_library(spark)
    examples = docs.filter(F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), sanitise_text(text).alias("text")
    )
    partial_counts = examples.mapInArrow(
        lambda batches: _combine_counts(_count_ngrams(config, batches)),
        "lang string, gram bigint, count bigint",
    )
    with temporary_folder(spark, "languages") as scratch_dir:
        aggregated = partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        counts = stage(aggregated, scratch_dir)
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        ranked_languages = totals.orderBy(F.desc("total"), "lang").take(
            MAX_LANGUAGES + 1
        )
        if len(ranked_languages) > MAX_LANGUAGES:
            raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")

        planes = np.zeros(
            (max(-(-len(ranked_languages) // 8), 1), config.slots), np.uint8
        )
        if ranked_languages:
            slot_masks = _build_slot_masks(
                counts, dict(ranked_languages), config
            ).toArrow()
            plane_indices, word_indices, masks = (
                column.to_numpy() for column in slot_masks.columns
            )
            planes.view("<i8")[plane_indices, word_indices] = masks
    return LanguageFilters([row["lang"] for row in ranked_languages], planes, config)


def _count_ngrams(
    config: FilterConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_slices(texts):
                for ngram_hashes, _ in config.ngrams(texts[chunk]):
                    unique_hashes, counts = value_counts(ngram_hashes.view(np.int64))
                    columns = [
                        pa.repeat(language, len(unique_hashes)),
                        unique_hashes,
                        counts,
                    ]
                    yield pa.table(columns, ["lang", "gram", "count"])


def _combine_counts(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts in bounded memory, flushing when aggregation frees too little space."""

    def sum_counts(partials: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(partials).group_by(
            ["lang", "gram"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    pending: list[pa.Table] = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            pending = [sum_counts(pending)]
            if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from sum_counts(pending).to_batches()


def _build_slot_masks(
    counts: DataFrame, totals: dict[str, int], config: FilterConfig
) -> DataFrame:
    """Return each plane's non-zero 64-bit words, each packing the language masks of eight slots."""

    def compute_slots(hashes: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.column_stack(config.slots_of(hashes.to_numpy().view(np.uint64)))
        )

    lang_index = F.array_position(F.lit(list(totals)), F.col("lang")).cast("int") - 1
    share = (
        F.col("count")
        / F.lit([float(total) for total in totals.values()])[F.col("index")]
    )
    selected_ngrams = (
        counts.withColumn("index", lang_index)
        .withColumn("share", share)
        .filter(F.col("share") >= config.min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= config.min_ratio * F.col("highest"))
    )
    slots = F.explode(F.arrow_udf(compute_slots, "array<bigint>")("gram")).alias("slot")
    return (
        selected_ngrams.select("index", slots)
        .groupBy(F.expr("index div 8"), F.expr("slot div 8"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 8) * 8 + index % 8))"))
    )
