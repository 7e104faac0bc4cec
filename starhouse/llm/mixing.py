"""Mix sources to target weights with word-level precision, using only built-in Spark expressions.

Each source gets a budget, which is filled with as many full epochs as fit. For the remainder, its
documents are ordered by hash and sampled until their cumulative size reaches the budget. Only keys
and sizes are sorted, with range partitioning to spread large sources across tasks. This yields one
cutoff per source that every document is compared against, so the text itself is never sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.columns import quoted, flatten_struct
from starhouse.operators.numbering import stage_with_row_numbers
from starhouse.operators.running import with_running_totals
from starhouse.scratch import scratch_scope, stage

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_SPACE = r"\x20\x09-\x0D"


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        return stage_with_row_numbers(
            flagged, ["unnamed", "source"], "number"
        ).withColumn("weight", weight)

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Source weights and the target mix size, expressed as ``scale`` times the corpus size.

    Each source is capped at ``max_epochs`` epochs. Any shortfall is redistributed to the other
    sources by weight; if they are also exhausted, the mix is smaller than requested.
    """

    weighting: Weighting
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_epochs < 1:
            raise ValueError("scale must be at least 0 and max_epochs at least 1")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast(
        "bigint"
    )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    size: Column,
    source: str = "source",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add the sampling plan columns ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is the amount sampled from the row, including repeats. Within a source it sums to the
    rounded ``target`` and is a multiple of ``size`` for all but at most one row.

    Ordering within a source is deterministic given the seed and the ``identity`` columns. Rows that
    tie on identity and size are interchangeable and are not deduplicated. Null is treated as its
    own source. Null or negative sizes and weights are treated as 0. The four columns replace any
    with the same names, and empty input produces empty output.
    """
    keyed_docs = docs.select(
        F.struct(F.col(source).alias("source")).alias("origin"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(mixture.seed).cast("bigint"), *identity).alias("key"),
        F.monotonically_increasing_id().alias("serial"),
        F.struct("*").alias("row"),
    )
    # Stage to keep the generated ids stable, since they distinguish duplicate rows.
    staged_docs = stage(keyed_docs)
    with scratch_scope(docs.sparkSession) as stage_result:
        budgets = _compute_source_budgets(staged_docs, mixture)
        plan = stage_result(
            budgets.join(_find_cutoff_rows(staged_docs, budgets), "origin", "left")
        )

    sort_key = F.struct("key", "size", "serial")
    partial_epoch_size = (
        F.when(sort_key < F.col("cut"), F.col("size"))
        .when(sort_key == F.col("cut"), F.col("taken_at_cut"))
        .otherwise(0)
    )
    return flatten_struct(
        staged_docs.join(plan, "origin"),
        "row",
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.col("epochs") * F.col("size") + partial_epoch_size,
    )


def mix_documents(
    docs: DataFrame,
    mixture: Mixture,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Resample ``docs`` by word count as specified by ``plan_mix``, preserving its columns.

    In each source, the copy that crosses the budget is truncated after the last word that fits.
    Texts that are null or have no words contribute nothing and are dropped.
    """
    packed = docs.select(key, source, text, F.struct("*").dropFields(text))
    renamed = packed.toDF("key", "source", "text", "others")
    mix_plan = plan_mix(renamed, mixture, word_count("text"), identity=("key", "text"))

    copies = mix_plan.filter("taken > 0").withColumn(
        "words_left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    words = F.split("text", f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
    truncated = F.array_join(F.slice(words, 1, F.col("words_left").cast("int")), "")
    output_text = F.when(F.col("words_left") < F.col("size"), truncated).otherwise(
        F.col("text")
    )
    return flatten_struct(copies, "others", **{text: output_text}).select(
        *map(quoted, docs.columns)
    )


def _compute_source_budgets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's size and its target, split into full ``epochs`` and a ``remainder``."""
    source_sizes = stage(
        docs.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    sources = mixture.weighting(source_sizes).select(
        F.struct("source").alias("origin"),
        "source_size",
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * mixture.max_epochs).alias("supply"),
    )
    target = F.least(
        F.col("weight") * _solve_size_per_weight(sources, mixture.scale),
        F.col("supply"),
    )
    return (
        sources.withColumn("target", target)
        .withColumn("budget", F.round("target").cast("bigint"))
        .selectExpr(
            "origin",
            "source_size",
            "target",
            "budget div greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS remainder",
        )
    )


def _solve_size_per_weight(sources: DataFrame, scale: float) -> float:
    """Find the size per unit weight by water-filling, covering exhausted sources' shortfall."""
    rate = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * rate
        remaining_budget, active_weight = sources.agg(
            scale * F.sum("source_size")
            - F.sum(F.when(is_exhausted, F.col("supply")).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        if not active_weight or remaining_budget / active_weight <= rate:
            return rate
        rate = remaining_budget / active_weight


def _find_cutoff_rows(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the row that exhausts each source's non-zero remainder and the amount sampled from it."""
    sort_cols = ["key", "size", "serial"]
    running_totals = with_running_totals(
        docs.select("origin", *sort_cols),
        ["origin"],
        sort_cols,
        {"through": F.col("size")},
    )
    remaining_budget = F.col("remainder") - (F.col("through") - F.col("size"))
    return (
        running_totals.join(budgets.select("origin", "remainder"), "origin")
        .filter(remaining_budget.between(1, F.col("size")))
        .select(
            "origin",
            F.struct(*sort_cols).alias("cut"),
            remaining_budget.alias("taken_at_cut"),
        )
    )
