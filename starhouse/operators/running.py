"""Running totals over groups of any size, or over a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.scratch import stage
from starhouse.session import get_shuffle_partitions


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lag columns per ``group``, sorted ascending by ``order``.

    ``totals`` maps each output column to a non-null expression to sum up to and including the
    current row; summing 1 gives row numbers. ``previous`` maps each output column to the source
    column to lag by one row. ``order`` must be unique within each group.

    A plain window sorts an entire group in one task. Instead, rows are range-partitioned evenly
    across group boundaries, and the window runs within each partition. Only a partition's last
    group can continue into the next, so the carryover is one row per partition.
    """
    previous = previous or {}
    # Staging fixes each row's partition, so all reads are consistent even after executor loss.
    partitioned_df = df.repartitionByRange(*group, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    staged_df = stage(partitioned_df).withColumn(
        "_group", F.struct(*(group or [F.lit(0)]))
    )

    partition_window = Window.partitionBy("_slice", *group).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carryover = F.col("_before")
    carryover_df = F.broadcast(
        _compute_partition_carryover(staged_df, order, totals, previous)
    )
    # One task per range partition; hashing could send several partitions of a hot group to one task.
    repartitioned_df = staged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return repartitioned_df.join(carryover_df, ["_slice", "_group"], "left").select(
        *df.columns,
        *(
            (
                F.coalesce(carryover[name], F.lit(0))
                + F.sum(value).over(running_window)
            ).alias(name)
            for name, value in totals.items()
        ),
        *(
            F.when(F.row_number().over(partition_window) == 1, carryover[name])
            .otherwise(F.lag(column).over(partition_window))
            .alias(name)
            for name, column in previous.items()
        ),
    )


def _compute_partition_carryover(
    partitioned_df: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return, per partition, the running totals and last values of the prior one's last group."""
    last_groups = (
        partitioned_df.groupBy("_slice")
        .agg(F.max("_group").alias("_group"))
        .withColumn("_next_slice", F.lead("_slice").over(Window.orderBy("_slice")))
    )
    last_group_aggs = (
        partitioned_df.join(F.broadcast(last_groups), ["_slice", "_group"])
        .groupBy(F.col("_next_slice").alias("_slice"), "_group")
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                F.max_by(column, F.struct(*order)).alias(name)
                for name, column in previous.items()
            ),
        )
        .filter(F.col("_slice").isNotNull())
    )
    running_window = Window.partitionBy("_group").orderBy("_slice")
    carryover = F.struct(
        *(F.sum(name).over(running_window).alias(name) for name in totals), *previous
    )
    return last_group_aggs.select("_slice", "_group", carryover.alias("_before"))
