"""Skew-tolerant joins of a large DataFrame to a smaller table or a per-key aggregate."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.session import get_min_heap_bytes

# Size limits for a broadcast table: a fraction of the heap and an absolute cap in bytes.
_BROADCAST_FRACTION = 1 / 8
MAX_BROADCAST_BYTES = 256 * 2**20
# Hash table overhead per row and per value, excluding string contents.
_ROW_BYTES, _VALUE_BYTES = 48, 12


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is non-empty and small enough to broadcast. Triggers a Spark job.

    Spark's own threshold has to suit any join. Against a fact table, a far larger broadcast is
    still cheaper than the shuffle it avoids. Returns False if the session disables broadcasts.
    """
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    strings = F.concat_ws(
        "", *(name for name, dtype in rows.dtypes if dtype == "string")
    )
    row_bytes = F.octet_length(strings) + _ROW_BYTES + _VALUE_BYTES * len(rows.columns)
    (total_bytes,) = rows.agg(F.sum(row_bytes)).first()
    return bool(total_bytes) and total_bytes <= min(
        get_min_heap_bytes(spark) * _BROADCAST_FRACTION, MAX_BROADCAST_BYTES
    )


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, allowing skew join optimization.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate
    on the join key doesn't, as it is already partitioned by that key. Rebalancing the aggregate
    adds a shuffle, which also gives AQE the runtime size it needs to choose a broadcast join.
    """
    return rows.join(agg_df.hint("rebalance"), on, how)


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``others``, using a null-safe semi join."""
    return _filter_by_keys(rows, others, keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` don't occur in ``others``, using a null-safe anti join."""
    return _filter_by_keys(rows, others, keys, "left_anti")


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return each child key ``value`` that is missing from the parent, with its row_count.

    Both inputs have one column, and nulls never match. A union needs only one aggregation,
    whereas an anti join task would aggregate and sort each side.
    """
    child_keys = child_df.toDF("value").withColumn("is_member", F.lit(False))
    parent_keys = parent_df.toDF("value").dropna().withColumn("is_member", F.lit(True))
    return (
        child_keys.unionByName(parent_keys)
        .groupBy("value")
        .agg(F.count("*").alias("row_count"), F.bool_or("is_member").alias("is_member"))
        .filter("NOT is_member")
        .drop("is_member")
    )


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = others.select(
        *(F.col(key).alias(f"_other_{key}") for key in keys)
    ).distinct()
    conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return join_aggregate(rows, distinct_keys, reduce(and_, conditions), how)
