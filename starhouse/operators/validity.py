"""Derive the validity end date for each version of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import get_shuffle_partitions


def with_end_date(
    versions: DataFrame,
    key: str,
    start_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the day before the next version of the same ``key`` starts.

    Versions are ordered by ``start_col`` and then ``tiebreakers``, nulls first; null keys form one
    group. The end date is null if there is no next version or its start is null.

    Salting spreads a hot key across tasks. A version with a same-day successor in its salt bucket
    is resolved within that bucket. Only the last version per day and bucket is compared across
    buckets, which limits that window to (days * buckets) rows per key.
    """
    order_by = [start_col, *tiebreakers]
    # Include the input partition in the salt so that exact duplicates are spread out as well.
    salt = F.xxhash64(*order_by, F.spark_partition_id())
    salted_df = versions.withColumns(
        {
            "_day": F.col(start_col).cast("date"),
            "_lane": F.pmod(salt, F.lit(get_shuffle_partitions(versions.sparkSession))),
        }
    )
    same_day_window = Window.partitionBy(key, "_day", "_lane").orderBy(*order_by)
    flagged_df = salted_df.withColumn(
        "_settled_in", F.lead("_lane").over(same_day_window)
    )

    cross_bucket_window = Window.partitionBy(key, "_settled_in").orderBy(*order_by)
    next_start_date = F.when(F.col("_settled_in").isNotNull(), F.col("_day")).otherwise(
        F.lead("_day").over(cross_bucket_window)
    )
    return flagged_df.withColumn(output_col, F.date_sub(next_start_date, 1)).drop(
        "_day", "_lane", "_settled_in"
    )
