"""Validate that each product's silver version history has no gaps or overlaps.

Versions are ordered by start date (nulls first), end date (nulls last) and ID. Null keys are
grouped like any other product key. The last version must be open-ended. Every other version must
end the day before the next non-null start date, so ending before its own start is valid only if
it was superseded on its first day.

The window processes one row per product and start date, so the partition size for a hot key is
bounded by the number of distinct dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numbers import holds, total
from starhouse.operators.copies import replicate_rows
from starhouse.operators.joins import join_aggregate
from starhouse.quality.rules import count_occurrences

_PRODUCT_KEY_COLUMNS = ("cat_id", "prd_key")


def summarize_product_timelines(versions_df: DataFrame) -> DataFrame:
    """Count total, open and void versions and ``broken_links`` per product.

    Void versions end before they start. ``broken_links`` counts versions whose end date differs
    from the expected one.
    """
    row_count = F.col("copies")
    end_date = F.col("prd_end_dt")
    return (
        _validate_versions(versions_df)
        .groupBy(*_PRODUCT_KEY_COLUMNS)
        .agg(
            F.sum(row_count).alias("version_count"),
            F.min("prd_start_dt").alias("first_start"),
            total(F.when(end_date.isNull(), row_count)).alias("open_versions"),
            total(F.when(end_date < F.col("prd_start_dt"), row_count)).alias(
                "void_versions"
            ),
            F.sum("broken").alias("broken_links"),
        )
    )


def find_invalid_versions(versions_df: DataFrame) -> DataFrame:
    """Return the ID, product and dates of versions with an invalid end date, keeping duplicates."""
    columns = ["prd_id", *_PRODUCT_KEY_COLUMNS, "prd_start_dt", "prd_end_dt"]
    invalid_df = (
        _validate_versions(versions_df)
        .filter("broken > 0")
        .selectExpr(*columns, "broken AS copies")
    )
    return replicate_rows(invalid_df, columns)


def _validate_versions(versions_df: DataFrame) -> DataFrame:
    """Return distinct versions with their total (``copies``) and invalid (``broken``) counts."""
    start_date = F.col("prd_start_dt")
    end_date = F.col("prd_end_dt")
    group_key = F.struct(*_PRODUCT_KEY_COLUMNS, start_date).alias("day")
    sort_key = F.struct(end_date.isNull().alias("is_open"), end_date, "prd_id").alias(
        "place"
    )
    distinct_df = count_occurrences(versions_df.select(group_key, sort_key), "copies")

    product_window = Window.partitionBy("day.cat_id", "day.prd_key").orderBy(
        "day.prd_start_dt"
    )
    start_dates_df = (
        distinct_df.groupBy("day")
        .agg(F.max("place").alias("last_place"))
        .withColumn("next_start", F.lead("day.prd_start_dt").over(product_window))
    )
    # For each start date, one copy of the last version is superseded on the next start date.
    # All other rows are superseded on their own start date.
    last_row_count = (F.col("place") == F.col("last_place")).cast("bigint")
    is_valid_as_last = end_date.eqNullSafe(F.date_sub("next_start", 1))
    is_valid_as_earlier = holds(
        end_date == F.date_sub(F.coalesce(start_date, "next_start"), 1)
    )
    invalid_count = F.when(is_valid_as_last, 0).otherwise(last_row_count)
    invalid_count += F.when(is_valid_as_earlier, 0).otherwise(
        F.col("copies") - last_row_count
    )
    return (
        join_aggregate(distinct_df, start_dates_df, "day")
        .select("*", "day.*", "place.*")
        .withColumn("broken", invalid_count)
    )
