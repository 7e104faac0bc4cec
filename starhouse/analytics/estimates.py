"""Approximations from fixed-size sketches, for metrics that are expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import month_start
from starhouse.functions.numbers import total
from starhouse.operators.reshape import filter_not_null, explode_records

PERCENTILES = (25, 50, 75, 90, 99)

# The Theta sketch retains 2^14 hashes: exact up to that cardinality, about 0.8% error above it.
_HLL_LG_CONFIG_K = 14
# The rank error of a percentile is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 10_000


def estimate_distinct_customers(sales_lines: DataFrame) -> DataFrame:
    """Estimate distinct customers at the 'month', 'year' and 'all' grains.

    Scans the cleaned sales lines once to build one sketch per month. Yearly and overall counts
    union these sketches, so customers count once per period and customer IDs are never shuffled.
    """
    monthly_sketches = (
        filter_not_null(sales_lines, "sls_order_dt", "sls_cust_id")
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.theta_sketch_agg("sls_cust_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    period_starts = {
        "month": F.col("month"),
        "year": F.trunc("month", "year"),
        "all": F.lit(None),
    }
    periods = explode_records(
        {"grain": F.lit(grain), "period_start": start}
        for grain, start in period_starts.items()
    )
    approx_customers = F.theta_sketch_estimate(
        F.theta_union_agg("buyers", _HLL_LG_CONFIG_K)
    )
    return (
        monthly_sketches.select(periods, "lines", "buyers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("lines").alias("line_count"),
            approx_customers.alias("approx_customers"),
        )
    )


def estimate_order_value_percentiles(
    sales_lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate yearly order value percentiles, dating each order by its earliest cleaned line."""
    orders = (
        filter_not_null(sales_lines, "sls_ord_num", "sls_order_dt")
        .groupBy("sls_ord_num")
        .agg(
            F.year(F.min("sls_order_dt")).alias("sales_year"),
            total("sls_sales").alias("value"),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    yearly_percentiles = orders.groupBy("sales_year").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("value", fractions, _PERCENTILE_ACCURACY).alias("values"),
    )
    return yearly_percentiles.select(
        "sales_year",
        explode_records(
            {
                "pct": F.lit(percentile),
                "order_count": F.col("order_count"),
                "order_value": F.get("values", index),
            }
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_percent: float = 1
) -> DataFrame:
    """Find the non-null values in each column that occur in at least ``min_percent`` of all rows.

    A frequent-items sketch yields at most ``200 / min_percent`` candidates per column, with no
    false negatives. A second scan counts only those, to avoid shuffling the long tail of rare keys.
    """
    if not 0.02 <= min_percent <= 100:
        raise ValueError("min_percent must be between 0.02 and 100")
    candidates = df.freqItems(list(columns), support=min_percent / 200).first()
    candidate_keys = df.select(
        *(
            F.when(F.col(name).isin(values), F.col(name).cast("string")).alias(name)
            for name, values in zip(columns, candidates, strict=True)
        )
    )
    key_counts = (
        candidate_keys.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_lines"))
        .withColumn(
            "all_lines", F.sum("approx_lines").over(Window.partitionBy("column_name"))
        )
    )
    is_hot = F.col("approx_lines") * 100 >= F.col("all_lines") * min_percent
    return filter_not_null(key_counts, "key_value").filter(is_hot).drop("all_lines")
