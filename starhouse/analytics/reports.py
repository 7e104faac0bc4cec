"""Customer and product KPI reports.

Both exclude fact rows with a null sales date. Sales are aggregated by customer or product before
the dimension join, so the order number is the only string column shuffled with the sales lines.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.analytics.segments import DEFAULT_SEGMENT_RULE, SegmentRule
from starhouse.functions.dates import age_in_years, calendar_months_between
from starhouse.functions.numbers import bucketize, total
from starhouse.functions.text import UNKNOWN
from starhouse.operators.reshape import filter_not_null

AGE_BREAKPOINTS = (30, 40, 50)
# A product's tier is 'Mid' for revenue within these bounds, 'High' above and 'Low' below.
MID_TIER_SALES = (10_000, 50_000)


def compute_sales_metrics(
    fact: DataFrame, key: str, as_of: date, **distinct_counts: str
) -> DataFrame:
    """Compute orders, revenue, units, average price, last sale, lifespan and recency per ``key``.

    Null keys are excluded. ``distinct_counts`` maps extra metric names to the columns to count.
    Spark would normally expand each row once per distinct count and once more for the sums. Here
    the sums reuse the order grouping set, and the counted values still spread hot keys over tasks.
    """
    count_cols = {"order_count": "order_number", **distinct_counts}
    unit_price = F.try_divide("sales_amount", "quantity")
    partial_aggregates = (
        filter_not_null(fact, key, "sales_date")
        .groupingSets(
            [[key, column] for column in count_cols.values()], key, *count_cols.values()
        )
        .agg(
            (F.grouping("order_number") == 0).alias("is_order"),
            F.sum("sales_amount").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum(unit_price).alias("prices"),
            F.count(unit_price).alias("priced_lines"),
            F.min("sales_date").alias("first_day"),
            F.max("sales_date").alias("last_day"),
        )
    )

    def sum_over_orders(column: str) -> Column:
        return total(F.when(F.col("is_order"), F.col(column)))

    return partial_aggregates.groupBy(key).agg(
        *(F.count(column).alias(name) for name, column in count_cols.items()),
        sum_over_orders("sales").alias("total_sales"),
        sum_over_orders("units").alias("total_quantity"),
        F.try_divide(sum_over_orders("prices"), sum_over_orders("priced_lines")).alias(
            "avg_selling_price"
        ),
        F.max("last_day").alias("last_sale_date"),
        calendar_months_between(F.min("first_day"), F.max("last_day")).alias(
            "lifespan_months"
        ),
        calendar_months_between(F.max("last_day"), F.lit(as_of)).alias(
            "recency_months"
        ),
    )


def customer_report(
    fact: DataFrame,
    customers: DataFrame,
    as_of: date,
    rule: SegmentRule = DEFAULT_SEGMENT_RULE,
    age_breakpoints: Sequence[int] = AGE_BREAKPOINTS,
    link: str = "customer_key",
) -> DataFrame:
    """Report age, segment, totals, recency and average order and monthly spend per buying customer.

    ``link`` is the join key between sales and customers. Use ``member`` for the two DataFrames
    returned by ``Star.split_at``, which avoids shuffling individual sales lines for the join.
    """
    metrics = compute_sales_metrics(fact, link, as_of, product_count="product_key")
    age = age_in_years(F.col("birthdate"), F.lit(as_of))
    return filter_not_null(
        metrics.join(customers, link, "left"), "customer_key"
    ).select(
        "customer_key",
        "customer_number",
        "first_name",
        "last_name",
        age.alias("age"),
        F.coalesce(
            bucketize(age, age_breakpoints, lowest="under"), F.lit(UNKNOWN)
        ).alias("age_group"),
        rule.segment(F.col("lifespan_months"), F.col("total_sales")).alias("segment"),
        "order_count",
        "product_count",
        "total_sales",
        "total_quantity",
        F.col("last_sale_date").alias("last_order_date"),
        "lifespan_months",
        "recency_months",
        F.try_divide("total_sales", "order_count").alias("avg_order_value"),
        _sales_per_month().alias("avg_monthly_spend"),
    )


def product_report(
    fact: DataFrame,
    products: DataFrame,
    as_of: date,
    mid_tier: tuple[int, int] = MID_TIER_SALES,
) -> DataFrame:
    """Report tier, totals, recency, and average price and monthly revenue per product sold."""
    metrics = compute_sales_metrics(
        fact, "product_key", as_of, customer_count="customer_key"
    )
    sales, (low, high) = F.col("total_sales"), mid_tier
    return metrics.join(products, "product_key", "left").select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "cost",
        F.when(sales > high, "High")
        .when(sales >= low, "Mid")
        .otherwise("Low")
        .alias("tier"),
        "order_count",
        "customer_count",
        "total_sales",
        "total_quantity",
        "last_sale_date",
        "lifespan_months",
        "recency_months",
        "avg_selling_price",
        _sales_per_month().alias("avg_monthly_revenue"),
    )


def _sales_per_month() -> Column:
    """Divide revenue by lifespan in months, using a minimum lifespan of one month."""
    return F.col("total_sales") / F.greatest("lifespan_months", F.lit(1))
