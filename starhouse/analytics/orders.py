"""Order-level and line-level sales analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import holds, total
from starhouse.operators.asof import as_of_join
from starhouse.operators.pairs import find_frequent_pairs
from starhouse.operators.reshape import filter_not_null
from starhouse.operators.running import with_running_totals
from starhouse.warehouse.tables import SALES_LINE_KEY


def compute_running_spend(fact: DataFrame) -> DataFrame:
    """Sequence each customer's orders, with cumulative spend and days since the previous order.

    Orders for a hot key, such as a walk-in account, are distributed across tasks to avoid skew.
    """
    orders = (
        filter_not_null(fact, "customer_key", "order_number", "sales_date")
        .groupBy("customer_key", "order_number")
        .agg(
            F.min("sales_date").alias("order_date"),
            total("sales_amount").alias("order_sales"),
        )
    )
    running_totals = with_running_totals(
        orders,
        group=["customer_key"],
        order=["order_date", "order_number"],
        totals={"order_seq": F.lit(1), "running_sales": F.col("order_sales")},
        previous={"previous_date": "order_date"},
    )
    gap_days = F.datediff("order_date", "previous_date")
    return running_totals.withColumn("days_since_previous", gap_days).drop(
        "previous_date"
    )


def compute_line_margins(
    sales_lines: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Compute each silver sales line's margin using the silver product cost as of its order date.

    Cleaned versions are contiguous, so the effective version is the latest to start on or before
    the order date, excluding versions superseded on their start date. If a product number appears
    in several categories, ties are broken by highest ID, then highest cost.
    """
    valid_versions = product_versions.filter(
        ~holds(F.col("prd_end_dt") < F.col("prd_start_dt"))
    )
    lines_with_cost = as_of_join(
        sales_lines.select(
            *SALES_LINE_KEY, "sls_order_dt", "sls_quantity", "sls_sales"
        ),
        valid_versions.select("prd_key", "prd_start_dt", "prd_id", "prd_cost"),
        keys=("sls_prd_key", "prd_key"),
        days=("sls_order_dt", "prd_start_dt"),
        ties=[F.desc_nulls_last("prd_id"), F.desc("prd_cost")],
    )
    margin = F.col("sls_sales") - F.col("sls_quantity") * F.col("prd_cost").cast(
        "bigint"
    )
    return lines_with_cost.drop("prd_key", "prd_start_dt").withColumn("margin", margin)


def find_frequent_product_pairs(
    sales_lines: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent purchases.
    """
    items = (
        filter_not_null(sales_lines, *SALES_LINE_KEY)
        .select(*SALES_LINE_KEY)
        .toDF("basket", "item")
    )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return find_frequent_pairs(items, min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (
            F.col("together").cast("double") * F.col("all_baskets") / lift_denominator
        ).alias("lift"),
    )
