"""Revenue share and contribution analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numbers import percent, total
from starhouse.gold.dimensions import PRODUCT_DIMENSION
from starhouse.gold.star import Star
from starhouse.operators.cube import cube_with_distinct_counts
from starhouse.operators.dedup import top_n_per_key
from starhouse.operators.reshape import filter_not_null
from starhouse.operators.running import with_running_totals
from starhouse.scratch import stage


def category_shares(star: Star) -> DataFrame:
    """Compute revenue and revenue share per category, grouping uncategorized lines under null."""
    sales, products = star.split_at(PRODUCT_DIMENSION)
    return (
        sales.groupBy("member")
        .agg(F.sum("sales_amount").alias("sales"))
        .join(products, "member", "left")
        .groupBy("category")
        .agg(total("sales").alias("total_sales"))
        .withColumn("overall_sales", F.sum("total_sales").over(Window.partitionBy()))
        .withColumn(
            "share_percent", percent(F.col("total_sales"), F.col("overall_sales"))
        )
    )


def sales_cube(flat_sales: DataFrame) -> DataFrame:
    """Aggregate sales by year, country and category, with all subtotals and the grand total.

    The ``by_`` flags distinguish an attribute rolled up in a subtotal from an unknown value.
    """
    attributes = {
        "by_year": "sales_year",
        "by_country": "country",
        "by_category": "category",
    }
    cube = cube_with_distinct_counts(
        flat_sales.withColumn("sales_year", F.year("sales_date")),
        attributes,
        distinct={"order_count": "order_number", "customer_count": "customer_key"},
        sums={
            "line_count": F.lit(1),
            "total_sales": F.col("sales_amount"),
            "total_quantity": F.col("quantity"),
        },
    )
    measures = [
        "line_count",
        "order_count",
        "customer_count",
        "total_sales",
        "total_quantity",
    ]
    return cube.select(*attributes, *attributes.values(), *measures)


def top_products(
    flat_sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue per country and year, with their revenue share.

    Ties are broken by lowest product key. Each country-year total is aggregated alongside its
    products and ranked ahead of them, so both are computed in a single pass over the sales.
    """
    group_cols = ["country", "sales_year"]
    revenue = (
        filter_not_null(flat_sales, "product_key", "sales_date")
        .withColumn("sales_year", F.year("sales_date"))
        .groupingSets(
            [[*group_cols, "product_key"], group_cols], *group_cols, "product_key"
        )
        .agg(total("sales_amount").alias("total_sales"))
    )
    order_by = [F.col("product_key").isNotNull(), F.desc("total_sales"), "product_key"]
    ranked = top_n_per_key(revenue, group_cols, order_by, top_n + 1, "position")
    group_total = F.first("total_sales").over(
        Window.partitionBy(*group_cols).orderBy("position")
    )
    return (
        ranked.withColumn("share_percent", percent(F.col("total_sales"), group_total))
        .filter(F.col("position") > 1)
        .withColumn("sales_rank", F.col("position") - 1)
        .join(products, "product_key", "left")
        .select(
            *group_cols,
            "sales_rank",
            "product_key",
            "product_name",
            "total_sales",
            "share_percent"
        )
    )


def revenue_concentration(fact: DataFrame) -> DataFrame:
    """Rank all customers by revenue and compute the cumulative share of total revenue."""
    customer_sales = stage(
        filter_not_null(fact, "customer_key")
        .groupBy("customer_key")
        .agg(total("sales_amount").alias("total_sales"))
    )
    ranked = with_running_totals(
        customer_sales.withColumn("descending", -F.col("total_sales")),
        group=[],
        order=["descending", "customer_key"],
        totals={"sales_rank": F.lit(1), "cumulative_sales": F.col("total_sales")},
    )
    grand_total = customer_sales.agg(F.sum("total_sales")).scalar()
    return ranked.drop("descending").withColumn(
        "cumulative_percent", percent(F.col("cumulative_sales"), grand_total)
    )
