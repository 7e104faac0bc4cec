"""Sales analytics jobs that read from a folder of source tables.

Each job builds the part of the star schema it needs on the fly. To analyse a persisted warehouse,
pass ``Star.over(warehouse.silver())`` or a snapshot to the underlying analytics functions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.analytics import estimates, orders, reports, segments, shares, trends
from starhouse.analytics.segments import DEFAULT_SEGMENT_RULE, SegmentRule
from starhouse.gold.descriptions import COLUMN_DESCRIPTIONS
from starhouse.gold.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from starhouse.gold.jobs import read_star
from starhouse.gold.star import Star
from starhouse.plans.reports import MONTHLY_REPORT
from starhouse.silver.jobs import read_silver
from starhouse.sources.parquet import SNAPSHOT_DATE, read_bronze
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import PRODUCTS, SALES


def report_sales_monthly(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly revenue, customers and units to ``gold.report_sales_monthly`` and return it."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.replace(
        MONTHLY_REPORT, trends.monthly_sales(read_star(spark, folder, "customer_id"))
    )
    return warehouse.read(MONTHLY_REPORT)


def report_customers(
    spark: SparkSession,
    folder: str,
    as_of: date = SNAPSHOT_DATE,
    rule: SegmentRule = DEFAULT_SEGMENT_RULE,
    age_breakpoints: Sequence[int] = reports.AGE_BREAKPOINTS,
) -> DataFrame:
    """Compute KPIs for each customer with sales and register the ``report_customers`` view."""
    star = read_star(
        spark, folder, "product_key", *COLUMN_DESCRIPTIONS["dim_customers"], as_of=as_of
    )
    sales, customers = star.split_at(CUSTOMER_DIMENSION)
    report = reports.customer_report(
        sales, customers, as_of, rule, age_breakpoints, link="member"
    )
    return _register_report_view(report, "report_customers")


def report_products(
    spark: SparkSession,
    folder: str,
    as_of: date = SNAPSHOT_DATE,
    mid_tier: tuple[int, int] = reports.MID_TIER_SALES,
) -> DataFrame:
    """Compute KPIs for each product with sales and register the ``report_products`` view."""
    star = read_star(
        spark, folder, "customer_key", *COLUMN_DESCRIPTIONS["dim_products"], as_of=as_of
    )
    report = reports.product_report(star.fact, star.products, as_of, mid_tier)
    return _register_report_view(report, "report_products")


def sales_aggregate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cube sales by year, country and category and register the ``report_sales_cube`` view."""
    flat_sales = read_star(
        spark, folder, "customer_key", "country", "category"
    ).slim_flat
    return _register_report_view(shares.sales_cube(flat_sales), "report_sales_cube")


def cumulative_sales(
    spark: SparkSession, folder: str, price_months: int | None = None
) -> DataFrame:
    """Compute cumulative revenue and the moving average price by month."""
    return trends.cumulative_sales(
        Star.over(read_silver(spark, folder), []).fact, price_months
    )


def product_moving_price(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Compute each product's daily revenue, cumulative revenue and moving average price."""
    return trends.product_moving_price(
        read_star(spark, folder, "product_key").fact, days
    )


def yoy_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's yearly revenue with its previous year with sales and its average."""
    return trends.year_over_year(
        read_star(spark, folder, "product_key", "product_name")
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention and revenue by first-purchase cohort."""
    return trends.cohort_retention(read_star(spark, folder, "customer_id"))


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of days to ship, per month and country."""
    return trends.shipping_lead_times(read_star(spark, folder, "country").flat)


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product category's share of total revenue."""
    return shares.category_shares(read_star(spark, folder, "category"))


def top_products_by_country(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top products by revenue per country and year, with their revenue share."""
    star = read_star(spark, folder, "country", "product_key", "product_name")
    return shares.top_products(star.slim_flat, star.products, count)


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by revenue to measure revenue concentration."""
    return shares.revenue_concentration(read_star(spark, folder, "customer_key").fact)


def segment_products_by_cost(
    spark: SparkSession,
    folder: str,
    breakpoints: Sequence[int] = segments.COST_BREAKPOINTS,
) -> DataFrame:
    """Count current products by cost range."""
    products = PRODUCT_DIMENSION.rows(read_silver(spark, folder))
    return segments.products_by_cost(products, breakpoints)


def segment_customers(
    spark: SparkSession, folder: str, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Compute customer count and revenue by segment: VIP, Regular or New."""
    return segments.customers_by_segment(read_star(spark, folder, "customer_id"), rule)


def segment_migration(
    spark: SparkSession, folder: str, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Compute year-to-year customer transitions between segments."""
    return segments.segment_migration(
        read_star(spark, folder, "customer_key").fact, rule
    )


def customer_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence each customer's orders, with cumulative spend and days since the previous order."""
    return orders.compute_running_spend(read_star(spark, folder, "customer_key").fact)


def margin_at_historical_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sales line's margin using the product cost as of the order date."""
    silver = read_silver(spark, folder)
    return orders.compute_line_margins(silver[SALES], silver[PRODUCTS])


def products_bought_together(
    spark: SparkSession, folder: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that are frequently ordered together and compute their lift."""
    return orders.find_frequent_product_pairs(
        read_bronze(spark, folder)[SALES], min_orders
    )


def approx_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per month, per year and overall."""
    return estimates.estimate_distinct_customers(read_silver(spark, folder)[SALES])


def approx_order_value_quantiles(
    spark: SparkSession, folder: str, percentiles: Sequence[int] = estimates.PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per year, for use in choosing segment thresholds."""
    return estimates.estimate_order_value_percentiles(
        read_silver(spark, folder)[SALES], percentiles
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, min_percent: float = 1
) -> DataFrame:
    """Find hot customer and product keys in the sales lines, such as a walk-in account."""
    sales_lines = read_bronze(spark, folder)[SALES]
    return estimates.find_hot_keys(
        sales_lines, ["sls_cust_id", "sls_prd_key"], min_percent
    )


def _register_report_view(report: DataFrame, name: str) -> DataFrame:
    """Register a report as a temporary view under its gold-layer name and return the view."""
    report.createOrReplaceTempView(name)
    return report.sparkSession.table(name)
