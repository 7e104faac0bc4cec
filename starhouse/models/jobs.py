"""Jobs that train a model on a folder of source tables and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.analytics.reports import compute_sales_metrics
from starhouse.gold.dimensions import CUSTOMER_DIMENSION
from starhouse.gold.jobs import read_star
from starhouse.models.clusters import cluster_customers
from starhouse.models.demand import forecast_demand
from starhouse.models.recommendations import recommend
from starhouse.models.repeat_purchase import score_repeat_purchases
from starhouse.session import has_large_tables
from starhouse.silver.jobs import read_silver
from starhouse.sources.parquet import SNAPSHOT_DATE
from starhouse.warehouse.tables import PRODUCTS, SALES

# By default the training data ends six months before the snapshot, so that predictions can be
# backtested against actuals. Pass today's date to predict future outcomes.
BACKTEST_CUTOFF = date(2025, 6, 30)


def customer_clusters(
    spark: SparkSession, folder: str, clusters: int = 5, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cluster customers by recency, order count and spend instead of using fixed thresholds."""
    star = read_star(spark, folder, "customer_key", as_of=as_of)
    if has_large_tables(spark):
        # Aggregating by customer id avoids shuffling all sales lines. The features are the same, but
        # their row order differs, which affects k-means seeding, so small tables keep the plain join.
        sales, customers = star.split_at(CUSTOMER_DIMENSION)
        report = compute_sales_metrics(sales, "member", as_of).join(customers, "member")
    else:
        report = compute_sales_metrics(star.fact, "customer_key", as_of)
    return cluster_customers(report, clusters)


def repeat_purchase_scores(
    spark: SparkSession, folder: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Score each customer's probability of buying within six months of the cutoff, with actuals."""
    return score_repeat_purchases(read_silver(spark, folder)[SALES], cutoff)


def category_demand_forecast(
    spark: SparkSession, folder: str, year: int = BACKTEST_CUTOFF.year
) -> DataFrame:
    """Forecast monthly units sold per category for ``year`` from the previous four years."""
    return forecast_demand(read_star(spark, folder, "category").flat, year)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = BACKTEST_CUTOFF, offers: int = 10
) -> DataFrame:
    """Recommend current products to each customer based on purchases up to the cutoff."""
    silver = read_silver(spark, folder)
    return recommend(silver[SALES], silver[PRODUCTS], cutoff, offers)
