"""Jobs that build the star schema from a source folder and expose it as temporary views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.gold.catalogue import describe_star
from starhouse.gold.star import FLAT_COLUMNS, Star, create_session_views
from starhouse.silver.jobs import read_silver
from starhouse.sources.parquet import SNAPSHOT_DATE

# Customers, buyers, orders and revenue by country, gender and marital status.
CUSTOMER_MIX_QUERY = """
    SELECT country, gender, marital_status, sum(customers) AS customer_count,
        sum(buyers) AS buyer_count, sum(orders) AS order_count, sum(sales) AS total_sales
    FROM (
        SELECT country, gender, marital_status, count(*) AS customers, 0 AS buyers, 0 AS orders,
            0 AS sales
        FROM dim_customers
        GROUP BY ALL
        UNION ALL
        SELECT country, gender, marital_status, 0, count(DISTINCT customer_key),
            count(DISTINCT order_number), sum(sales_amount)
        FROM fact_sales JOIN dim_customers USING (customer_key)
        GROUP BY country, gender, marital_status
    )
    GROUP BY ALL
"""


def read_star(
    spark: SparkSession, folder: str, *wanted: str, as_of: date = SNAPSHOT_DATE
) -> Star:
    """Build the star schema from ``folder`` with the ``wanted`` dimension columns (default all)."""
    return Star.over(read_silver(spark, folder, as_of), wanted or FLAT_COLUMNS)


def query_gold(
    spark: SparkSession,
    folder: str,
    sql: str = CUSTOMER_MIX_QUERY,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Run a SQL query against the ``dim_customers``, ``dim_products`` and ``fact_sales`` views."""
    create_session_views(spark, read_silver(spark, folder, as_of))
    return spark.sql(sql)


def dim_customers(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return CRM customers with ERP demographics, country and sequential surrogate keys."""
    return query_gold(spark, folder, "TABLE dim_customers", as_of)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return current product versions with their categories and sequential surrogate keys."""
    return query_gold(spark, folder, "TABLE dim_products")


def fact_sales(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return all cleaned sales lines with their customer and product surrogate keys."""
    return query_gold(spark, folder, "TABLE fact_sales", as_of)


def flat_sales(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return sales denormalized with all dimension attributes, for tools that cannot join."""
    return read_star(spark, folder, as_of=as_of).flat


def gold_catalog(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the data catalogue: every gold column with its type, description and null count."""
    return describe_star(read_star(spark, folder, as_of=as_of))
