"""Jobs that each refresh one silver table from a folder of source tables and return its rows.

Each job overwrites its table in ``warehouse`` (a temporary one by default), adds a load timestamp
to every row and logs the load. The cleaning rules are defined in ``starhouse.silver.cleaning``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans.silver import load_silver_layer
from starhouse.silver.cleaning import clean_layer
from starhouse.sources.parquet import SNAPSHOT_DATE, read_bronze
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)


def read_silver(spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE) -> Layer:
    """Read and clean the six source tables in ``folder`` without materializing them."""
    return clean_layer(read_bronze(spark, folder), as_of)


def silver_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the latest CRM record per customer, with names trimmed and codes mapped to labels."""
    return _refresh_table(CUSTOMERS, spark, folder, warehouse)


def silver_products(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load every product version with its category id, product number and derived end date."""
    return _refresh_table(PRODUCTS, spark, folder, warehouse)


def silver_sales(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all sales lines with parsed dates and repaired amounts; log the invalid date count."""
    return _refresh_table(SALES, spark, folder, warehouse)


def silver_demographics(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Load ERP birthdates and genders keyed by CRM customer number, nulling future birthdates."""
    return _refresh_table(DEMOGRAPHICS, spark, folder, warehouse, as_of)


def silver_locations(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load ERP countries keyed by CRM customer number, with codes mapped to names."""
    return _refresh_table(LOCATIONS, spark, folder, warehouse)


def silver_categories(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the ERP product categories unchanged."""
    return _refresh_table(CATEGORIES, spark, folder, warehouse)


def _refresh_table(
    table: str,
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    load_silver_layer(warehouse, read_bronze(spark, folder), as_of, [table])
    return warehouse.silver()[table]
