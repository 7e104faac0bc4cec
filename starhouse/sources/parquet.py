"""Readers for source tables stored as Parquet datasets at ``<folder>/<table>.parquet``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.folders import get_size_bytes
from starhouse.session import tune_partitions_for_size, with_default_settings
from starhouse.warehouse.tables import BRONZE, CUSTOMERS, PRODUCTS, SALES, Layer, Table

# Default as-of date for jobs that read these sources. It is fixed so that reruns over the same
# folder are reproducible.
SNAPSHOT_DATE = date(2026, 1, 1)


def _build_change_table(source_name: str, table_name: str) -> Table:
    return Table(
        "bronze",
        table_name,
        {**BRONZE[source_name].columns, "arrived_at": "timestamp_ntz"},
    )


CUSTOMER_CHANGES = _build_change_table(CUSTOMERS, "crm_cust_delta")
PRODUCT_CHANGES = _build_change_table(PRODUCTS, "crm_prd_delta")
SALES_CHANGES = _build_change_table(SALES, "crm_sales_delta")

EXTRACT_LINES = Table(
    "bronze",
    "extract_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "target_table": "string",
        "line_text": "string",
    },
)


def read_source(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a source table with its declared schema and tune partitioning for its size."""
    path = f"{folder}/{table.name}.parquet"
    df = with_default_settings(spark).read.schema(table.schema).parquet(path)
    tune_partitions_for_size(spark, get_size_bytes(spark, path))
    return df


def read_changes(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the three change tables in ``folder``, keyed by target table name."""
    change_tables = {
        CUSTOMERS: CUSTOMER_CHANGES,
        PRODUCTS: PRODUCT_CHANGES,
        SALES: SALES_CHANGES,
    }
    return {
        name: read_source(spark, folder, table) for name, table in change_tables.items()
    }


def read_bronze(spark: SparkSession, folder: str) -> Layer:
    """Read the six CRM and ERP tables in ``folder`` as a bronze layer."""
    return Layer(lambda name: read_source(spark, folder, BRONZE[name]))
