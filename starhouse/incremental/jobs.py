"""Jobs that run an initial full load from a source folder, then apply its deltas in batches.

Each job writes to ``warehouse``, or to its own temporary warehouse if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.incremental import customers, products, sales
from starhouse.incremental.deliveries import ARRIVAL, in_arrival_order
from starhouse.operators.numbering import stage_with_row_numbers
from starhouse.scratch import stage
from starhouse.sources.parquet import (
    CUSTOMER_CHANGES,
    PRODUCT_CHANGES,
    SALES_CHANGES,
    read_bronze,
    read_source,
)
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import (
    BATCH_ID_COLUMN,
    CLEANED_COLUMNS,
    CUSTOMERS,
    PRODUCTS,
    SALES,
)


def merge_customers(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the customer changes and return every customer with its change type."""
    warehouse = warehouse or Warehouse.temporary(spark)
    customers.start_customers(warehouse, read_bronze(spark, folder)[CUSTOMERS])
    for batch_df in in_arrival_order(
        read_source(spark, folder, CUSTOMER_CHANGES), batches
    ):
        customers.apply_customer_changes(warehouse, batch_df)
    live_table = customers.LIVE_CUSTOMERS
    initial_df = warehouse.read(live_table.batches).filter(F.col(BATCH_ID_COLUMN) == 0)
    return customers.with_change_type(live_table.read(warehouse), initial_df)


def merge_product_versions(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge new and corrected product versions and return the history with end dates."""
    warehouse = warehouse or Warehouse.temporary(spark)
    products.start_products(warehouse, read_bronze(spark, folder)[PRODUCTS])
    products.apply_product_changes(
        warehouse, read_source(spark, folder, PRODUCT_CHANGES)
    )
    return products.LIVE_PRODUCTS.read(warehouse).select(*CLEANED_COLUMNS[PRODUCTS])


def merge_sales(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert new, late and corrected sales lines. Return all, with arrived_at on changed lines."""
    warehouse = warehouse or Warehouse.temporary(spark)
    sales.start_sales(warehouse, read_bronze(spark, folder)[SALES])
    for batch_df in in_arrival_order(
        read_source(spark, folder, SALES_CHANGES), batches
    ):
        sales.apply_sales_changes(warehouse, batch_df)
    return sales.LIVE_SALES.read(warehouse).select(*CLEANED_COLUMNS[SALES], ARRIVAL)


def refresh_monthly_sales(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh only the months affected by the delta. Return all totals with their prior revenue."""
    warehouse = warehouse or Warehouse.temporary(spark)
    sales.start_sales(warehouse, read_bronze(spark, folder)[SALES])
    sales.start_monthly_totals(warehouse)
    totals_df = warehouse.read(sales.MONTHLY_TOTALS)
    before_df = stage(
        totals_df.select("sales_month", F.col("total_sales").alias("sales_before"))
    )

    changes_df = read_source(spark, folder, SALES_CHANGES)
    sales.apply_sales_changes(warehouse, changes_df)
    sales.refresh_monthly_totals(warehouse, changes_df)
    return (
        warehouse.read(sales.MONTHLY_TOTALS)
        .join(before_df, "sales_month", "full")
        .fillna(0)
    )


def stable_customer_keys(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign surrogate keys to existing customers, then to new ones.

    Return each stable key alongside the key that a full renumbering would assign.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    existing_df = read_bronze(spark, folder)[CUSTOMERS]
    customers.assign_customer_keys(warehouse, existing_df)
    customers.assign_customer_keys(
        warehouse, read_source(spark, folder, CUSTOMER_CHANGES)
    )

    existing_ids_df = existing_df.select(
        F.col("cst_id").alias("customer_id"), F.lit(False).alias("is_new")
    )
    return (
        stage_with_row_numbers(
            warehouse.read(customers.CUSTOMER_KEYS), ["customer_id"], "renumbered_key"
        )
        .join(existing_ids_df.distinct(), "customer_id", "left")
        .fillna(True, "is_new")
        .select("customer_id", "stable_key", "is_new", "renumbered_key")
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each customer with its validity dates, across all deliveries."""
    changes_df = read_source(spark, folder, CUSTOMER_CHANGES).drop(ARRIVAL)
    return customers.customer_versions(
        read_bronze(spark, folder)[CUSTOMERS].unionByName(changes_df)
    )
