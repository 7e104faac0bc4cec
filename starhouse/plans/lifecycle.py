"""Open or reset a warehouse, covering the tables and views of every job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.gold.descriptions import COLUMN_DESCRIPTIONS
from starhouse.incremental.customers import CUSTOMER_KEYS
from starhouse.incremental.live import LiveTable
from starhouse.incremental.products import REJECTED_PRODUCT_CHANGES
from starhouse.incremental.sales import MONTHLY_TOTALS, REJECTED_SALES_CHANGES
from starhouse.plans.bronze import QUARANTINE_TABLES
from starhouse.plans.merging import MERGED
from starhouse.plans.publish import PUBLISHED_TABLES
from starhouse.plans.refresh import QUALITY_REPORT
from starhouse.plans.reports import REPORT_TABLES
from starhouse.plans.setup import LAYERS, inventory, set_up
from starhouse.scratch import stage
from starhouse.session import run_concurrently
from starhouse.streaming.customers import STREAMED_CUSTOMERS
from starhouse.streaming.extracts import LANDED_TABLES, LANDED_QUARANTINE_TABLES
from starhouse.streaming.sales import SALES_STREAM_TABLES
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.load_log import LOAD_LOG
from starhouse.warehouse.tables import BRONZE, SILVER

_LIVE_TABLES: tuple[LiveTable, ...] = (*MERGED.values(), STREAMED_CUSTOMERS)

ALL_TABLES = (
    *BRONZE.values(),
    *SILVER.values(),
    LOAD_LOG,
    *QUARANTINE_TABLES.values(),
    QUALITY_REPORT,
    *PUBLISHED_TABLES,
    *REPORT_TABLES,
    *(live_table.batches for live_table in _LIVE_TABLES),
    CUSTOMER_KEYS,
    MONTHLY_TOTALS,
    REJECTED_PRODUCT_CHANGES,
    REJECTED_SALES_CHANGES,
    *LANDED_TABLES.values(),
    *LANDED_QUARANTINE_TABLES.values(),
    *SALES_STREAM_TABLES,
)


def open_warehouse(warehouse: Warehouse, reset: bool = False) -> Warehouse:
    """Prepare a warehouse for SQL: create missing objects and register existing tables.

    With ``reset``, first drop all tables and views in its schemas, regardless of who created
    them. Objects are dropped through the catalog, so unrelated files are left untouched.
    """
    if reset:
        _drop_all_objects(warehouse)
    else:
        for table in filter(warehouse.holds, ALL_TABLES):
            warehouse.create(table)
        for live_table in _LIVE_TABLES:
            if live_table.is_started(warehouse):
                live_table.define_view(warehouse)
    set_up(warehouse)
    return warehouse


def reset_and_report(warehouse: Warehouse) -> DataFrame:
    """Reset a warehouse and return each object's row count before and after (null if absent)."""

    def snapshot_row_counts(suffix: str) -> DataFrame:
        inventory_df = inventory(warehouse).drop("column_count")
        return stage(
            inventory_df.toDF(
                "layer", "object_name", f"type_{suffix}", f"rows_{suffix}"
            )
        )

    open_warehouse(warehouse)
    before_df = snapshot_row_counts("before")
    open_warehouse(warehouse, reset=True)
    return before_df.join(
        snapshot_row_counts("after"), ["layer", "object_name"], "full"
    ).select(
        "layer",
        "object_name",
        F.coalesce("type_before", "type_after").alias("object_type"),
        "rows_before",
        "rows_after",
    )


def _drop_all_objects(warehouse: Warehouse) -> None:
    # List objects first, since listing fails if a schema belongs to another warehouse.
    catalog_entries = [
        (layer, name, object_type)
        for layer in (LOAD_LOG.layer, *reversed(LAYERS))
        for name, object_type in warehouse.objects(layer).items()
    ]
    # Include declared tables even if unlisted: they may be missing from a non-persistent catalog.
    tables = {(table.layer, table.name): table for table in ALL_TABLES}
    for layer, name, object_type in catalog_entries:
        if object_type == "table" and (layer, name) not in tables:
            tables[layer, name] = warehouse.described(layer, name)

    def dependents_first_key(entry: tuple[str, str, str]) -> tuple[bool, ...]:
        _, name, object_type = entry
        return object_type == "table", name in COLUMN_DESCRIPTIONS, name != "fact_sales"

    for entry in sorted(catalog_entries, key=dependents_first_key):
        warehouse.unregister(*entry)
    stored_tables = filter(warehouse.holds, tables.values())
    run_concurrently(
        warehouse.spark, [partial(warehouse.drop, table) for table in stored_tables]
    )
