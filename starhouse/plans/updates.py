"""Incremental warehouse updates between full refreshes, using batch merges or streaming."""

from pyspark.sql.streaming import DataStreamWriter

from starhouse.incremental import customers, products, sales
from starhouse.plans.publish import CUSTOMER_SNAPSHOT, PRODUCT_SNAPSHOT
from starhouse.sources.archive import resolve_source_folders
from starhouse.sources.parquet import CUSTOMER_CHANGES, PRODUCT_CHANGES, SALES_CHANGES
from starhouse.streaming import sales as sales_streams
from starhouse.streaming.customers import latest_customers_stream
from starhouse.streaming.extracts import build_extract_streams
from starhouse.streaming.feeds import read_feed
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import BRONZE, CUSTOMERS, PRODUCTS, SALES


def merge_customer_delivery(
    warehouse: Warehouse, path: str, afresh: bool = False
) -> None:
    """Merge the customer records at ``path`` and assign stable surrogate keys to new customers."""
    if afresh or not customers.LIVE_CUSTOMERS.is_started(warehouse):
        customers.assign_customer_keys(warehouse, warehouse.bronze()[CUSTOMERS])
        customers.start_customers(warehouse, warehouse.bronze()[CUSTOMERS])
    changes = warehouse.spark.read.schema(CUSTOMER_CHANGES.schema).parquet(path)
    customers.assign_customer_keys(warehouse, changes)
    customers.apply_customer_changes(warehouse, changes)
    customers.LIVE_CUSTOMERS.compact(warehouse)


def merge_product_delivery(
    warehouse: Warehouse, path: str, afresh: bool = False
) -> None:
    """Merge the product versions at ``path``."""
    if afresh or not products.LIVE_PRODUCTS.is_started(warehouse):
        products.start_products(warehouse, warehouse.bronze()[PRODUCTS])
    changes = warehouse.spark.read.schema(PRODUCT_CHANGES.schema).parquet(path)
    products.apply_product_changes(warehouse, changes)
    products.LIVE_PRODUCTS.compact(warehouse)


def merge_sales_delivery(warehouse: Warehouse, path: str, afresh: bool = False) -> None:
    """Merge the sales lines at ``path`` and refresh the totals for the affected months."""
    if afresh or not sales.LIVE_SALES.is_started(warehouse):
        warehouse.drop(sales.MONTHLY_TOTALS)
        sales.start_sales(warehouse, warehouse.bronze()[SALES])
    if not warehouse.partitions(sales.MONTHLY_TOTALS):
        sales.start_monthly_totals(warehouse)
    changes = warehouse.spark.read.schema(SALES_CHANGES.schema).parquet(path)
    sales.apply_sales_changes(warehouse, changes)
    sales.refresh_monthly_totals(warehouse, changes)
    sales.LIVE_SALES.compact(warehouse)


# Each merge initializes its live table from bronze on the first run or when ``afresh`` is set,
# e.g. after a full refresh. All merges are idempotent.
MERGE_FUNCTIONS = {
    "customers": merge_customer_delivery,
    "products": merge_product_delivery,
    "sales": merge_sales_delivery,
}

# Streams whose only input is a Parquet feed, each paired with that feed's schema.
_FEED_STREAMS = {
    "customers": (BRONZE[CUSTOMERS], latest_customers_stream),
    "monthly-sales": (BRONZE[SALES], sales_streams.monthly_sales_stream),
    "distinct-sales": (BRONZE[SALES], sales_streams.distinct_sales_stream),
    "feed-quality": (SALES_CHANGES, sales_streams.feed_quality_stream),
}
STREAMS = ("extracts", "fact", *_FEED_STREAMS)


def build_stream_writers(
    warehouse: Warehouse, stream_name: str, source_dir: str, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Build the writers for one of ``STREAMS``, reading the files that land in ``source_dir``.

    The fact stream looks up keys in the published snapshot, which must not change while it runs.
    """
    spark = warehouse.spark
    if stream_name == "extracts":
        return build_extract_streams(
            warehouse, resolve_source_folders(spark, source_dir), checkpoint_dir
        )
    if stream_name == "fact":
        if not warehouse.holds(CUSTOMER_SNAPSHOT):
            raise ValueError(
                "publish a snapshot first: the streamed fact takes its keys from it"
            )
        dimensions = map(warehouse.read, [CUSTOMER_SNAPSHOT, PRODUCT_SNAPSHOT])
        sales_lines = read_feed(spark, source_dir, BRONZE[SALES])
        return [
            sales_streams.build_fact_stream(
                warehouse, sales_lines, *dimensions, checkpoint_dir
            )
        ]
    table, build_stream = _FEED_STREAMS[stream_name]
    return [
        build_stream(warehouse, read_feed(spark, source_dir, table), checkpoint_dir)
    ]
