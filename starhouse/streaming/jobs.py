"""Jobs that replay a folder of source tables through the streaming pipelines.

Each job stages the source rows as files, streams them into a temporary warehouse in several
micro-batches, and returns the stream's output.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starhouse.gold.jobs import read_star
from starhouse.gold.star import SURROGATE_KEYS
from starhouse.scratch import temporary_folder
from starhouse.sources.archive import resolve_source_folders, unpack_extracts
from starhouse.sources.parquet import EXTRACT_LINES, SALES_CHANGES, read_source
from starhouse.streaming import sales
from starhouse.streaming.customers import STREAMED_CUSTOMERS, latest_customers_stream
from starhouse.streaming.extracts import build_extract_streams, summarize_landed_files
from starhouse.streaming.feeds import (
    compute_files_per_batch,
    run_available_now,
    replay_as_stream,
)
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import (
    BATCH_ID_COLUMN,
    BRONZE,
    CUSTOMERS,
    LOAD_TIME_COLUMN,
    SALES,
    Table,
)

REPLAY_BATCHES = 3


def stream_bronze_files(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream archived CSV files into bronze and return loaded and rejected row counts per file."""
    warehouse = Warehouse.temporary(spark)
    with temporary_folder(spark, "feed") as temp_dir:
        unpack_extracts(read_source(spark, folder, EXTRACT_LINES), f"{temp_dir}/files")
        source_folders = resolve_source_folders(spark, f"{temp_dir}/files")
        files_per_batch = max(
            compute_files_per_batch(spark, path, batches)
            for path in source_folders.values()
        )
        run_available_now(
            *build_extract_streams(
                warehouse, source_folders, f"{temp_dir}/checkpoint", files_per_batch
            )
        )
    return summarize_landed_files(warehouse)


def stream_fact_sales(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Clean streamed sales lines, join them to static dimensions and return the fact table."""
    warehouse = Warehouse.temporary(spark)
    star = read_star(spark, folder, *SURROGATE_KEYS)
    with _replay_source(spark, folder, BRONZE[SALES], batches) as (
        sales_df,
        checkpoint,
    ):
        run_available_now(
            sales.build_fact_stream(
                warehouse, sales_df, star.customers, star.products, checkpoint
            )
        )
    return warehouse.read(sales.STREAMED_FACT).drop(BATCH_ID_COLUMN)


def stream_latest_customers(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream customer records and return the latest record and record count for each customer."""
    warehouse = Warehouse.temporary(spark)
    with _replay_source(spark, folder, BRONZE[CUSTOMERS], batches) as (
        customers_df,
        checkpoint,
    ):
        run_available_now(latest_customers_stream(warehouse, customers_df, checkpoint))
    return STREAMED_CUSTOMERS.read(warehouse).drop(LOAD_TIME_COLUMN)


def stream_monthly_sales(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Aggregate streamed sales lines, including all late arrivals, and return monthly totals."""
    warehouse = Warehouse.temporary(spark)
    with _replay_source(spark, folder, BRONZE[SALES], batches) as (
        sales_df,
        checkpoint,
    ):
        run_available_now(sales.monthly_sales_stream(warehouse, sales_df, checkpoint))
    return warehouse.read(sales.STREAMED_MONTHLY_TOTALS)


def stream_distinct_sales(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Deduplicate redelivered lines in the sales feed and return the distinct lines."""
    warehouse = Warehouse.temporary(spark)
    with _replay_source(spark, folder, SALES_CHANGES, batches) as (
        changes_df,
        checkpoint,
    ):
        run_available_now(
            sales.distinct_sales_stream(warehouse, changes_df, checkpoint)
        )
    return warehouse.read(sales.DISTINCT_SALES).drop(BATCH_ID_COLUMN)


def stream_quality_counts(
    spark: SparkSession,
    folder: str,
    batches: int = REPLAY_BATCHES,
    late_after_days: int = 7,
) -> DataFrame:
    """Count invalid dates and amounts, missing keys and late lines in the sales feed per hour."""
    warehouse = Warehouse.temporary(spark)
    with _replay_source(spark, folder, SALES_CHANGES, batches) as (
        changes_df,
        checkpoint,
    ):
        run_available_now(
            sales.feed_quality_stream(
                warehouse, changes_df, checkpoint, late_after_days
            )
        )
    return warehouse.read(sales.FEED_QUALITY)


@contextmanager
def _replay_source(
    spark: SparkSession, folder: str, table: Table, batches: int
) -> Iterator[tuple[DataFrame, str]]:
    """Yield a stream of a source table and a checkpoint path, both valid within the context."""
    with temporary_folder(spark, "feed") as temp_dir:
        source_df = read_source(spark, folder, table)
        yield replay_as_stream(
            source_df, table, f"{temp_dir}/files", batches
        ), f"{temp_dir}/checkpoint"
