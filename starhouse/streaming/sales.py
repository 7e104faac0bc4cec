"""Structured Streaming queries over the raw sales feed.

None of them sets a watermark. Orders arrive months late and some are dated decades ahead, so any
watermark would either drop valid lines or finalise every month at once.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starhouse.functions.amounts import is_inconsistent
from starhouse.functions.dates import date_from_integer, hour_start, month_start
from starhouse.functions.numbers import total
from starhouse.gold.star import Star
from starhouse.incremental.deliveries import ARRIVAL
from starhouse.operators.reshape import filter_not_null
from starhouse.plans.publish import FACT_SCHEMA
from starhouse.silver.cleaning import clean_sales
from starhouse.streaming.feeds import (
    build_foreach_batch_writer,
    is_new_in_batch,
    with_batch_time,
)
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import (
    BATCH_ID_COLUMN,
    BRONZE,
    SALES,
    SALES_AMOUNT_COLUMNS,
    Table,
    parse_ddl_columns,
)

_MONTHLY_SUM_COLUMNS = ("line_count", "total_sales", "total_quantity")
_MONTHLY_COLUMNS = {
    "sales_month": "date",
    **dict.fromkeys([*_MONTHLY_SUM_COLUMNS, "customer_count"], "bigint"),
}

STREAMED_FACT = Table.in_batches("gold", "fact_sales_streamed", FACT_SCHEMA)
DISTINCT_SALES = Table.in_batches("bronze", "crm_sales_distinct", BRONZE[SALES].columns)
STREAMED_MONTHLY_TOTALS = Table("gold", "monthly_totals_streamed", _MONTHLY_COLUMNS)
# Snapshots of the totals after each of the last two micro-batches. A replayed batch starts from
# the previous snapshot, so its new customers are never double-counted.
MONTHLY_PROGRESS = Table.in_batches("audit", "monthly_progress", _MONTHLY_COLUMNS)
FEED_QUALITY = Table(
    "audit",
    "sales_feed_quality",
    parse_ddl_columns("""
        arrival_hour timestamp_ntz, line_count bigint, bad_order_dates bigint, bad_amounts bigint,
        missing_keys bigint, late_lines bigint
    """),
)
SALES_STREAM_TABLES = (
    STREAMED_FACT,
    DISTINCT_SALES,
    STREAMED_MONTHLY_TOTALS,
    MONTHLY_PROGRESS,
    FEED_QUALITY,
)


def build_fact_stream(
    warehouse: Warehouse,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    checkpoint: str,
) -> DataStreamWriter:
    """Clean incoming lines, look up dimension keys and append to ``gold.fact_sales_streamed``.

    Pass materialised dimensions, such as a snapshot's, so that surrogate keys are stable across
    batches and restarts. Each micro-batch is joined as a batch query, so Spark handles key skew.
    """

    def write_batch(cleaned_df: DataFrame, batch: int) -> None:
        warehouse.write_batch(
            STREAMED_FACT, Star(customers, products, cleaned_df).fact, batch
        )

    return build_foreach_batch_writer(
        clean_sales(lines), "append", checkpoint, write_batch
    )


def distinct_sales_stream(
    warehouse: Warehouse, lines: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Deduplicate raw lines into ``bronze.crm_sales_distinct``, however late duplicates arrive."""
    grouped_lines = with_batch_time(lines).groupBy(*BRONZE[SALES].columns)
    distinct_df = grouped_lines.agg(is_new_in_batch().alias("is_new"))
    write_batch = partial(warehouse.write_batch, DISTINCT_SALES)
    return build_foreach_batch_writer(
        distinct_df.filter("is_new"), "update", checkpoint, write_batch
    )


def monthly_sales_stream(
    warehouse: Warehouse, lines: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Aggregate lines, revenue, units and distinct customers into ``gold.monthly_totals_streamed``.

    The state store has one row per month for the sums, and one per month and customer to detect
    repeat customers. This gives an exact distinct count without collecting a month's customers
    in one partition, and the cost of a batch depends only on its own size.
    """
    month_customer_keys = ["sales_month", "sls_cust_id"]
    aggregates_df = (
        filter_not_null(clean_sales(with_batch_time(lines)), "sls_order_dt")
        .withColumn("sales_month", month_start("sls_order_dt"))
        .groupingSets([["sales_month"], month_customer_keys], *month_customer_keys)
        .agg(
            (F.grouping("sls_cust_id") == 1).alias("is_whole_month"),
            is_new_in_batch().alias("is_new"),
            F.count("*").alias("line_count"),
            total("sls_sales").alias("total_sales"),
            total("sls_quantity").alias("total_quantity"),
        )
    )
    return build_foreach_batch_writer(
        aggregates_df, "update", checkpoint, partial(_upsert_monthly_totals, warehouse)
    )


def _upsert_monthly_totals(
    warehouse: Warehouse, changed: DataFrame, batch: int
) -> None:
    """Upsert the sums of the changed months and add their new customers to the customer count."""
    is_whole_month = F.col("is_whole_month")
    updates_df = changed.groupBy("sales_month").agg(
        *(
            F.max(F.when(is_whole_month, F.col(name))).alias(name)
            for name in _MONTHLY_SUM_COLUMNS
        ),
        F.count(F.when(F.col("is_new"), F.col("sls_cust_id"))).alias("customer_count"),
        F.lit(batch).alias(BATCH_ID_COLUMN),
    )

    def read_totals_as_of(batch_id: int) -> DataFrame:
        return warehouse.read(MONTHLY_PROGRESS).filter(
            F.col(BATCH_ID_COLUMN) == batch_id
        )

    previous_ids = [
        batch_id
        for batch_id in warehouse.batch_numbers(MONTHLY_PROGRESS)
        if batch_id < batch
    ]
    by_month = updates_df.unionByName(
        read_totals_as_of(max(previous_ids, default=-1))
    ).groupBy("sales_month")
    totals_df = by_month.agg(
        *(F.max_by(name, BATCH_ID_COLUMN).alias(name) for name in _MONTHLY_SUM_COLUMNS),
        F.sum("customer_count").alias("customer_count"),
    )
    warehouse.write_batch(MONTHLY_PROGRESS, totals_df, batch)
    warehouse.replace(STREAMED_MONTHLY_TOTALS, read_totals_as_of(batch))
    for batch_id in previous_ids[:-1]:
        warehouse.drop_partition(MONTHLY_PROGRESS, batch_id)


def feed_quality_stream(
    warehouse: Warehouse, changes: DataFrame, checkpoint: str, late_after_days: int = 7
) -> DataStreamWriter:
    """Maintain data quality metrics per arrival hour in ``audit.sales_feed_quality``.

    A line is late when it arrives more than ``late_after_days`` after its order date.
    """
    order_date = date_from_integer(F.col("sls_order_dt"))
    has_null_key = (
        F.isnull("sls_ord_num") | F.isnull("sls_prd_key") | F.isnull("sls_cust_id")
    )
    days_late = F.datediff(F.col(ARRIVAL).cast("date"), order_date)
    hourly_metrics_df = changes.groupBy(
        hour_start(F.col(ARRIVAL)).alias("arrival_hour")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(order_date.isNull()).alias("bad_order_dates"),
        F.count_if(is_inconsistent(*map(F.col, SALES_AMOUNT_COLUMNS))).alias(
            "bad_amounts"
        ),
        F.count_if(has_null_key).alias("missing_keys"),
        F.count_if(days_late > late_after_days).alias("late_lines"),
    )

    def overwrite_metrics(metrics_df: DataFrame, _batch: int) -> None:
        warehouse.replace(FEED_QUALITY, metrics_df)

    return build_foreach_batch_writer(
        hourly_metrics_df, "complete", checkpoint, overwrite_metrics
    )
