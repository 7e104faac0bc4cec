"""Maintain the latest record per customer from a stream that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starhouse.incremental.live import LiveTable
from starhouse.operators.reshape import filter_not_null
from starhouse.silver.cleaning import customer_dedup_order, standardize_customer_records
from starhouse.streaming.feeds import build_foreach_batch_writer
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import CLEANED_COLUMNS, CUSTOMERS

STREAMED_CUSTOMERS = LiveTable(
    "crm_cust_info_streamed",
    {**CLEANED_COLUMNS[CUSTOMERS], "records_seen": "bigint"},
    ["cst_id"],
)


def latest_customers_stream(
    warehouse: Warehouse, records: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Build a stream that upserts the latest records into ``silver.crm_cust_info_streamed``.

    The table matches a full load of all raw records received so far. State holds one record and one
    count per customer. There is no watermark, since state must be retained however long a customer
    is inactive. Each micro-batch writes only the customers it contains.
    """
    sort_key = F.struct(*customer_dedup_order(), "cst_create_date")
    latest_df = (
        standardize_customer_records(filter_not_null(records, "cst_id"))
        .groupBy("cst_id")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("records_seen"))
        .select("cst_id", "best.*", "records_seen")
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        STREAMED_CUSTOMERS.put(warehouse, batch_df)
        STREAMED_CUSTOMERS.compact(warehouse)

    return build_foreach_batch_writer(latest_df, "update", checkpoint, upsert_batch)
