"""File stream sources and shared streaming utilities.

Every stream is returned as an unstarted ``DataStreamWriter``. Pass it to ``run_available_now`` to
process the available data and stop, or to ``run_at_interval`` to keep it running.

A stream's progress and state are stored in its ``checkpoint`` folder. Each sink either writes by
batch id or writes absolute values, so retrying a micro-batch after a failure is idempotent. The
checkpoint and target tables must stay in sync: reset both or neither.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starhouse.session import (
    STREAM_SETTINGS,
    clone_with_max_partitions,
    with_default_settings,
)
from starhouse.warehouse.tables import Table

# Limits the micro-batch size when there is a backlog.
FILES_PER_BATCH = 1000

_ROWS_PER_STATE_PARTITION = 1_000_000
# By default Spark ignores files over a week older than the newest, which would skip restored files.
_UNLIMITED_FILE_AGE = "3650000d"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a reader that processes every file exactly once, regardless of modification time."""
    reader = with_default_settings(spark, STREAM_SETTINGS).readStream
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )


def read_feed(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream with the table's declared schema."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(table.schema)
        .parquet(folder)
    )


def replay_as_stream(
    df: DataFrame, table: Table, folder: str, batches: int
) -> DataFrame:
    """Write ``df`` to an empty ``folder`` and stream it back in about ``batches`` micro-batches.

    This backfills a stream's tables from historical data using the same code path as the live feed.
    """
    spark, row_count = df.sparkSession, df.count()
    df.write.option("maxRecordsPerFile", ceil(row_count / batches)).parquet(
        folder, mode="append"
    )
    # Spark never coalesces state partitions, and each one writes files in every micro-batch.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_PARTITION
    )
    return read_feed(
        clone_with_max_partitions(spark, max_partitions),
        folder,
        table,
        compute_files_per_batch(spark, folder, batches),
    )


def compute_files_per_batch(spark: SparkSession, folder: str, batches: int) -> int:
    """Return the files per batch that split ``folder`` into ``batches`` micro-batches.

    The result is capped at ``FILES_PER_BATCH``, so a large folder takes more batches.
    """
    file_count = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).count()
    return min(max(ceil(file_count / batches), 1), FILES_PER_BATCH)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    output_mode: str,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch and its batch id."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write_batch)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run streams concurrently over all data that arrived since their checkpoints, then stop."""
    with _managed_queries(writers, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


def run_at_interval(*writers: DataStreamWriter, every_seconds: int) -> None:
    """Run streams concurrently on a fixed trigger interval until one fails or is stopped."""
    with _managed_queries(
        writers, processingTime=f"{every_seconds} seconds"
    ) as queries:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            continue


@contextmanager
def _managed_queries(
    writers: Sequence[DataStreamWriter], **trigger
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        yield queries
    finally:
        for query in queries:
            query.stop()


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which is unique per batch and stable across retries."""
    return stream_df.withColumn("_batch_time", F.current_timestamp())


def is_new_in_batch() -> Column:
    """Return an aggregate expression that is true for groups first seen in this micro-batch.

    Requires the column added by ``with_batch_time``. Filtering on it emits each group once, like
    ``dropDuplicates``, but duplicates are partially aggregated before the shuffle, so a heavily
    duplicated row doesn't cause skew.
    """
    return F.min("_batch_time") == F.max("_batch_time")
