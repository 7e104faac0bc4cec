"""Ingest CSV extracts into bronze as they arrive, processing each file exactly once."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starhouse.operators.reshape import union_with_label
from starhouse.sources.archive import with_file_names
from starhouse.sources.extracts import (
    REJECTION_COLUMNS,
    parse_data_lines,
    create_extract_session,
    is_rejected,
    read_lines,
)
from starhouse.streaming.feeds import (
    FILES_PER_BATCH,
    build_foreach_batch_writer,
    build_file_stream_reader,
)
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import BRONZE, Layer, Table

LANDED_TABLES = {
    name: Table.in_batches(
        "bronze", f"{name}_landed", {**table.columns, "file_name": "string"}
    )
    for name, table in BRONZE.items()
}
LANDED_QUARANTINE_TABLES = {
    name: Table.in_batches("audit", f"rejected_{name}_landed", REJECTION_COLUMNS)
    for name in BRONZE
}


def build_extract_streams(
    warehouse: Warehouse,
    source_folders: Mapping[str, str],
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> list[DataStreamWriter]:
    """Build one stream per table that appends its source files to ``bronze.<table>_landed``.

    Lines are validated as in the full load and tagged with their file name. Rejected lines are
    quarantined in ``audit.rejected_<table>_landed``. Files must arrive atomically.
    """
    extract_session = create_extract_session(warehouse.spark)

    def build_stream(name: str, path: str) -> DataStreamWriter:
        lines_df = read_lines(
            build_file_stream_reader(extract_session, files_per_batch), path
        )
        write_batch = partial(_write_extract_batch, warehouse, name, path)
        return build_foreach_batch_writer(
            lines_df, "append", f"{checkpoint}/{name}", write_batch
        )

    return [build_stream(name, path) for name, path in source_folders.items()]


def read_landed_bronze(warehouse: Warehouse) -> Layer:
    """Read all rows ingested so far as a bronze layer that silver can be loaded from."""
    return Layer(
        lambda name: warehouse.read(LANDED_TABLES[name]).select(*BRONZE[name].columns)
    )


def summarize_landed_files(warehouse: Warehouse) -> DataFrame:
    """Count the loaded and rejected rows for each file that contains data lines."""

    def read_file_names(tables: Mapping[str, Table]) -> DataFrame:
        dfs = {
            name: warehouse.read(table).select("file_name")
            for name, table in tables.items()
        }
        return union_with_label(dfs, "target_table")

    dfs_by_status = {
        "rows_loaded": read_file_names(LANDED_TABLES),
        "rows_rejected": read_file_names(LANDED_QUARANTINE_TABLES),
    }
    return (
        union_with_label(dfs_by_status, "fate")
        .groupBy("target_table", "file_name")
        .agg(
            *(
                F.count_if(F.col("fate") == status).alias(status)
                for status in dfs_by_status
            )
        )
    )


def _write_extract_batch(
    warehouse: Warehouse, name: str, path: str, raw: DataFrame, batch: int
) -> None:
    parsed_df = with_file_names(parse_data_lines(raw, BRONZE[name]), path)
    warehouse.write_batch(
        LANDED_QUARANTINE_TABLES[name], parsed_df.filter(is_rejected()), batch
    )
    warehouse.write_batch(LANDED_TABLES[name], parsed_df.filter(~is_rejected()), batch)
