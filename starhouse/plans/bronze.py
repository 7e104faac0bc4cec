"""The bronze load: a full refresh of the raw tables from CSV extracts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.reshape import union_with_label
from starhouse.scratch import stage, temporary_folder
from starhouse.sources.archive import with_file_names
from starhouse.sources.extracts import (
    REJECTION_COLUMNS,
    parse_data_lines,
    create_extract_session,
    is_rejected,
    read_lines,
)
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.load_log import (
    StepResult,
    LoadStep,
    StepInputRejected,
    group_into_stages,
    run_load,
)
from starhouse.warehouse.tables import BRONZE, Table

# One quarantine table per bronze table, holding the lines rejected by its latest load.
QUARANTINE_TABLES = {
    name: Table("audit", f"rejected_{name}", REJECTION_COLUMNS) for name in BRONZE
}


class TooManyRejectedLines(StepInputRejected):
    """Raised when an extract exceeds the allowed percentage of rejected lines."""


def load_bronze_layer(
    warehouse: Warehouse,
    extracts: Mapping[str, str],
    max_rejected_percent: float = 100,
    one_by_one: bool = False,
) -> str:
    """Overwrite each bronze table named in ``extracts`` from its file, folder or glob.

    Lines that don't match the declared schema go to ``audit.rejected_<table>``. A table's load
    fails if they exceed ``max_rejected_percent`` of its lines; 0 allows none. The extract is
    validated before the table is written, so a rejected extract leaves the table unchanged.

    Tables load concurrently, or sequentially with ``one_by_one``, which stops at the first
    failure. Returns the run ID from the load log, or raises ``LoadFailed``.
    """
    steps = build_bronze_steps(warehouse, extracts, max_rejected_percent)
    return run_load(warehouse, group_into_stages(steps, one_by_one))


def build_bronze_steps(
    warehouse: Warehouse, extracts: Mapping[str, str], max_rejected_percent: float
) -> list[LoadStep]:
    """Build the steps for ``load_bronze_layer``, in load order."""
    if unknown_tables := sorted(set(extracts) - set(BRONZE)):
        raise ValueError(f"no such bronze tables: {', '.join(unknown_tables)}")
    load = partial(
        _load_table,
        warehouse,
        create_extract_session(warehouse.spark),
        max_rejected_percent,
    )
    return [
        LoadStep(table, partial(load, table, extracts[name]))
        for name, table in BRONZE.items()
        if name in extracts
    ]


def read_rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined lines of all tables, labeled by target_table."""
    quarantine_dfs = {
        name: warehouse.read(table) for name, table in QUARANTINE_TABLES.items()
    }
    return union_with_label(quarantine_dfs, "target_table")


def _load_table(
    warehouse: Warehouse,
    reading: SparkSession,
    max_percent: float,
    table: Table,
    path: str,
) -> StepResult:
    """Load an extract in two scans: one to validate and quarantine, one to write the table."""
    parsed_df = parse_data_lines(read_lines(reading.read, path), table)
    observation = Observation()
    observed_df = parsed_df.observe(observation, F.count("*").alias("read"))
    with temporary_folder(reading, table.name) as scratch_dir:
        # Stage first: Spark would drop the observed count if a downstream join turned out empty.
        rejected_df = stage(
            observed_df.filter(is_rejected()).drop(*table.columns), scratch_dir
        )
        rejected_count = warehouse.replace(
            QUARANTINE_TABLES[table.name], with_file_names(rejected_df, path)
        )

    read_count = observation.get["read"]
    if rejected_count * 100 > read_count * max_percent:
        reason = f"{rejected_count} of {read_count} lines were rejected, more than {max_percent}%"
        raise TooManyRejectedLines(reason, read_count, rejected_count)
    return StepResult(
        read_count,
        warehouse.replace(table, parsed_df.filter(~is_rejected())),
        rejected_count,
    )
