"""Run the steps of a load, writing an audit log record as each one starts and ends."""

import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starhouse.operators.dedup import deduplicate_by_key
from starhouse.operators.reshape import filter_not_null
from starhouse.session import run_concurrently
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import Table, parse_ddl_columns

logger = logging.getLogger(__name__)

STARTED = "started"
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

# One row when a table load starts and one when it ends. Rows with a null table_name are run-level
# records, and the first of them lists the planned tables.
LOAD_LOG = Table(
    "audit",
    "load_log",
    parse_ddl_columns("""
        run_id string, load_order int, layer string, table_name string, status string,
        started_at timestamp, ended_at timestamp, seconds double, rows_read bigint,
        rows_written bigint, rows_rejected bigint, null_values bigint, message string,
        planned array<string>
    """),
    file_format="json",
)


@dataclass(frozen=True)
class StepResult:
    """Metrics logged for a step. After a failure, ``rows_written`` is the table's row count."""

    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    null_values: int | None = None
    message: str | None = None


@dataclass(frozen=True)
class LoadStep:
    """A target table and the function that loads it."""

    table: Table
    load: Callable[[], StepResult]


class StepInputRejected(ValueError):
    """Raised when a step rejects the input it has read. Carries the row counts for the log."""

    def __init__(self, reason: str, rows_read: int, rows_rejected: int = 0) -> None:
        super().__init__(reason)
        self.counts = {"rows_read": rows_read, "rows_rejected": rows_rejected}


class LoadFailed(RuntimeError):
    """Raised when a table fails to load. Completed tables stay loaded; see the log for details."""

    def __init__(self, run_id: str, table: Table, reason: str) -> None:
        super().__init__(
            f"load {run_id} stopped at {table.layer}.{table.name}: {reason}"
        )
        self.run_id = run_id
        self.table = table


def run_load(warehouse: Warehouse, stages: Sequence[Sequence[LoadStep]]) -> str:
    """Run the stages in order, and the steps within each stage concurrently. Return the run ID.

    If a step fails, the remaining stages are skipped and ``LoadFailed`` is raised.
    """
    run_id = uuid4().hex
    steps = [step for stage in stages for step in stage]
    planned_tables = [f"{step.table.layer}.{step.table.name}" for step in steps]
    log_run_end = _log_start(warehouse, {"run_id": run_id}, planned=planned_tables)
    results: list[StepResult] = []

    def run_step(step: LoadStep) -> None:
        context = {
            "run_id": run_id,
            "load_order": steps.index(step) + 1,
            "layer": step.table.layer,
        }
        log_step_end = _log_start(warehouse, {**context, "table_name": step.table.name})
        try:
            result, failure = step.load(), None
        except Exception as error:
            result, failure = _build_failure_result(warehouse, step.table, error), error
        results.append(result)
        log_step_end(FAILED if failure else LOADED, result)
        if failure:
            raise LoadFailed(run_id, step.table, result.message) from failure

    try:
        for stage in stages:
            run_concurrently(
                warehouse.spark, [partial(run_step, step) for step in stage]
            )
    except LoadFailed as failure:
        log_run_end(FAILED, _aggregate_results(results, str(failure)))
        raise
    log_run_end(LOADED, _aggregate_results(results))
    return run_id


def group_into_stages(
    steps: Sequence[LoadStep], sequential: bool
) -> list[Sequence[LoadStep]]:
    """Group independent steps into one stage or, if ``sequential``, one stage each to fail fast."""
    return [[step] for step in steps] if sequential else [steps]


def replace_table(warehouse: Warehouse, table: Table, rows: DataFrame) -> StepResult:
    """Overwrite a table with ``rows``, counting null values during the write."""
    observation = Observation()
    null_count_sql = " + ".join(f"count_if({name} IS NULL)" for name in rows.columns)
    row_count = warehouse.replace(
        table, rows.observe(observation, F.expr(null_count_sql).alias("nulls"))
    )
    return StepResult(
        rows_read=row_count,
        rows_written=row_count,
        null_values=observation.get["nulls"],
    )


def get_table_statuses(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the latest log row for each table in a run, marking unstarted tables as 'skipped'."""
    log_df = warehouse.read(LOAD_LOG).filter(F.col("run_id") == run_id)
    planned_df = log_df.select(
        "run_id", F.posexplode("planned").alias("place", "name")
    ).select(
        "run_id",
        (F.col("place") + 1).alias("load_order"),
        F.substring_index("name", ".", 1).alias("layer"),
        F.substring_index("name", ".", -1).alias("table_name"),
        F.lit(SKIPPED).alias("status"),
    )
    statuses_df = (
        filter_not_null(log_df, "table_name")
        .drop("planned")
        .unionByName(planned_df, allowMissingColumns=True)
    )
    return deduplicate_by_key(
        statuses_df, ["load_order"], [F.desc("ended_at"), F.desc("started_at")]
    )


def find_unfinished_runs(warehouse: Warehouse) -> list[str]:
    """Return the IDs of runs that are in progress or were killed, most recent first."""
    by_run = (
        warehouse.read(LOAD_LOG).filter(F.col("table_name").isNull()).groupBy("run_id")
    )
    runs_df = by_run.agg(
        F.min("started_at").alias("start"), F.max("ended_at").alias("end")
    )
    return [
        run.run_id
        for run in runs_df.filter("end IS NULL").orderBy(F.desc("start")).collect()
    ]


def _log_start(
    warehouse: Warehouse, context: dict[str, object], **details: object
) -> Callable[[str, StepResult], None]:
    """Log the start of a run or table load, and return a callback that logs its result."""
    started_at = datetime.now(UTC)

    def log_status(status: str, **fields: object) -> None:
        record = {
            **context,
            "status": status,
            "started_at": started_at.isoformat(),
            **fields,
        }
        logger.log(
            logging.ERROR if status == FAILED else logging.INFO, json.dumps(record)
        )
        warehouse.append_record(LOAD_LOG, record)

    def log_end(status: str, result: StepResult) -> None:
        ended_at = datetime.now(UTC)
        seconds = (ended_at - started_at).total_seconds()
        log_status(
            status, ended_at=ended_at.isoformat(), seconds=seconds, **asdict(result)
        )

    log_status(STARTED, **details)
    return log_end


def _build_failure_result(
    warehouse: Warehouse, table: Table, error: Exception
) -> StepResult:
    counts = dict(error.counts) if isinstance(error, StepInputRejected) else {}
    # A failure to read the table must not mask the original error.
    with suppress(Exception):
        counts["rows_written"] = warehouse.read(table).count()
    return StepResult(**counts, message=f"{type(error).__name__}: {error}")


def _aggregate_results(
    results: Sequence[StepResult], message: str | None = None
) -> StepResult:
    return StepResult(
        sum(result.rows_read for result in results),
        sum(result.rows_written for result in results),
        sum(result.rows_rejected for result in results),
        message=message,
    )
