"""Command-line interface with one subcommand per scheduled or ad hoc warehouse operation."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import Matching
from starhouse.gold.star import SURROGATE_KEYS, Star
from starhouse.plans.bronze import load_bronze_layer
from starhouse.plans.lifecycle import open_warehouse
from starhouse.plans.merging import follow_merges
from starhouse.plans.publish import (
    PublicationInvalid,
    publish_checked_sales,
    store_snapshot,
)
from starhouse.plans.refresh import refresh
from starhouse.plans.reload import reload_and_report
from starhouse.plans.reports import store_reports
from starhouse.plans.setup import inventory
from starhouse.plans.silver import load_silver_layer, unfinished_tables
from starhouse.plans.updates import MERGE_FUNCTIONS, STREAMS, build_stream_writers
from starhouse.quality import jobs as quality
from starhouse.quality.audit import Findings, audit_warehouse
from starhouse.registry import JOBS
from starhouse.scratch import scratch_scope, stage
from starhouse.session import build_session
from starhouse.sources.archive import resolve_source_folders
from starhouse.sources.parquet import read_bronze
from starhouse.streaming.extracts import read_landed_bronze
from starhouse.streaming.feeds import run_available_now, run_at_interval
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.load_log import (
    LOAD_LOG,
    LoadFailed,
    get_table_statuses,
    find_unfinished_runs,
)
from starhouse.warehouse.tables import BRONZE

Command = Callable[[Namespace], DataFrame | Findings | None]

# Targets of the ``check`` command: a layer's quality suite or an individual quality job.
_CHECKS = {
    layer: JOBS[f"{layer}_quality_report"] for layer in ("bronze", "silver", "gold")
} | {name: job for name, job in JOBS.items() if job.__module__ == quality.__name__}
_LATEST = "latest"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a load, validation or check failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starhouse").setLevel(logging.INFO)
    if options.command is _jobs:
        return _report_result(_jobs(options), options)
    try:
        with scratch_scope(build_session(options.master)):
            return _report_result(options.command(options), options)
    except (LoadFailed, PublicationInvalid) as error:
        print(error, file=sys.stderr)
        return 1


def _report_result(result: DataFrame | Findings | None, options: Namespace) -> int:
    result_df, passed = result if isinstance(result, Findings) else (result, True)
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=False)
    return 0 if passed else 1


def _init(options: Namespace) -> DataFrame:
    """Create any missing layers, tables and views."""
    return inventory(open_warehouse(_open_warehouse(options), options.reset))


def _load_bronze(options: Namespace) -> DataFrame:
    """Overwrite the bronze tables from CSV extracts."""
    warehouse = _open_warehouse(options)
    extract_paths = _resolve_extract_paths(warehouse, options)
    run_id = load_bronze_layer(
        warehouse, extract_paths, options.max_rejected, options.one_by_one
    )
    return _get_run_summary(warehouse, run_id)


def _load_silver(options: Namespace) -> DataFrame:
    """Overwrite the silver tables with cleaned bronze data."""
    warehouse = _open_warehouse(options)
    run_id = load_silver_layer(
        warehouse,
        read_landed_bronze(warehouse) if options.from_landed else warehouse.bronze(),
        options.as_of,
        (
            _get_unfinished_tables(warehouse, options.resume)
            if options.resume
            else tuple(BRONZE)
        ),
        options.strict_dates,
        options.one_by_one,
    )
    return _get_run_summary(warehouse, run_id)


def _refresh(options: Namespace) -> DataFrame:
    """Load bronze and silver from CSV extracts and store a quality report."""
    warehouse = _open_warehouse(options)
    run_id = refresh(
        warehouse,
        _resolve_extract_paths(warehouse, options),
        options.as_of,
        options.max_rejected,
    )
    return _get_run_summary(warehouse, run_id)


def _reload(options: Namespace) -> DataFrame:
    """Overwrite bronze and silver from Parquet tables and report the resulting gold changes."""
    warehouse = _open_warehouse(options)
    return reload_and_report(
        warehouse, read_bronze(warehouse.spark, options.folder), options.as_of
    )


def _log(options: Namespace) -> DataFrame:
    """Show the load log, latest event first. Safe to run during a load."""
    log_df = _open_warehouse(options).read(LOAD_LOG).drop("planned")
    return log_df.orderBy(F.coalesce("ended_at", "started_at").desc())


def _check(options: Namespace) -> Findings:
    """Run a layer's quality suite or an individual quality job on the stored tables."""
    warehouse = _open_warehouse(options)
    job = _CHECKS[options.what]
    job_kwargs = (
        {"as_of": options.as_of} if "as_of" in signature(job).parameters else {}
    )
    result_df = job(warehouse.spark, warehouse, **job_kwargs)
    if job.__name__ not in quality.FAILURE_CONDITIONS:
        return Findings(result_df, passed=True)
    is_failure = F.expr(quality.FAILURE_CONDITIONS[job.__name__])
    staged_df = stage(result_df)
    return Findings(
        staged_df.orderBy(is_failure.desc(), *staged_df.columns),
        staged_df.filter(is_failure).isEmpty(),
    )


def _audit(options: Namespace) -> Findings:
    """List all rows in the stored silver tables and gold views that fail a quality check."""
    return audit_warehouse(_open_warehouse(options), options.as_of)


def _publish(options: Namespace) -> None:
    """Materialize the star schema, its reports or its validated sales as gold tables."""
    warehouse = _open_warehouse(options)
    if options.what == "snapshot":
        store_snapshot(warehouse, warehouse.silver())
    elif options.what == "reports":
        store_reports(warehouse, warehouse.silver(), options.as_of)
    else:
        publish_checked_sales(
            warehouse, Star.over(warehouse.silver(), SURROGATE_KEYS).fact
        )


def _sql(options: Namespace) -> DataFrame:
    """Run a SQL query against the warehouse, such as SELECT * FROM gold.fact_sales."""
    warehouse = open_warehouse(_open_warehouse(options))
    if options.merged:
        follow_merges(warehouse)
    return warehouse.spark.sql(options.text)


def _merge(options: Namespace) -> None:
    """Merge a Parquet batch of changed rows into the live silver table."""
    MERGE_FUNCTIONS[options.what](
        _open_warehouse(options), options.changes, options.afresh
    )


def _stream(options: Namespace) -> None:
    """Process new files in a landing folder, either once or at a fixed trigger interval."""
    writers = build_stream_writers(
        _open_warehouse(options), options.what, options.folder, options.checkpoint
    )
    if options.every:
        run_at_interval(*writers, every_seconds=options.every)
    else:
        run_available_now(*writers)


def _job(options: Namespace) -> DataFrame:
    """Run a job on a folder of Parquet source tables."""
    return JOBS[options.name](build_session(options.master), options.folder)


def _jobs(options: Namespace) -> None:
    """List the available jobs with a summary of each."""
    for name, job in JOBS.items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _open_warehouse(options: Namespace) -> Warehouse:
    matching = Matching.IGNORE_CASE if options.ignore_case else Matching.EXACT
    return Warehouse(
        build_session(options.master), options.warehouse, options.prefix, matching
    )


def _get_unfinished_tables(warehouse: Warehouse, run_id: str) -> list[str]:
    run_ids = find_unfinished_runs(warehouse) if run_id == _LATEST else [run_id]
    if not run_ids:
        raise SystemExit("the log shows no unfinished run")
    return unfinished_tables(warehouse, run_ids[0])


def _resolve_extract_paths(warehouse: Warehouse, options: Namespace) -> dict[str, str]:
    discovered_paths = (
        resolve_source_folders(warehouse.spark, options.extracts)
        if options.extracts
        else {}
    )
    if not discovered_paths and not options.source:
        raise SystemExit("name a folder of extracts or at least one --source")
    return discovered_paths | dict(options.source)


def _get_run_summary(warehouse: Warehouse, run_id: str) -> DataFrame:
    return (
        get_table_statuses(warehouse, run_id)
        .orderBy("load_order")
        .drop("started_at", "ended_at")
    )


def _table_and_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in BRONZE or not path:
        raise ArgumentTypeError(f"expected TABLE=PATH with one of {', '.join(BRONZE)}")
    return table, path


def _build_parser() -> ArgumentParser:
    common_args = ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common_args.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    warehouse_args = ArgumentParser(add_help=False, parents=[common_args])
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    warehouse_args.add_argument(
        "--prefix", default="", help="prefix of its schemas in the catalog"
    )
    warehouse_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day taken as today",
    )
    warehouse_args.add_argument(
        "--ignore-case",
        action="store_true",
        help="match keys whatever their case and end spaces",
    )

    csv_args = ArgumentParser(add_help=False, parents=[warehouse_args])
    csv_args.add_argument(
        "extracts", nargs="?", help="folder with one subfolder per bronze table"
    )
    csv_args.add_argument(
        "--source",
        type=_table_and_path,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="file, folder or glob for one table",
    )
    csv_args.add_argument(
        "--max-rejected",
        type=float,
        default=100,
        help="percent of bad lines a table may have",
    )

    parser = ArgumentParser(
        prog="starhouse", description="A layered sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    init_parser = add_command("init", _init, warehouse_args)
    init_parser.add_argument(
        "--reset", action="store_true", help="drop every table and view first"
    )

    bronze_parser = add_command("load-bronze", _load_bronze, csv_args)
    silver_parser = add_command("load-silver", _load_silver, warehouse_args)
    for load_parser in (bronze_parser, silver_parser):
        load_parser.add_argument(
            "--one-by-one", action="store_true", help="stop at the first failure"
        )
    silver_parser.add_argument(
        "--resume",
        nargs="?",
        const=_LATEST,
        metavar="RUN_ID",
        help="load only what that run, or else the latest unfinished one, left undone",
    )
    silver_parser.add_argument(
        "--strict-dates", action="store_true", help="fail on impossible dates"
    )
    silver_parser.add_argument(
        "--from-landed", action="store_true", help="read the streamed bronze"
    )

    add_command("refresh", _refresh, csv_args)
    add_command("reload", _reload, warehouse_args).add_argument(
        "folder", help="the six source tables as Parquet"
    )
    add_command("log", _log, warehouse_args)
    add_command("check", _check, warehouse_args).add_argument(
        "what",
        choices=_CHECKS,
        metavar="what",
        help="bronze, silver, gold or a quality job",
    )
    add_command("audit", _audit, warehouse_args)
    publish_parser = add_command("publish", _publish, warehouse_args)
    publish_parser.add_argument(
        "what", choices=["snapshot", "reports", "checked-sales"]
    )

    sql_parser = add_command("sql", _sql, warehouse_args)
    sql_parser.add_argument("text")
    sql_parser.add_argument(
        "--merged", action="store_true", help="let gold show the merged tables"
    )

    merge_parser = add_command("merge", _merge, warehouse_args)
    merge_parser.add_argument("what", choices=MERGE_FUNCTIONS)
    merge_parser.add_argument(
        "changes", help="Parquet rows of the source table, with arrived_at"
    )
    merge_parser.add_argument(
        "--afresh", action="store_true", help="start over from bronze first"
    )

    stream_parser = add_command("stream", _stream, warehouse_args)
    stream_parser.add_argument("what", choices=STREAMS)
    stream_parser.add_argument("folder", help="where the files land")
    stream_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's state"
    )
    stream_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running at this pace"
    )

    job_parser = add_command("job", _job, common_args)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="see the command jobs"
    )
    job_parser.add_argument("folder")
    add_command("jobs", _jobs)
    return parser
