"""Full refresh: load CSV extracts through bronze and silver, then validate the gold star schema."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from starhouse.gold.star import SURROGATE_KEYS, Star
from starhouse.operators.reshape import union_with_label
from starhouse.plans.bronze import build_bronze_steps
from starhouse.plans.setup import set_up
from starhouse.plans.silver import silver_steps
from starhouse.quality.suites import check_silver, check_star
from starhouse.scratch import temporary_folder
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.load_log import StepResult, LoadStep, replace_table, run_load
from starhouse.warehouse.tables import LOAD_TIME_COLUMN, Table, parse_ddl_columns

QUALITY_REPORT = Table(
    "audit",
    "quality_report",
    parse_ddl_columns(
        f"layer string, check_name string, violations bigint, passed boolean, {LOAD_TIME_COLUMN} timestamp"
    ),
)


def refresh(
    warehouse: Warehouse,
    extracts: Mapping[str, str],
    as_of: date,
    max_rejected_percent: float = 100,
) -> str:
    """Create missing objects, reload bronze and silver, and write a quality report.

    All steps are logged as a single run, whose ID is returned. Failed checks are reported but
    don't remove any rows. Raises ``LoadFailed`` if a table cannot be loaded.
    """
    set_up(warehouse)
    stages = [
        build_bronze_steps(warehouse, extracts, max_rejected_percent),
        silver_steps(warehouse, warehouse.bronze(), as_of),
        [LoadStep(QUALITY_REPORT, lambda: store_quality_report(warehouse, as_of))],
    ]
    return run_load(warehouse, stages)


def store_quality_report(warehouse: Warehouse, as_of: date) -> StepResult:
    """Run the silver and gold suites on the stored tables and replace ``audit.quality_report``."""
    silver = warehouse.silver()
    with temporary_folder(warehouse.spark, "quality") as scratch_dir:
        star = Star.over(silver, SURROGATE_KEYS, scratch_dir)
        suite_results = {
            "silver": check_silver(silver, as_of),
            "gold": check_star(star),
        }
        step_result = replace_table(
            warehouse, QUALITY_REPORT, union_with_label(suite_results, "layer")
        )
    failed_count = warehouse.read(QUALITY_REPORT).filter(~F.col("passed")).count()
    return replace(
        step_result,
        message=f"{failed_count} of {step_result.rows_written} checks found violations",
    )
