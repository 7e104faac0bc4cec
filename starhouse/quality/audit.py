"""Row-level audit of a stored warehouse, to detect corruption introduced after cleaning."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.gold.dimensions import DIMENSIONS
from starhouse.operators.reshape import union_all
from starhouse.operators.sieve import prefiltered_semi_join
from starhouse.plans.setup import gold_views
from starhouse.quality.links import is_orphan
from starhouse.quality.rules import find_duplicate_values, count_occurrences
from starhouse.quality.suites import PRIMARY_KEYS, build_silver_rules
from starhouse.quality.timelines import find_invalid_versions
from starhouse.scratch import scratch_scope, stage
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import PRODUCTS


class Findings(NamedTuple):
    """The rows reported by a check and whether it passed."""

    rows: DataFrame
    passed: bool


def audit_warehouse(warehouse: Warehouse, as_of: date) -> Findings:
    """Run all row-level checks on the stored silver tables and gold views without modifying them.

    Returns one row per check and failing row: ``check_name``, the row's first column as
    ``record_id``, and its values as JSON in ``detail``. All rows with a duplicate key are reported.
    """
    silver = warehouse.silver()
    gold = gold_views(warehouse)
    with scratch_scope(warehouse.spark) as stage_result:
        violation_dfs = [
            _find_violations(silver[name], rules)
            for name, rules in build_silver_rules(as_of).items()
        ]
        for name, (check_name, column) in PRIMARY_KEYS.items():
            invalid_keys = count_occurrences(silver[name].select(column)).filter(
                f"row_count > 1 OR {column} IS NULL"
            )
            violation_dfs.append(
                _flag_all_rows(
                    filter_by_keys(silver[name], invalid_keys, column), check_name
                )
            )
        violation_dfs.append(
            _flag_all_rows(find_invalid_versions(silver[PRODUCTS]), "product_timeline")
        )

        for dimension in DIMENSIONS:
            dimension_df = stage(gold[dimension.name])
            for key in (dimension.key, dimension.business_key):
                duplicates = filter_by_keys(
                    dimension_df, find_duplicate_values(dimension_df, key), key
                )
                violation_dfs.append(_flag_all_rows(duplicates, f"{key}_unique"))
        violation_dfs.append(
            _flag_all_rows(gold["fact_sales"].filter(is_orphan()), "fact_orphans")
        )
        all_violations = stage_result(union_all(violation_dfs))
    return Findings(all_violations, all_violations.isEmpty())


def filter_by_keys(df: DataFrame, invalid_keys: DataFrame, column: str) -> DataFrame:
    """Return rows matching ``invalid_keys``. These are rare, so avoid shuffling the rest."""
    return prefiltered_semi_join(df, stage(invalid_keys), [column])


def _find_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate all rules in a single scan and return one row per violation."""
    failed_checks = F.array(
        *(
            F.when(is_violation, check_name)
            for check_name, is_violation in rules.items()
        )
    )
    violations = df.withColumn("_check", F.explode(failed_checks)).filter(
        "_check IS NOT NULL"
    )
    return violations.select(
        F.col("_check").alias("check_name"), *_build_audit_columns(df)
    )


def _flag_all_rows(df: DataFrame, check_name: str) -> DataFrame:
    return df.select(F.lit(check_name).alias("check_name"), *_build_audit_columns(df))


def _build_audit_columns(df: DataFrame) -> tuple[Column, Column]:
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return F.col(df.columns[0]).cast("string").alias("record_id"), row_json.alias(
        "detail"
    )
