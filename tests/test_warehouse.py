"""Tests for warehouse setup, reopening and reset, gold views, and publishing."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from starhouse.gold.jobs import gold_catalog
from starhouse.plans.lifecycle import reset_and_report
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import BRONZE, LOCATIONS, Table
from tests.support import (
    collect_multiset,
    make_df,
    reopen_warehouse,
)


def add_user_objects(spark, warehouse, external_path: str) -> Table:
    user_table = Table("silver", "notes", {"id": "bigint"})
    warehouse.replace(user_table, spark.range(2))
    warehouse.create_layer("gold")
    spark.range(3).write.saveAsTable(warehouse.name_of("gold", "mine"))
    spark.range(4).write.saveAsTable(
        warehouse.name_of("gold", "linked"), path=external_path
    )
    spark.sql(f"CREATE VIEW {warehouse.name_of('gold', 'look')} AS SELECT 1 AS one")
    return user_table


def test_reset_reports_dropped_objects(spark, warehouse, tmp_path):
    add_user_objects(spark, warehouse, str(tmp_path / "outside"))
    report = reset_and_report(warehouse)
    assert report.filter("rows_before = 0 AND rows_after = 0").count() == 15
    assert set(
        collect_multiset(
            report.filter("rows_after IS NULL").drop("layer", "rows_after")
        )
    ) == {
        ("notes", "table", 2),
        ("mine", "table", 3),
        ("linked", "table", 4),
        ("look", "view", 1),
    }


def test_prefix_cannot_be_reused_with_different_root(spark, warehouse, tmp_path):
    warehouse.create(BRONZE[LOCATIONS])
    with pytest.raises(ValueError, match="in use elsewhere"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).read(
            BRONZE[LOCATIONS]
        )


def test_replace_preserves_rows_on_failure_and_truncates_on_empty_input(
    spark, warehouse
):
    table = Table("gold", "numbers", {"id": "bigint"})
    assert warehouse.replace(table, spark.range(3)) == 3
    with pytest.raises(Exception, match="outage"):
        warehouse.replace(
            table, spark.range(100).filter("assert_true(id < 99, 'outage') IS NULL")
        )
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert collect_multiset(instance.read(table)) == collect_multiset(
            spark.range(3)
        )
    assert warehouse.replace(table, spark.range(0)) == 0
    assert warehouse.read(table).isEmpty()


def test_replace_partitions_clears_target_partitions_without_new_rows(spark, warehouse):
    table = Table("gold", "parts", {"value": "int", "part": "int"}, "part")
    warehouse.replace(table, make_df(spark, table.schema, [(10, 1), (20, 2), (30, 3)]))
    moved_df = warehouse.read(table).filter("part = 1").withColumn("part", F.lit(2))
    warehouse.replace_partitions(table, moved_df, [1, 2])
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert collect_multiset(instance.read(table)) == Counter([(10, 2), (30, 3)])
