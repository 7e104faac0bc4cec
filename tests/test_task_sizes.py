"""Tests that the partition count scales with table size so that task size stays bounded."""

import re
from math import ceil
from pathlib import Path

import pytest

from starhouse import session
from starhouse.sources.parquet import read_bronze
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import BRONZE, SALES
from tests.support import get_physical_plan

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = 8192


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session with two shuffle partitions that treats the small test tables as large."""
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", PARTITION_BYTES)
    overrides = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return session.clone_session(spark, overrides)


@pytest.fixture
def width(small_folder) -> int:
    num_partitions = ceil(
        Path(small_folder, f"{SALES}.parquet").stat().st_size / PARTITION_BYTES
    )
    assert num_partitions > 2
    return num_partitions


def test_partition_count_only_increases_and_respects_user_settings(narrow):
    for num_partitions, expected in [(2, None), (5, "5"), (50, "50"), (9, "50")]:
        session.tune_partitions_for_size(narrow, num_partitions * PARTITION_BYTES)
        assert narrow.conf.get(INITIAL_PARTITIONS_KEY, None) == expected
    user_settings = {
        INITIAL_PARTITIONS_KEY: "7",
        "spark.sql.files.maxPartitionBytes": "1g",
    }
    user_session = session.clone_session(narrow, user_settings)
    session.tune_partitions_for_size(user_session, 500 * PARTITION_BYTES)
    assert {key: user_session.conf.get(key) for key in user_settings} == user_settings


def test_reading_stored_table_increases_initial_partitions(
    warehouse, narrow, small_folder
):
    writer_session = session.clone_session(narrow, {})
    sales_df = read_bronze(writer_session, small_folder)[SALES]
    Warehouse(writer_session, warehouse.root, warehouse.prefix).replace(
        BRONZE[SALES], sales_df
    )
    Warehouse(narrow, warehouse.root, warehouse.prefix).read(BRONZE[SALES])
    assert int(narrow.conf.get(INITIAL_PARTITIONS_KEY)) > 2


def test_moderately_skewed_key_triggers_skew_join(narrow):
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        narrow.conf.set(f"spark.sql.adaptive.{name}", "2k")
    session.tune_partitions_for_size(narrow, 24 * PARTITION_BYTES)
    skewed_df = narrow.range(48_000).selectExpr(
        "if(id % 10 = 0, 0, id) AS id", "md5(string(id))"
    )
    joined_df = skewed_df.join(narrow.range(48_000), "id", "left")
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_large_table_settings_apply_even_with_enough_partitions(narrow):
    cloned_session = session.clone_session(
        narrow, {"spark.sql.shuffle.partitions": 200}
    )
    conf_keys = session.LARGE_TABLE_SETTINGS
    session.tune_partitions_for_size(cloned_session, 2 * PARTITION_BYTES)
    assert not any(cloned_session.conf.get(key, None) for key in conf_keys)
    session.tune_partitions_for_size(cloned_session, 150 * PARTITION_BYTES)
    assert {
        key: cloned_session.conf.get(key, None) for key in conf_keys
    } == session.LARGE_TABLE_SETTINGS
    assert session.get_shuffle_partitions(cloned_session) == 200
