"""Tests that streams produce the same tables regardless of when or how often they restart."""

import os
from pathlib import Path

import pytest
from starhouse.plans.updates import build_stream_writers
from starhouse.streaming import sales
from starhouse.streaming.customers import STREAMED_CUSTOMERS
from starhouse.streaming.extracts import read_landed_bronze, summarize_landed_files
from starhouse.streaming.feeds import (
    run_available_now,
    build_foreach_batch_writer,
    run_at_interval,
    read_feed,
    replay_as_stream,
)
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import BRONZE, CUSTOMERS, LOCATIONS, SALES
from tests.support import collect_multiset, make_df, write_rows

# Stream name -> (input feed, job that defines the expected output, output reader).
STREAMS = {
    "fact": (
        SALES,
        "stream_fact_sales",
        lambda warehouse: warehouse.read(sales.STREAMED_FACT),
    ),
    "customers": (CUSTOMERS, "stream_latest_customers", STREAMED_CUSTOMERS.read),
    "monthly-sales": (
        SALES,
        "stream_monthly_sales",
        lambda warehouse: warehouse.read(sales.STREAMED_MONTHLY_TOTALS),
    ),
    "distinct-sales": (
        "crm_sales_delta",
        "stream_distinct_sales",
        lambda warehouse: warehouse.read(sales.DISTINCT_SALES),
    ),
    "feed-quality": (
        "crm_sales_delta",
        "stream_quality_counts",
        lambda warehouse: warehouse.read(sales.FEED_QUALITY),
    ),
}


def backdate(path: Path, years: int) -> None:
    """Move a file's access and modification times back to simulate a restore from an archive."""
    mtime = path.stat().st_mtime - years * 366 * 24 * 3600
    os.utime(path, (mtime, mtime))


class CrashingWarehouse(Warehouse):
    """Warehouse that fails after writing a batch, before the stream commits it to the checkpoint."""

    def write_batch(self, table, df, batch_id):
        super().write_batch(table, df, batch_id)
        raise OSError("made-up outage")

    def replace(self, table, df):
        super().replace(table, df)
        raise OSError("made-up outage")


@pytest.fixture
def run(tmp_path):
    def run_stream(warehouse: Warehouse, stream_name: str, crash: bool = False) -> None:
        paths = str(tmp_path / "feed"), str(tmp_path / "checkpoint")
        if crash:
            crashing_warehouse = CrashingWarehouse(
                warehouse.spark, warehouse.root, warehouse.prefix
            )
            with pytest.raises(Exception, match="made-up outage"):
                run_available_now(
                    *build_stream_writers(crashing_warehouse, stream_name, *paths)
                )
        else:
            run_available_now(*build_stream_writers(warehouse, stream_name, *paths))

    return run_stream


def test_landed_files_are_loaded_exactly_once_regardless_of_age(
    warehouse, tmp_path, run
):
    for table_name in BRONZE:
        (tmp_path / "feed" / table_name).mkdir(parents=True)
    folder = tmp_path / "feed" / LOCATIONS

    (folder / "b.csv").write_bytes(b"cid,cntry\r\nK1,DE\r\nK1,DE")
    run(warehouse, "extracts")
    (folder / "a.csv").write_bytes(b"cid,cntry\nK2,US\n\none field\n")
    backdate(folder / "a.csv", years=1)
    run(warehouse, "extracts", crash=True)
    (folder / "c.csv").write_bytes(b"cid,cntry\n")
    run(warehouse, "extracts")

    assert collect_multiset(read_landed_bronze(warehouse)[LOCATIONS]) == {
        ("K1", "DE"): 2,
        ("K2", "US"): 1,
    }
    assert set(collect_multiset(summarize_landed_files(warehouse))) == {
        (LOCATIONS, "a.csv", 1, 1),
        (LOCATIONS, "b.csv", 2, 0),
    }


def test_all_streams_stop_when_one_fails(spark, tmp_path):
    def fail_batch(_df, _batch_id):
        raise OSError("made-up outage")

    write_rows(tmp_path / "feed" / "0.parquet", LOCATIONS, [("K1", "DE")])
    stream_df = read_feed(spark, str(tmp_path / "feed"), BRONZE[LOCATIONS])
    healthy_writer = build_foreach_batch_writer(
        stream_df, "append", str(tmp_path / "sound"), lambda df, _: df.count()
    )
    failing_writer = build_foreach_batch_writer(
        stream_df, "append", str(tmp_path / "failing"), fail_batch
    )
    with pytest.raises(Exception, match="made-up outage"):
        run_at_interval(healthy_writer, failing_writer, every_seconds=1)
    assert not spark.streams.active


def test_replay_delivers_all_rows_across_micro_batches(spark, tmp_path):
    table = BRONZE[LOCATIONS]
    source_df = make_df(
        spark, table.schema, [(f"K{n}", "DE") for n in range(10)]
    ).coalesce(1)
    batch_sizes = []
    stream_df = replay_as_stream(source_df, table, str(tmp_path / "feed"), batches=3)
    checkpoint = str(tmp_path / "checkpoint")
    run_available_now(
        build_foreach_batch_writer(
            stream_df,
            "append",
            checkpoint,
            lambda df, _: batch_sizes.append(df.count()),
        )
    )
    assert sorted(batch_sizes) == [2, 4, 4]
