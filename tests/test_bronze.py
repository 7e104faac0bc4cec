"""Tests for loading CSV extracts into the bronze layer. The malformed lines are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from starhouse.plans.bronze import load_bronze_layer, read_rejected_lines
from starhouse.sources.archive import resolve_source_folders, unpack_extracts
from starhouse.sources.parquet import EXTRACT_LINES
from starhouse.streaming.jobs import stream_bronze_files
from starhouse.warehouse.load_log import LOAD_LOG, LoadFailed, get_table_statuses
from starhouse.warehouse.tables import CATEGORIES, LOCATIONS, PRODUCTS
from tests.support import collect_multiset, make_df, settings


@pytest.fixture
def extract(tmp_path):
    def write_extract(name: str, text: str) -> str:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_extract


def test_casts_fields_by_position_and_records_rejection_reasons(warehouse, extract):
    lines = [
        "\ufeffANY,HEADER",
        '1,AB-CD-1,"Tent" ,,R ,2024-02-29,2024-03-01 23:59:59',
        "",
        "   ",
        "\t",
        '2,AB-CD-2,"Tent, red",5,R,,',
        "3,AB-CD-3,Tent,5.0,R,2023-02-29,",
        "+4,,,-5,,,",
    ]
    load_bronze_layer(warehouse, {PRODUCTS: extract("p a+b.csv", "\r\n".join(lines))})
    timestamps = datetime(2024, 2, 29), datetime(2024, 3, 1, 23, 59, 59)
    assert collect_multiset(warehouse.bronze()[PRODUCTS]) == Counter(
        [
            (1, "AB-CD-1", '"Tent" ', None, "R ", *timestamps),
            (4, None, None, -5, None, None, None),
        ]
    )
    assert collect_multiset(read_rejected_lines(warehouse)) == Counter(
        [
            (PRODUCTS, "p a+b.csv", lines[4], 1, "too_few_fields", None),
            (PRODUCTS, "p a+b.csv", lines[5], 8, "too_many_fields", None),
            (PRODUCTS, "p a+b.csv", lines[6], 7, "bad_value", "prd_cost"),
        ]
    )


@pytest.mark.parametrize("bytes_per_task", ["300", "1m"])
def test_only_first_line_of_each_file_is_treated_as_header(
    spark, warehouse, extract, tmp_path, bytes_per_task
):
    extract("loc/long.csv", "cid,cntry\n" * 200)
    extract("loc/blank_header.csv", "\nK1,DE\n")
    extract("loc/header_only.csv", "cid,cntry")
    extract("loc/empty.csv", "")
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, partition_settings):
        load_bronze_layer(warehouse, {LOCATIONS: str(tmp_path / "loc")})
    assert collect_multiset(warehouse.bronze()[LOCATIONS]) == {
        ("cid", "cntry"): 199,
        ("K1", "DE"): 1,
    }


def test_reload_overwrites_table_and_quarantine(warehouse, extract):
    load_bronze_layer(warehouse, {LOCATIONS: extract("old.csv", "h\nK1,DE\nbroken")})
    load_bronze_layer(warehouse, {LOCATIONS: extract("new.csv", "h\nK2,US")})
    assert collect_multiset(warehouse.bronze()[LOCATIONS]) == {("K2", "US"): 1}
    assert read_rejected_lines(warehouse).isEmpty()


def test_exceeding_rejection_threshold_preserves_existing_rows(warehouse, extract):
    load_bronze_layer(
        warehouse, {LOCATIONS: extract("half.csv", "h\nK1,DE\nbroken")}, 50
    )
    with pytest.raises(LoadFailed, match="2 of 3 lines were rejected") as exc_info:
        load_bronze_layer(
            warehouse, {LOCATIONS: extract("worse.csv", "h\nK2,US\nx\ny")}, 50
        )
    assert collect_multiset(warehouse.bronze()[LOCATIONS]) == {("K1", "DE"): 1}
    assert collect_multiset(read_rejected_lines(warehouse).select("line_text")) == {
        ("x",): 1,
        ("y",): 1,
    }
    log_entry = get_table_statuses(warehouse, exc_info.value.run_id).first()
    assert (log_entry.rows_read, log_entry.rows_rejected, log_entry.rows_written) == (
        3,
        2,
        1,
    )


@pytest.mark.parametrize(
    ("one_by_one", "last_status"), [(True, "skipped"), (False, "loaded")]
)
def test_missing_extract_is_logged_and_fails_run(
    warehouse, extract, tmp_path, one_by_one, last_status
):
    extracts = {
        PRODUCTS: extract("products.csv", "h\n1,,,,,,"),
        LOCATIONS: str(tmp_path / "missing.csv"),
        CATEGORIES: extract("categories.csv", "h\na,b,c,d"),
    }
    with pytest.raises(LoadFailed, match="missing.csv") as exc_info:
        load_bronze_layer(warehouse, extracts, one_by_one=one_by_one)
    log_by_table = {
        row.table_name: row
        for row in get_table_statuses(warehouse, exc_info.value.run_id).collect()
    }
    log_by_table[None] = (
        warehouse.read(LOAD_LOG)
        .filter("table_name IS NULL AND status != 'started'")
        .first()
    )
    assert {name: row.status for name, row in log_by_table.items()} == {
        PRODUCTS: "loaded",
        LOCATIONS: "failed",
        CATEGORIES: last_status,
        None: "failed",
    }
    assert {row.run_id for row in log_by_table.values()} == {exc_info.value.run_id}
    assert "missing.csv" in log_by_table[LOCATIONS].message
    assert warehouse.bronze()[PRODUCTS].count() == 1
    assert warehouse.bronze()[CATEGORIES].count() == (last_status == "loaded")


def test_multipart_extract_loads_as_single_file(spark, warehouse, tmp_path):
    lines = ["cid,cntry", *(f"K{n},DE" for n in range(20)), "broken"]
    rows = [
        ("big.csv", line_number, LOCATIONS, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    folder = str(tmp_path / "csv")
    unpack_extracts(make_df(spark, EXTRACT_LINES.schema, rows), folder, [LOCATIONS], 5)
    assert len(list(tmp_path.glob("csv/**/part-*.txt"))) == 5
    load_bronze_layer(warehouse, resolve_source_folders(spark, folder, [LOCATIONS]))
    assert collect_multiset(warehouse.bronze()[LOCATIONS]) == Counter(
        (f"K{n}", "DE") for n in range(20)
    )
    assert collect_multiset(read_rejected_lines(warehouse).select("file_name")) == {
        ("big.csv",): 1
    }
