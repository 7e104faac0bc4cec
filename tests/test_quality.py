"""Tests that the quality checks detect bad data, including defects the library's loads never produce."""

from collections import Counter
from datetime import date

from starhouse.quality import jobs
from starhouse.quality.audit import audit_warehouse
from starhouse.quality.rules import count_violations
from starhouse.quality.suites import check_gold, check_silver
from starhouse.quality.timelines import (
    find_invalid_versions,
    summarize_product_timelines,
)
from starhouse.quality.values import check_gender_idempotence
from starhouse.sources.parquet import SNAPSHOT_DATE
from starhouse.warehouse.tables import (
    CLEANED_COLUMNS,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    SILVER,
    Layer,
    Table,
)
from tests.support import collect_multiset, make_df, reopen_warehouse

VERSIONS_SCHEMA = (
    "prd_id bigint, cat_id string, prd_key string, prd_start_dt date, prd_end_dt date"
)


def get_failed_checks(report):
    return {
        row.check_name: row.violations for row in report.collect() if not row.passed
    }


def test_silver_suite_detects_uncleaned_rows(spark):
    rows_by_table = {
        CUSTOMERS: [
            (1, "K", " Al", "B", "S", "Male", None),
            (1, "K", "Al", "B", None, "Male", None),
        ],
        PRODUCTS: [(1, "C", "P", "Tent", None, "R", None, None)],
        DEMOGRAPHICS: [("K", date(2026, 1, 2), "F"), ("K", SNAPSHOT_DATE, "n/a")],
    }

    def load_table(name):
        return make_df(
            spark,
            Table("silver", name, CLEANED_COLUMNS[name]).schema,
            rows_by_table.get(name, []),
        )

    assert get_failed_checks(check_silver(Layer(load_table), SNAPSHOT_DATE)) == {
        "customer_id": 2,
        "first_name_spaces": 1,
        "marital_domain": 1,
        "product_cost": 1,
        "product_line_domain": 1,
        "birthdate_range": 1,
        "erp_gender_domain": 1,
    }


def test_gold_suite_detects_duplicate_and_orphaned_keys(spark):
    customers = make_df(
        spark, "customer_key bigint, customer_id bigint", [(1, 7), (1, 8)]
    )
    products = make_df(
        spark, "product_key bigint, product_number string", [(1, None), (2, None)]
    )
    fact = make_df(
        spark, "customer_key bigint, product_key bigint", [(1, 1), (1, 9), (5, None)]
    )
    assert get_failed_checks(
        check_gold(customers, products, fact, lines=spark.range(2))
    ) == {
        "customer_key_unique": 1,
        "fact_orphans": 2,
        "fact_extra_rows": 1,
    }


def test_custom_rules_share_scan_with_key_check(spark):
    df = make_df(spark, "id int, size int", [(1, 5), (1, -5), (None, None), (2, 0)])
    counts = count_violations(df, {"negative": df["size"] < 0}, ("key", "id"))
    assert collect_multiset(counts) == Counter([("key", 4, 3), ("negative", 4, 1)])


def test_timeline_summary_flags_gaps_overlaps_and_closed_latest_version(spark):
    first_start = date(2020, 1, 1)
    second_start = date(2020, 2, 1)
    end_dates_by_key = {
        "sound": (date(2020, 1, 31), None),
        "gap": (date(2020, 1, 30), None),
        "overlap": (None, None),
        "closed": (date(2020, 1, 31), second_start),
    }
    rows = [
        (1, "C", key, start, end)
        for key, end_dates in end_dates_by_key.items()
        for start, end in zip((first_start, second_start), end_dates, strict=True)
    ]
    versions = make_df(spark, VERSIONS_SCHEMA, rows)
    summary = summarize_product_timelines(versions).select(
        "prd_key", "open_versions", "broken_links"
    )
    assert set(collect_multiset(summary)) == {
        ("sound", 1, 0),
        ("gap", 1, 1),
        ("overlap", 2, 1),
        ("closed", 0, 1),
    }


def test_raw_gender_code_fails_idempotence_check(spark):
    genders = make_df(spark, "gen string", [("Male",), ("M",), (None,)])
    assert set(collect_multiset(check_gender_idempotence(genders))) == {
        ("Male", "Male", True, 1),
        ("M", "Male", False, 1),
        (None, "n/a", False, 1),
    }


def test_timelines_count_all_versions_and_allow_end_before_start_only_if_replaced_same_day(
    spark,
):
    start = date(2020, 1, 1)
    day_before = date(2019, 12, 31)
    later_start = date(2022, 1, 1)
    histories = {
        "long before": [(start, date(2001, 1, 1)), (later_start, None)],
        "replaced": [(start, day_before), (start, None)],
        "not replaced": [(start, day_before), (later_start, None)],
        "undated": [(None, None)],
        "undated first": [(None, day_before), (start, None)],
        "undated and open": [(None, None), (start, None)],
        None: [(start, None)] * 3,
    }
    rows = [
        (1, None, key, *date_range)
        for key, history in histories.items()
        for date_range in history
    ]
    versions = make_df(spark, VERSIONS_SCHEMA, rows)
    summary = summarize_product_timelines(versions).drop("cat_id", "first_start")
    assert {key: tuple(counts) for key, *counts in summary.collect()} == {
        "long before": (2, 1, 1, 1),
        "replaced": (2, 1, 1, 0),
        "not replaced": (2, 1, 1, 1),
        "undated": (1, 1, 0, 0),
        "undated first": (2, 1, 0, 0),
        "undated and open": (2, 2, 0, 1),
        None: (3, 3, 0, 2),
    }
    invalid_counts = Counter(
        row.prd_key for row in find_invalid_versions(versions).collect()
    )
    assert invalid_counts == {
        "long before": 1,
        "not replaced": 1,
        "undated and open": 1,
        None: 2,
    }


def test_audit_and_listings_detect_invalid_rows_in_stored_silver(spark, warehouse):
    def append_rows(table_name: str, *rows: tuple) -> None:
        schema = Table("silver", table_name, CLEANED_COLUMNS[table_name]).schema
        warehouse.append(SILVER[table_name], make_df(spark, schema, rows))

    customer = (7, "K", "Al", "B", "Single", "Male", None)
    append_rows(CUSTOMERS, customer)
    append_rows(PRODUCTS, (5, "C", "P", "Tent", 1, "Road", None, None))
    append_rows(SALES, ("SO1", "P", 7, None, None, None, 2, 1, 2))
    assert audit_warehouse(warehouse, SNAPSHOT_DATE).passed

    append_rows(CUSTOMERS, customer)
    append_rows(PRODUCTS, (None, "C", "Q", "Tent", 1, "Road", None, SNAPSHOT_DATE))
    append_rows(DEMOGRAPHICS, ("X", None, "M"), (None, None, None))
    append_rows(SALES, ("SO2", "Q", 7, None, None, None, 3, 1, 2))
    findings = audit_warehouse(reopen_warehouse(warehouse), SNAPSHOT_DATE)
    assert not findings.passed
    assert collect_multiset(findings.rows.drop("detail")) == {
        ("customer_id", "7"): 2,
        ("customer_id_unique", "1"): 1,
        ("customer_id_unique", "2"): 1,
        ("product_id", None): 1,
        ("product_timeline", None): 1,
        ("erp_gender_domain", "X"): 1,
        ("erp_gender_domain", None): 1,
        ("sales_consistency", "SO2"): 1,
        ("fact_orphans", "SO2"): 2,
    }
    assert '"gen":"M"' in findings.rows.filter("record_id = 'X'").first().detail
    assert ("M", "Male", False, 1) in collect_multiset(
        jobs.check_gender_labels(spark, warehouse)
    )
