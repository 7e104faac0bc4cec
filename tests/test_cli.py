"""End-to-end tests that run CLI commands in sequence, as a scheduler would."""

import re
from datetime import datetime

import pytest

from starhouse.cli import main
from starhouse.registry import JOBS
from tests.support import assert_matches_sql, collect_multiset, write_rows

# Synthetic extracts with one customer, one product and two sales lines.
EXTRACTS = {
    "crm_cust_info": "7,KN7, Ana ,Lee,s,,2020-01-01",
    "crm_prd_info": "1,AB-CD-T-1,Tent,40,R ,2020-01-01,",
    "crm_sales_details": "SO1,T-1,7,20250105,20250107,20250110,,2,50\nSO2,T-9,8,0,0,0,5,1,5",
    "erp_loc_a101": "KN-7,DE",
    "erp_cust_az12": "NASKN7,1990-05-05,F",
    "erp_px_cat_g1v2": "AB_CD,Tents,Domes,No",
}


@pytest.fixture
def command(warehouse):
    def run_command(*args) -> int:
        warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        return main([*map(str, args), *warehouse_args])

    return run_command


@pytest.fixture
def extracts(tmp_path):
    for table, text in EXTRACTS.items():
        (tmp_path / "csv" / table).mkdir(parents=True)
        (tmp_path / "csv" / table / "delivery.csv").write_text(f"header\n{text}")
    return tmp_path / "csv"


def test_refresh_then_merge_then_query(spark, warehouse, command, extracts, tmp_path):
    correction = ("SO1", "T-1", 7, 20250105, 0, 0, 150, 3, 50, datetime(2026, 1, 2))
    write_rows(tmp_path / "changes.parquet", "crm_sales_delta", [correction])
    query = f"""
        SELECT country, gender, sum(sales_amount) AS revenue
        FROM {warehouse.prefix}gold.fact_sales JOIN {warehouse.prefix}gold.dim_customers
        USING (customer_key) GROUP BY ALL
    """

    assert command("refresh", extracts) == 0
    assert command("merge", "sales", tmp_path / "changes.parquet") == 0
    assert command("sql", query, "--output", tmp_path / "loaded") == 0
    assert command("sql", query, "--output", tmp_path / "merged", "--merged") == 0
    assert collect_multiset(spark.read.parquet(str(tmp_path / "loaded"))) == {
        ("Germany", "Female", 100): 1
    }
    assert collect_multiset(spark.read.parquet(str(tmp_path / "merged"))) == {
        ("Germany", "Female", 150): 1
    }


def test_warehouse_quality_violations_are_printed_and_fail_command(
    spark, warehouse, command, capsys
):
    assert command("check", "check_gender_labels") == 0
    spark.sql(
        f"INSERT INTO {warehouse.prefix}silver.erp_cust_az12 (cid, gen) VALUES ('K9', 'M')"
    )
    assert command("check", "check_gender_labels") == 1
    assert re.search(r"M *\|Male *\|false", capsys.readouterr().out)
    assert command("check", "check_value_domains") == 0
    assert command("audit") == 1
    assert re.search(r"erp_gender_domain *\|K9", capsys.readouterr().out)


def test_failed_load_returns_nonzero_exit_code(command, tmp_path, capsys):
    (tmp_path / "places.csv").write_text("header\nonly one field")
    source = f"erp_loc_a101={tmp_path / 'places.csv'}"
    assert command("load-bronze", "--source", source, "--max-rejected", 0) == 1
    assert "1 of 1 lines were rejected" in capsys.readouterr().err
    assert command("log") == 0
    assert re.search(r"erp_loc_a101 *\|failed", capsys.readouterr().out)


def test_job_writes_full_result(spark, small_folder, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["job", "check_integer_dates", small_folder, "--output", output_path]) == 0
    )
    output_df = spark.read.parquet(output_path)
    assert_matches_sql(output_df, small_folder, "SELECT * FROM check_integer_dates")


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(descriptions.values())
