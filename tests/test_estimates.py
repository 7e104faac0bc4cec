"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse.analytics import jobs
from starhouse.analytics.estimates import (
    PERCENTILES,
    estimate_distinct_customers,
    find_hot_keys,
)
from tests.support import collect_multiset, fetch_sql_rows


@pytest.fixture(params=["medium_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_customer_counts_are_exact_within_sketch_capacity(spark, folder):
    exact_query = """
        SELECT grain, period_start::DATE, count(*), count(DISTINCT sls_cust_id)
        FROM (
            SELECT unnest(['month', 'year', 'all']) AS grain, sls_cust_id,
                unnest([date_trunc('month', sls_order_dt), date_trunc('year', sls_order_dt), NULL])
                    AS period_start
            FROM silver_sales
            WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
        )
        GROUP BY ALL
    """
    assert collect_multiset(jobs.approx_customer_counts(spark, folder)) == Counter(
        fetch_sql_rows(folder, exact_query)
    )


def test_large_customer_counts_are_within_tolerance_and_ignore_duplicates(spark):
    sales_df = spark.range(300_000).select(
        (F.col("id") % 200_000).alias("sls_cust_id"),
        F.make_date(
            F.lit(2025), (F.col("id") / 100_000).cast("int") + 1, F.lit(9)
        ).alias("sls_order_dt"),
    )
    estimates = collect_multiset(
        estimate_distinct_customers(sales_df).drop("line_count")
    )
    for grain, _, estimate in estimates:
        assert estimate == pytest.approx(
            100_000 if grain == "month" else 200_000, rel=0.03
        )
    duplicated_df = sales_df.union(sales_df).repartition(3)
    assert (
        collect_multiset(estimate_distinct_customers(duplicated_df).drop("line_count"))
        == estimates
    )


def test_percentiles_are_actual_order_values_within_rank_tolerance(spark, folder):
    order_values_query = """
        SELECT year(first_day), list(value ORDER BY value)
        FROM (
            SELECT min(sls_order_dt) AS first_day, sum(ifnull(sls_sales, 0))::BIGINT AS value
            FROM silver_sales
            WHERE sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL
            GROUP BY sls_ord_num
        )
        GROUP BY 1
    """
    values_by_year = dict(fetch_sql_rows(folder, order_values_query))
    rows = sorted(jobs.approx_order_value_quantiles(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (year, p) for year in sorted(values_by_year) for p in PERCENTILES
    ]
    for year, percentile, count, value in rows:
        min_rank = bisect_left(values_by_year[year], value) + 1
        max_rank = bisect_right(values_by_year[year], value)
        tolerance = 0.005 * count + 1
        assert count == len(values_by_year[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_keys_are_exactly_those_meeting_frequency_threshold(spark, folder):
    exact_query = """
        SELECT column_name, key_value, count(*)
        FROM (SELECT sls_cust_id::VARCHAR AS sls_cust_id, sls_prd_key FROM crm_sales_details)
        UNPIVOT (key_value FOR column_name IN (sls_cust_id, sls_prd_key))
        GROUP BY ALL
        HAVING count(*) * 100 >= (SELECT count(*) FROM crm_sales_details)
    """
    assert collect_multiset(jobs.approx_hot_keys(spark, folder)) == Counter(
        fetch_sql_rows(folder, exact_query)
    )


def test_finds_hot_key_concentrated_at_start_of_input(spark):
    df = spark.range(100_000).selectExpr("if(id < 1000, -1, id) AS k")
    assert collect_multiset(find_hot_keys(df, ["k"], min_percent=1)) == {
        ("k", "-1", 1000): 1
    }
