"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.analytics.segments import customers_by_segment
from starhouse.analytics.shares import category_shares
from starhouse.analytics.trends import cohort_retention, monthly_sales, year_over_year
from starhouse.gold.dimensions import CUSTOMER_DIMENSION
from starhouse.gold.star import Star, create_session_views
from starhouse.operators.joins import join_aggregate
from starhouse.operators.numbering import stage_with_row_numbers, row_number_sql
from starhouse.operators.running import with_running_totals
from starhouse.operators.validity import with_end_date
from starhouse.registry import JOBS
from starhouse.silver.jobs import read_silver
from starhouse.sources.extracts import (
    parse_data_lines,
    create_extract_session,
    read_lines,
)
from starhouse.warehouse.tables import (
    BRONZE,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    Layer,
)
from tests.support import get_physical_plan, settings

# Simulate a large workload: disable auto-broadcast and treat partitions of a few KB as large.
SMALL_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


@pytest.fixture
def miniature(spark):
    with settings(spark, SMALL_SCALE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark, miniature):
    """Return a DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=12).select("id", key.alias("key"))


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of the final stage."""
    # Hash every column so that column pruning does not remove the work being measured.
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    row_counts = [row_count for _, row_count, _ in partition_stats.collect()]
    return max(row_counts) / sum(row_counts)


def test_plain_windows_and_joins_keep_hot_key_in_one_partition(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert get_max_partition_share(skewed.withColumn("n", row_number)) > 0.5
    assert (
        get_max_partition_share(skewed.join(skewed.groupBy("key").count(), "key")) > 0.5
    )


def test_sales_cleaning_does_not_shuffle(spark, small_folder):
    assert "Exchange" not in get_physical_plan(read_silver(spark, small_folder)[SALES])


def test_superseded_customer_records_are_dropped_before_shuffle(spark, small_folder):
    plan = get_physical_plan(read_silver(spark, small_folder)[CUSTOMERS])
    assert "row_number(), 1, Partial" in plan
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_running_totals_avoid_skew_on_hot_key(skewed):
    assert (
        get_max_partition_share(
            with_running_totals(skewed, ["key"], ["id"], {"n": F.lit(1)})
        )
        < 0.2
    )


def test_end_dates_avoid_skew_on_duplicate_versions(skewed):
    versions = skewed.select(
        "key", F.make_date(F.lit(2024), F.lit(1), F.lit(1)).alias("start")
    )
    assert (
        get_max_partition_share(with_end_date(versions, "key", "start", [], "end"))
        < 0.25
    )


def test_row_numbering_avoids_skew_on_duplicate_rows(skewed):
    rows_per_file = (
        stage_with_row_numbers(skewed.select("key"), ["key"], "n")
        .groupBy(F.input_file_name())
        .count()
    )
    assert max(row["count"] for row in rows_per_file.collect()) < 0.2 * skewed.count()


def test_view_row_numbering_is_distributed(spark, skewed):
    keyed_sql = "SELECT *, struct(key, id) AS _key FROM {rows}"
    view = spark.sql(
        row_number_sql(keyed_sql, ["key", "id"], "n", tasks=16), rows=skewed
    )
    assert get_max_partition_share(view) < 0.2


def test_join_aggregate_splits_hot_key(skewed):
    assert (
        get_max_partition_share(
            join_aggregate(skewed, skewed.groupBy("key").count(), "key")
        )
        < 0.2
    )


def with_hot_key(
    silver: Layer, table_name: str, columns: dict, skewed: DataFrame
) -> Layer:
    extra_df = skewed.select(*(expr.alias(name) for name, expr in columns.items()))
    combined_df = silver[table_name].unionByName(extra_df, allowMissingColumns=True)
    return Layer(lambda name: combined_df if name == table_name else silver[name])


@pytest.mark.parametrize("wanted", [["customer_key"], ["country"]])
@pytest.mark.parametrize(
    ("hashable", "join"), [("0", "SortMerge"), ("64m", "ShuffledHash")]
)
def test_fact_uses_skew_join_for_hot_customer(
    spark, small_folder, skewed, wanted, hashable, join
):
    columns = {
        "sls_cust_id": F.col("key"),
        "sls_ord_num": F.md5(F.col("id").cast("string")),
    }
    silver = with_hot_key(read_silver(spark, small_folder), SALES, columns, skewed)
    fact = Star.over(silver, wanted).fact
    with settings(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hashable}
    ):
        fact.collect()
    assert re.search(
        rf"{join}Join\(skew=true\).*\nLeft keys \[1\]: \[sls_cust_id",
        get_physical_plan(fact),
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final executed plan, excluding reused operators."""
    df.collect()
    lines, skip_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line and (
            skip_indent is None or indent < skip_indent
        ):
            skip_indent = indent
        elif skip_indent is None or indent < skip_indent:
            lines.append(line)
            skip_indent = None
    return "\n".join(lines)


def count_joins(plan: str, join_key: str = "") -> int:
    return len(re.findall(rf"Join(?:\(skew=true\))? \[{join_key}", plan))


def test_erp_row_counts_are_partially_aggregated_before_shuffle(
    spark, small_folder, miniature
):
    plan = get_final_plan(CUSTOMER_DIMENSION.rows(read_silver(spark, small_folder)))
    assert count_joins(plan) == plan.count("partial_count(1)") == 2


@pytest.mark.parametrize("birthdates", [1, 30_000])
def test_customer_view_and_build_avoid_skew_on_hot_erp_key(
    spark, small_folder, skewed, birthdates
):
    silver = read_silver(spark, small_folder)
    customer_number = silver[CUSTOMERS].agg(F.max("cst_key")).first()[0]
    birthdate_col = F.date_from_unix_date((F.col("id") % birthdates).cast("int"))
    silver = with_hot_key(
        silver,
        DEMOGRAPHICS,
        {"cid": F.lit(customer_number), "bdate": birthdate_col},
        skewed,
    )

    create_session_views(spark, silver)
    assert get_max_partition_share(spark.table("dim_customers")) < 0.2
    for columns in (["customer_key"], ["birthdate"], []):
        dimension_df = CUSTOMER_DIMENSION.build(silver, columns, None)
        row_counts = [
            row["count"]
            for row in dimension_df.groupBy(F.input_file_name()).count().collect()
        ]
        assert max(row_counts) < 0.2 * sum(row_counts) and sum(row_counts) >= 60_000


def test_product_view_avoids_skew_on_duplicate_undated_products(
    spark, small_folder, skewed
):
    silver = read_silver(spark, small_folder)
    create_session_views(
        spark, with_hot_key(silver, PRODUCTS, {"prd_key": F.lit("P")}, skewed)
    )
    assert get_max_partition_share(spark.table("dim_products")) < 0.2


@pytest.mark.parametrize("job", ["dim_customers", "fact_sales", "query_gold"])
def test_query_joins_customers_to_each_erp_table_once(
    spark, small_folder, miniature, job
):
    assert count_joins(get_final_plan(JOBS[job](spark, small_folder)), "cst_key") == 2


@pytest.mark.parametrize("job", ["gold_quality_report", "check_fact_orphans"])
def test_orphan_checks_join_sales_twice(spark, small_folder, miniature, job):
    assert count_joins(get_final_plan(JOBS[job](spark, small_folder))) == 2


@pytest.mark.parametrize(
    ("analysis", "wanted"),
    [
        (customers_by_segment, ["customer_id"]),
        (monthly_sales, ["customer_id"]),
        (cohort_retention, ["customer_id"]),
        (year_over_year, ["product_key", "product_name"]),
        (category_shares, ["category"]),
    ],
)
def test_analyses_aggregate_before_dimension_join(
    spark, small_folder, miniature, analysis, wanted
):
    plan = get_final_plan(analysis(Star.over(read_silver(spark, small_folder), wanted)))
    below_join = (
        plan.partition("Join [member")[2]
        or plan.partition("Join(skew=true) [member")[2]
    )
    assert "HashAggregate(keys=[member" in below_join.partition("FileScan")[0]


@pytest.mark.parametrize("job", ["report_customers", "report_products"])
def test_reports_expand_each_row_once_per_distinct_count(spark, small_folder, job):
    (projections,) = re.findall(
        r"Expand \[(\[.*\])\], ", get_final_plan(JOBS[job](spark, small_folder))
    )
    assert projections.count("[") == 2


def test_headers_are_dropped_without_shuffle(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("header\nline")
    parsed_df = parse_data_lines(
        read_lines(create_extract_session(spark).read, str(tmp_path)), BRONZE[SALES]
    )
    plan = get_final_plan(parsed_df.filter("reason IS NULL"))
    assert "Exchange" not in plan and plan.count("split(") == 1
