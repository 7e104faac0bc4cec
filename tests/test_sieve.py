"""Tests that prefiltered joins shuffle only candidate rows and still return exact results."""

import pytest
from pyspark.sql import DataFrame
from starhouse.operators import sieve
from starhouse.operators.joins import matching, anti_join
from starhouse.quality.audit import filter_by_keys
from starhouse.warehouse.tables import BRONZE, SALES
from tests.support import collect_multiset, make_df, settings

LINE_COUNT = 20_000


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def lines(spark):
    exprs = ["concat('SO', id)", "'P'", "id % 3", *["20250110"] * 3, "5", "1", "5"]
    return spark.range(LINE_COUNT).selectExpr(*exprs).toDF(*BRONZE[SALES].columns)


@pytest.fixture
def changes(lines):
    corrected_df = lines.filter("sls_ord_num LIKE '%77'").replace(
        5, 7, ["sls_sales", "sls_price"]
    )
    return corrected_df.selectExpr("*", "TIMESTAMP_NTZ '2026-01-05' AS arrived_at")


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        records_written = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node_type == "ShuffleExchangeExec":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        return records_written

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("word_bits", [1, 20])
def test_prefiltered_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    keys = [(text, number) for text in ("a", "", None) for number in (*range(60), None)]
    left_df = make_df(spark, "text string, number bigint", keys * 2)
    right_df = make_df(spark, "text string, number int", keys[2::4] * 2)
    join_args = left_df, right_df, ["text", "number"]
    assert collect_multiset(
        sieve.prefiltered_semi_join(*join_args)
    ) == collect_multiset(matching(*join_args))
    assert collect_multiset(
        sieve.prefiltered_anti_join(*join_args)
    ) == collect_multiset(anti_join(*join_args))


def test_filter_by_keys_avoids_shuffling_unmatched_rows(lines, changes):
    matched_df = filter_by_keys(lines, changes, "sls_ord_num")
    assert 0 < count_shuffled_rows(matched_df) < LINE_COUNT / 10
    assert matched_df.count() == 200
