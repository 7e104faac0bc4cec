"""Tests for shuffle behavior when every table exceeds the auto-broadcast threshold."""

import re

import pytest
from pyspark.sql import DataFrame

from starhouse.gold.star import SURROGATE_KEYS, Star, hash_fact_rows
from starhouse.models import recommendations
from starhouse.operators import joins
from starhouse.silver.jobs import read_silver
from starhouse.sources.parquet import SNAPSHOT_DATE
from starhouse.warehouse.tables import PRODUCTS, SALES
from tests.support import collect_multiset, get_physical_plan, settings


@pytest.fixture(autouse=True)
def low_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def shuffles_lines_by_product(df: DataFrame) -> bool:
    return bool(re.search(r"hashpartitioning\(sls_prd_key", get_physical_plan(df)))


def test_hashing_sales_before_shuffle_matches_hashing_fact_rows(spark, odd_folder):
    star = Star.over(read_silver(spark, odd_folder), SURROGATE_KEYS)
    assert collect_multiset(star.hashed_fact) == collect_multiset(
        hash_fact_rows(star.fact)
    )


def test_flat_sales_broadcast_products_only_within_size_limit(
    spark, odd_folder, monkeypatch
):
    broadcast_df = Star.over(read_silver(spark, odd_folder)).flat
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffled_df = Star.over(read_silver(spark, odd_folder)).flat
    assert shuffles_lines_by_product(shuffled_df) and not shuffles_lines_by_product(
        broadcast_df
    )
    assert collect_multiset(broadcast_df) == collect_multiset(shuffled_df)


def test_offers_are_ranked_without_reshuffling_exploded_candidates(spark, small_folder):
    silver = read_silver(spark, small_folder)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        offers = recommendations._select_top_offers(
            silver[SALES], silver[PRODUCTS], SNAPSHOT_DATE, 10
        )
        above_union, union_match, _ = get_physical_plan(offers).partition("Union")
    assert union_match and above_union.count("+- Exchange") == 1
    assert "Generate" in above_union.partition("+- Exchange")[0]
    assert "Aggregate" not in above_union
