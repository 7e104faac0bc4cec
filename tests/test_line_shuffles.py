"""Tests for how much sales data is shuffled when the customer table is too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrame

from starhouse import session
from starhouse.gold.star import SURROGATE_KEYS, Star
from starhouse.quality.links import find_orphans
from starhouse.silver.jobs import read_silver
from tests.support import collect_multiset, get_physical_plan


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins effectively disabled."""
    return session.clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": 1})


def get_columns_shuffled_by_customer(df: DataFrame) -> set[str]:
    """Return the sales columns that the physical plan shuffles by customer ID."""
    exchange_inputs = re.findall(
        r"Input.*: (.*)\nArguments: hashpartitioning\(sls_cust_id",
        get_physical_plan(df),
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_prefilter_keeps_all_orphans_with_few_false_positives(spark, small_folder):
    star = Star.over(read_silver(spark, small_folder), SURROGATE_KEYS)
    filtered_star = star.around_orphans()
    expected = collect_multiset(find_orphans(star.fact))
    assert collect_multiset(find_orphans(filtered_star.fact)) == expected
    assert 0 < filtered_star.lines.count() <= 1.1 * expected.total()
