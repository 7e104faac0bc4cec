"""Tests that compare each operator with a naive reference implementation on skewed data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.asof import LONG_HISTORY_THRESHOLD, as_of_join
from starhouse.operators.components import connected_components
from starhouse.operators.cube import cube_with_distinct_counts
from starhouse.operators.joins import matching, anti_join
from starhouse.operators.numbering import stage_with_row_numbers, row_number_sql
from starhouse.operators.pairs import find_frequent_pairs
from starhouse.operators.running import with_running_totals
from starhouse.operators.validity import with_end_date
from tests.support import collect_multiset, make_df, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def random():
    return Random(11)


@pytest.fixture
def sortable(spark, random):
    """Return a DataFrame with nulls and ties, in which a third of the rows are identical."""
    rows = [
        (
            random.choice([None, *range(300)]),
            random.choice([None, "", "a", "B", "é", "\U0001f332"]),
        )
        for _ in range(4000)
    ]
    return make_df(spark, "n int, text string", rows + [(7, "a")] * 2000)


def add_reference_row_numbers(df):
    return df.select(F.row_number().over(Window.orderBy("n", "text")), "*")


def test_staged_row_numbers_match_global_window(spark, sortable):
    with settings(spark, NO_COALESCE_SETTINGS):
        result_df = stage_with_row_numbers(sortable, ["n", "text"], "key")
    assert len(result_df.inputFiles()) > 4
    assert collect_multiset(result_df) == collect_multiset(
        add_reference_row_numbers(sortable)
    )


@pytest.mark.parametrize("tasks", [1, 3, 100_000])
def test_row_number_sql_matches_global_window(spark, sortable, tasks):
    keyed_query = "SELECT *, struct(n) AS _key FROM {rows}"
    result_df = spark.sql(
        row_number_sql(keyed_query, ["n", "text"], "key", tasks), rows=sortable
    )
    assert collect_multiset(result_df) == collect_multiset(
        add_reference_row_numbers(sortable)
    )


@pytest.mark.parametrize("group", [["g"], []])
def test_running_totals_match_window_functions(spark, random, group):
    group_keys = [None] * 100 + [1] * 200 + list(range(2, 300))
    df = make_df(
        spark,
        "g int, position int, amount bigint, note string",
        [
            (
                random.choice(group_keys),
                n,
                random.randint(-9, 9),
                random.choice([None, "x", "y"]),
            )
            for n in range(9000)
        ],
    )
    totals = {"n": F.lit(1), "sum": F.col("amount")}
    with settings(spark, NO_COALESCE_SETTINGS):
        result_df = with_running_totals(
            df, group, ["position"], totals, {"before": "note"}
        )
    assert len(result_df.inputFiles()) > 4
    window = Window.partitionBy(*group).orderBy("position")
    reference_exprs = [F.row_number(), F.sum("amount"), F.lag("note")]
    assert collect_multiset(result_df) == collect_multiset(
        df.select("*", *(expr.over(window) for expr in reference_exprs))
    )


def test_end_dates_match_lead_window_function(spark, random):
    start_times = [None] + [
        datetime(2024, 2, 27) + timedelta(hours=9 * n) for n in range(20)
    ]
    keys = [None] * 10 + ["hot"] * 20 + [f"k{n}" for n in range(30)]
    rows = [
        (random.choice(keys), random.choice(start_times), random.randint(1, 4))
        for _ in range(900)
    ]
    versions_df = make_df(
        spark, "key string, start timestamp_ntz, id int", rows + rows[:1] * 200
    )
    next_start = F.lead("start").over(Window.partitionBy("key").orderBy("start", "id"))
    expected_df = versions_df.select("*", F.date_sub(next_start.cast("date"), 1))
    assert collect_multiset(
        with_end_date(versions_df, "key", "start", ["id"], "end")
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize("hot_versions", [3, LONG_HISTORY_THRESHOLD * 5])
def test_as_of_join_selects_latest_effective_version(spark, random, hot_versions):
    def sample_nullable_date(min_offset, max_offset):
        sampled_date = date(2024, 1, 1) + timedelta(
            random.randint(min_offset, max_offset)
        )
        return random.choice([None, *[sampled_date] * 20])

    keys = ["hot"] * hot_versions + ["a", "a", "b", None]
    versions = [
        (key, sample_nullable_date(0, 300), number) for number, key in enumerate(keys)
    ]
    event_keys = ["hot", "hot", "a", "b", "c", None]
    events = [
        (random.choice(event_keys), sample_nullable_date(-60, 500)) for _ in range(900)
    ]

    def get_version_as_of(key, event_date):
        candidates = [
            v
            for v in versions
            if key and event_date and v[0] == key and v[1] and v[1] <= event_date
        ]
        return max(candidates, default=(None, None, None))

    result_df = as_of_join(
        make_df(spark, "key string, day date", events),
        make_df(spark, "version_key string, start date, number int", versions),
        keys=("key", "version_key"),
        days=("day", "start"),
        ties=[F.desc("number")],
    )
    assert collect_multiset(result_df) == Counter(
        (*event, *get_version_as_of(*event)) for event in events
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, random):
    node_ids = random.sample(range(-500, 500), 400)
    chain = node_ids[:60]
    hub = node_ids[60:390]
    cycle = node_ids[390:399]
    edges = [
        *pairwise(chain),
        *((hub[0], node) for node in hub),
        *pairwise(cycle + cycle[:1]),
    ]
    edges += [(node_ids[399], node_ids[399]), *edges[:5]]
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    roots = [
        (node, min(component))
        for component in (chain, hub, cycle)
        for node in component
    ]
    assert collect_multiset(result_df) == Counter(
        (node, root) for node, root in roots if node != root
    )


def test_cube_matches_builtin_cube(spark, random):
    def sample_nullable_int(cardinality):
        return random.choice([None, *range(cardinality)])

    df = make_df(
        spark,
        "a int, b int, x int, y int, v int",
        [
            (
                sample_nullable_int(2),
                sample_nullable_int(3),
                sample_nullable_int(40),
                sample_nullable_int(5),
                sample_nullable_int(9),
            )
            for _ in range(300)
        ],
    )
    result_df = cube_with_distinct_counts(
        df, {"by_a": "a", "by_b": "b"}, {"xs": "x", "ys": "y"}, {"sum": F.col("v")}
    )
    expected_df = df.cube("a", "b").agg(
        (F.grouping("a") == 0).alias("by_a"),
        (F.grouping("b") == 0).alias("by_b"),
        F.count_distinct("x").alias("xs"),
        F.count_distinct("y").alias("ys"),
        F.sum("v").alias("sum"),
    )
    assert collect_multiset(result_df) == collect_multiset(
        expected_df.select(*result_df.columns)
    )


@pytest.mark.parametrize(("min_baskets", "chunk_size"), [(1, 4), (3, 4), (3, 100)])
def test_pair_counts_are_exact_with_oversized_baskets(
    spark, random, min_baskets, chunk_size
):
    basket_sizes = [
        40,
        38,
        30,
        30,
        12,
        9,
        5,
        *[random.randint(1, 4) for _ in range(60)],
    ]
    baskets = [random.sample(range(45), size) for size in basket_sizes]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    baskets_by_item = defaultdict(set)
    for basket, item in rows:
        baskets_by_item[item].add(basket)
    expected = Counter(
        (
            a,
            b,
            len(baskets_a & baskets_b),
            len(baskets_a),
            len(baskets_b),
            len(basket_sizes),
        )
        for (a, baskets_a), (b, baskets_b) in combinations(
            sorted(baskets_by_item.items()), 2
        )
        if len(baskets_a & baskets_b) >= min_baskets
    )
    items_df = make_df(spark, "basket int, item int", rows + rows[:30])
    assert (
        collect_multiset(find_frequent_pairs(items_df, min_baskets, chunk_size))
        == expected
    )


def test_oversized_basket_is_counted_without_enumerating_all_pairs(spark):
    # All 100,000 items in the basket are frequent, so enumerating pairs would yield five billion rows.
    items_df = spark.range(100_000).select(F.col("id").alias("item"))
    pair_id = F.floor(F.col("item") / 2)
    basket_id = F.explode(F.array(F.lit(-1), pair_id * 2, pair_id * 2 + 1))
    pairs_df = find_frequent_pairs(
        items_df.withColumn("basket", basket_id), min_baskets=3
    )
    assert collect_multiset(pairs_df.groupBy("together").count()) == Counter(
        [(3, 50_000)]
    )


def test_semi_and_anti_joins_are_null_safe_and_do_not_fan_out(spark):
    left_df = make_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    right_df = make_df(spark, "k int", [(1,), (1,), (None,)])
    assert collect_multiset(matching(left_df, right_df, ["k"])) == Counter(
        [(1,), (1,), (None,)]
    )
    assert collect_multiset(anti_join(left_df, right_df, ["k"])) == Counter([(2,)])
