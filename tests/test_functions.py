"""Table-driven tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starhouse.functions.amounts import is_inconsistent, repair_amount, repair_price
from starhouse.functions.dates import (
    age_in_years,
    date_from_integer,
    hour_start,
    is_impossible_date,
    calendar_months_between,
)
from starhouse.functions.numbers import bucketize
from starhouse.functions.text import map_code_to_label, strip_prefix
from tests.support import make_df, settings

INT_MIN = -(2**31)


def evaluate(spark, schema, inputs, *expressions):
    return [
        tuple(row)
        for row in make_df(spark, schema, inputs).select(*expressions).collect()
    ]


def test_repairs_use_only_source_values(spark):
    # Source (amount, quantity, price) -> repaired (amount, price).
    cases = {
        (10, 2, 5): (10, 5),
        (9, 2, 5): (10, 5),
        (None, 2, 5): (10, 5),
        (0, 2, 5): (10, 5),
        (-10, 2, 5): (10, 5),
        (10, 2, -5): (10, 5),
        (10, 2, None): (10, 5),
        (7, 2, None): (7, 3),
        (10, 0, None): (10, None),
        (10, None, 5): (10, 5),
        (None, 2, -5): (10, None),
        (-10, 2, -5): (10, -5),
        (0, 2, None): (None, 0),
        (-7, 2, 0): (0, -3),
        (None, 2, None): (None, None),
        (INT_MIN, -1, INT_MIN): (INT_MIN, 2**31),
    }
    columns = [F.col(name) for name in "aqp"]
    repair_exprs = repair_amount(*columns), repair_price(*columns)
    assert evaluate(spark, "a int, q int, p int", cases, *repair_exprs) == list(
        cases.values()
    )


def test_is_inconsistent_never_returns_null(spark):
    cases = {
        (10, 2, 5): False,
        (10, -2, -5): True,
        (None, 2, 5): True,
        (0, 65536, 65536): True,
    }
    predicate = is_inconsistent(*map(F.col, "aqp"))
    assert evaluate(spark, "a int, q int, p int", cases, predicate) == [
        (v,) for v in cases.values()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_date_parsing_matches_python_dates(spark, ansi):
    def parse_date(date_int):
        try:
            return date(date_int // 10_000, date_int // 100 % 100, date_int % 100)
        except ValueError:
            return None

    years = (1900, 2000, 2023, 2024, 9999)
    eight_digit_ints = [
        year * 10_000 + month_day for year in years for month_day in range(1400)
    ]
    malformed = [None, 0, 5489, -20230405, -2023040, 9990101, 202304051, INT_MIN]
    date_int_col = F.col("n")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(
            spark, "n int", [(n,) for n in eight_digit_ints + malformed]
        ).repartition(2)
        parsed_df = input_df.select(
            date_int_col,
            date_from_integer(date_int_col),
            is_impossible_date(date_int_col),
        )
        results = {
            n: (parsed_date, bool(is_impossible))
            for n, parsed_date, is_impossible in parsed_df.collect()
        }
    expected = {n: (parse_date(n), parse_date(n) is None) for n in eight_digit_ints}
    assert results == expected | dict.fromkeys(malformed, (None, False))


def test_month_difference_ignores_day_and_age_counts_completed_years(spark):
    cases = {
        (date(2024, 1, 31), date(2024, 2, 1)): (1, 0),
        (date(1996, 1, 1), date(2026, 1, 1)): (360, 30),
        (date(1996, 1, 2), date(2026, 1, 1)): (360, 29),
        (date(2000, 2, 29), date(2025, 2, 28)): (300, 24),
        (date(2000, 2, 29), date(2025, 3, 1)): (301, 25),
        (None, date(2025, 3, 1)): (None, None),
    }
    date_diff_exprs = calendar_months_between("a", "b"), age_in_years(
        F.col("a"), F.col("b")
    )
    assert evaluate(spark, "a date, b date", cases, *date_diff_exprs) == list(
        cases.values()
    )


def test_hour_start_ignores_session_time_zone_dst_gap(spark):
    inputs = [(datetime(2026, 3, 8, 2, 59, 59),)]
    truncated = hour_start(F.col("t"))
    assert evaluate(spark, "t timestamp_ntz", inputs, truncated) == [
        (datetime(2026, 3, 8, 2),)
    ]


def test_code_mapping_ignores_case_and_trims_spaces_but_not_tabs(spark):
    cases = {
        "S": "Single",
        " s ": "Single",
        "\tS": "n/a",
        "Single": "n/a",
        "": "n/a",
        None: "n/a",
    }
    label = map_code_to_label(F.col("c"), {"S": "Single"})
    assert evaluate(spark, "c string", zip(cases), label) == list(zip(cases.values()))


def test_strip_prefix_removes_only_one_leading_match(spark):
    cases = {
        "NAS1": "1",
        "NASNAS1": "NAS1",
        "nas1": "nas1",
        " NAS": " NAS",
        "NAS": "",
        None: None,
    }
    stripped = strip_prefix(F.col("c"), "NAS")
    assert evaluate(spark, "c string", zip(cases), stripped) == list(
        zip(cases.values())
    )


def test_bucket_lower_bound_is_inclusive(spark):
    cases = {29: "under 30", 30: "30-39", 39: "30-39", 40: "40 and above", None: None}
    label = bucketize(F.col("v"), [30, 40], "under")
    assert evaluate(spark, "v int", zip(cases), label) == list(zip(cases.values()))


@pytest.mark.parametrize("breakpoints", [[], [5, 5], [9, 3]])
def test_bucketize_rejects_empty_or_non_increasing_breakpoints(spark, breakpoints):
    with pytest.raises(ValueError, match="rising"):
        bucketize(F.col("v"), breakpoints, "under")
