"""Tests for the cleaning rules, using hand-written rows, and for the silver load."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from starhouse.silver.cleaning import (
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
)
from starhouse.warehouse.tables import (
    BRONZE,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
)
from tests.support import collect_multiset, make_df


def make_bronze_df(spark, table_name, rows):
    return make_df(spark, BRONZE[table_name].schema, rows)


def test_deduplication_keeps_latest_record_and_breaks_ties_on_cleaned_values(spark):
    old_date = date(2020, 1, 1)
    new_date = date(2021, 1, 1)
    records = [
        (1, "K1", "Old", "Name", "S", "F", old_date),
        (1, "K1", "Undated", "Name", "S", "F", None),
        (1, "K1", " Bo", "Name", "S", "F", new_date),
        (1, "K1", "Al ", "\tName", " m", "x", new_date),
        (2, None, None, " ", None, "f", None),
        (None, "K3", "No", "Id", "S", "M", new_date),
    ]
    assert collect_multiset(
        clean_customers(make_bronze_df(spark, CUSTOMERS, records))
    ) == Counter(
        [
            (1, "K1", "Al", "\tName", "Married", "n/a", new_date),
            (2, None, None, "", "n/a", "Female", None),
        ]
    )


def test_version_ends_day_before_next_version_with_same_full_key(spark):
    invalid_end_date = datetime(2001, 1, 1)
    versions = [
        (1, "AB-CD-T-1", "Tent", None, "r ", datetime(2021, 7, 1), invalid_end_date),
        (2, "AB-CD-T-1", "Tent", 7, "S", datetime(2022, 7, 1, 18), invalid_end_date),
        (3, "XX-YY-T-1", "Tent", -1, "", datetime(2020, 1, 1), None),
    ]
    assert collect_multiset(
        clean_products(make_bronze_df(spark, PRODUCTS, versions))
    ) == Counter(
        [
            (1, "AB_CD", "T-1", "Tent", 0, "Road", date(2021, 7, 1), date(2022, 6, 30)),
            (2, "AB_CD", "T-1", "Tent", 7, "Other Sales", date(2022, 7, 1), None),
            (3, "XX_YY", "T-1", "Tent", -1, "n/a", date(2020, 1, 1), None),
        ]
    )


def test_birthdates_after_as_of_date_are_set_to_null(spark):
    as_of_date = date(2010, 5, 5)
    records = [("NASK1", as_of_date, "male "), ("K2", date(2010, 5, 6), "F")]
    assert collect_multiset(
        clean_demographics(make_bronze_df(spark, DEMOGRAPHICS, records), as_of_date)
    ) == Counter([("K1", as_of_date, "Male"), ("K2", None, "Female")])


def test_country_code_matching_is_case_sensitive(spark):
    expected_names = {
        " USA ": "United States",
        "DE": "Germany",
        "us": "us",
        "  ": "n/a",
        None: "n/a",
    }
    cleaned_df = clean_locations(
        make_bronze_df(spark, LOCATIONS, [("K-1-", code) for code in expected_names])
    )
    assert collect_multiset(cleaned_df) == Counter(
        ("K1", name) for name in expected_names.values()
    )
