"""Tests for analytics with boundary values and non-default parameters."""

from datetime import date

import pytest

from starhouse.analytics import jobs
from starhouse.analytics.reports import customer_report, product_report
from starhouse.analytics.segments import (
    SegmentRule,
    customers_by_segment,
    products_by_cost,
)
from starhouse.analytics.shares import (
    category_shares,
    revenue_concentration,
    top_products,
)
from starhouse.analytics.trends import cumulative_sales, product_moving_price
from starhouse.gold.star import Star
from starhouse.warehouse.tables import SILVER
from tests.support import collect_multiset, make_df

SALES_SCHEMA = """
    customer_key bigint, product_key bigint, sales_date date, sales_amount bigint, price bigint,
    quantity int, order_number string, country string, category string
"""
NEW_YEAR = date(2024, 1, 1)


def make_sale(key, amount, sales_date=NEW_YEAR):
    return key, key, sales_date, amount, amount, 1, None, None, f"category {key}"


def make_star(spark, sales) -> Star:
    """Build a star schema with one customer and one product per distinct key in ``sales``."""
    fact_df = make_df(spark, SALES_SCHEMA, sales)
    sales_lines_df = fact_df.selectExpr(
        *(
            "order_number",
            "string(product_key)",
            "customer_key",
            "sales_date",
            "NULL",
            "NULL",
        ),
        *("sales_amount", "quantity", "price", "NULL"),
    )
    return Star(
        fact_df.selectExpr("customer_key AS customer_id").distinct(),
        fact_df.selectExpr(
            "string(product_key) AS product_number", "category"
        ).distinct(),
        sales_lines_df.toDF(*SILVER["crm_sales_details"].columns),
    )


def test_vip_requires_min_months_and_spend_above_threshold(spark):
    jan_31 = date(2024, 1, 31)
    feb_1 = date(2024, 2, 1)
    rows = [
        make_sale(1, 100, jan_31),
        make_sale(1, 1, feb_1),
        make_sale(2, 100, jan_31),
    ]
    rows += [make_sale(2, None, feb_1), make_sale(3, 999), make_sale(3, 1, jan_31)]
    segments_df = customers_by_segment(
        make_star(spark, rows), SegmentRule(1, vip_spend=100)
    )
    assert set(collect_multiset(segments_df)) == {
        ("VIP", 1, 101),
        ("Regular", 1, 100),
        ("New", 1, 1000),
    }


def test_periods_without_sales_count_toward_moving_window(spark):
    dates_by_price = {10: NEW_YEAR, 20: date(2024, 2, 1), 60: date(2024, 4, 1)}
    fact_df = make_df(
        spark,
        SALES_SCHEMA,
        [make_sale(1, price, day) for price, day in dates_by_price.items()],
    )
    for moving_avg_df in (
        cumulative_sales(fact_df, price_months=2),
        product_moving_price(fact_df, days=32),
    ):
        assert sorted(row.moving_avg_price for row in moving_avg_df.collect()) == [
            10,
            15,
            60,
        ]


def test_shares_are_null_when_total_is_zero(spark):
    sales = [make_sale(1, -5), make_sale(2, 5)]
    sales_df = make_df(spark, SALES_SCHEMA, sales)
    assert collect_multiset(
        category_shares(make_star(spark, sales)).select("share_percent")
    ) == {(None,): 2}
    assert set(collect_multiset(revenue_concentration(sales_df))) == {
        (2, 5, 1, 5, None),
        (1, -5, 2, 0, None),
    }


def test_report_is_queryable_by_name(spark, small_folder):
    report_df = jobs.report_products(spark, small_folder)
    assert spark.sql("SELECT * FROM report_products").count() == report_df.count() > 0
