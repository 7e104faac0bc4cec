"""Materialize the gold reports as tables for dashboards."""

from datetime import date
from functools import partial

from starhouse.analytics.reports import customer_report, product_report
from starhouse.analytics.shares import sales_cube
from starhouse.analytics.trends import monthly_sales
from starhouse.gold.star import FACT_COLUMNS, Star
from starhouse.scratch import stage, temporary_folder
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.load_log import LoadStep, replace_table, run_load
from starhouse.warehouse.tables import Layer, Table, parse_ddl_columns

MONTHLY_REPORT = Table(
    "gold",
    "report_sales_monthly",
    parse_ddl_columns("""
        sales_month date, total_sales bigint, customer_count bigint, total_quantity bigint
    """),
)
CUSTOMER_REPORT = Table(
    "gold",
    "report_customers",
    parse_ddl_columns("""
        customer_key bigint, customer_number string, first_name string, last_name string, age int,
        age_group string, segment string, order_count bigint, product_count bigint,
        total_sales bigint, total_quantity bigint, last_order_date date, lifespan_months int,
        recency_months int, avg_order_value double, avg_monthly_spend double
    """),
)
PRODUCT_REPORT = Table(
    "gold",
    "report_products",
    parse_ddl_columns("""
        product_key bigint, product_number string, product_name string, category string,
        subcategory string, cost int, tier string, order_count bigint, customer_count bigint,
        total_sales bigint, total_quantity bigint, last_sale_date date, lifespan_months int,
        recency_months int, avg_selling_price double, avg_monthly_revenue double
    """),
)
SALES_CUBE = Table(
    "gold",
    "report_sales_cube",
    parse_ddl_columns("""
        by_year boolean, by_country boolean, by_category boolean, sales_year int, country string,
        category string, line_count bigint, order_count bigint, customer_count bigint,
        total_sales bigint, total_quantity bigint
    """),
)
REPORT_TABLES = (MONTHLY_REPORT, CUSTOMER_REPORT, PRODUCT_REPORT, SALES_CUBE)


def store_reports(warehouse: Warehouse, silver: Layer, as_of: date) -> str:
    """Build the star schema once, overwrite the four report tables, and return the run ID."""
    with temporary_folder(warehouse.spark, "reports") as scratch_dir:
        star = Star.over(silver, folder=scratch_dir)
        sales = stage(
            star.flat.select(*FACT_COLUMNS, "country", "category"), scratch_dir
        )
        reports = [
            (MONTHLY_REPORT, monthly_sales(star)),
            (CUSTOMER_REPORT, customer_report(sales, star.customers, as_of)),
            (PRODUCT_REPORT, product_report(sales, star.products, as_of)),
            (SALES_CUBE, sales_cube(sales)),
        ]
        steps = [
            LoadStep(table, partial(replace_table, warehouse, table, df))
            for table, df in reports
        ]
        return run_load(warehouse, [steps])
