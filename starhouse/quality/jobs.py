"""Read-only data quality jobs that return reports without persisting them.

``source`` is either a warehouse, whose layers are checked as stored, or a directory of source
tables, which are cleaned on the fly.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.gold.star import SURROGATE_KEYS, Star
from starhouse.operators.reshape import union_with_label
from starhouse.quality import customers, links, sales, suites, timelines, values
from starhouse.quality.rules import MAX_TEXT_LENGTH
from starhouse.silver.jobs import read_silver
from starhouse.sources.parquet import SNAPSHOT_DATE, read_bronze
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import (
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    SALES_AMOUNT_COLUMNS,
    Layer,
)

Source = str | Warehouse

# Jobs that can fail warehouse validation, mapped to the SQL predicate for a failing result row.
FAILURE_CONDITIONS = {
    "silver_quality_report": "NOT passed",
    "gold_quality_report": "NOT passed",
    "bronze_quality_report": "violations > 0",
    "check_primary_keys": "layer = 'silver'",
    "check_outer_spaces": "layer = 'silver'",
    "check_sales_consistency": "layer = 'silver'",
    "check_gender_labels": "NOT is_stable",
    "check_product_costs": "still_invalid",
    "check_product_dates": "derived_before_start",
    "check_product_timelines": "broken_links > 0",
    "check_birthdates": "clean_birthdate IS NOT NULL",
    "check_text_lengths": "too_long > 0",
    "check_integer_dates": "true",
    "check_sales_date_order": "true",
    "check_repeated_sales": "true",
    "check_fact_orphans": "true",
    "check_missing_references": "true",
    "check_join_fanout": "true",
}


def bronze_quality_report(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count violations per check in the raw tables to measure source data quality."""
    return suites.check_bronze(_resolve_bronze(spark, source), as_of)


def silver_quality_report(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the violations per check that remain after cleaning."""
    return suites.check_silver(_resolve_silver(spark, source, as_of), as_of)


def gold_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Check the star schema for key uniqueness, referential integrity and join fan-out."""
    return suites.check_star(Star.over(_resolve_silver(spark, source), SURROGATE_KEYS))


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or duplicate customer and product IDs, before and after cleaning."""
    return _check_bronze_and_silver(spark, source, links.bad_primary_keys)


def check_outer_spaces(spark: SparkSession, source: Source) -> DataFrame:
    """Find names and category values with leading or trailing spaces, before and after cleaning."""
    return _check_bronze_and_silver(spark, source, values.padded_texts)


def check_sales_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find inconsistent amount, quantity and price combinations, before and after repair."""
    inconsistent_df = _check_bronze_and_silver(
        spark, source, lambda layer: sales.find_inconsistent_amounts(layer[SALES])
    )
    return inconsistent_df.orderBy("layer", *SALES_AMOUNT_COLUMNS)


def check_value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct values of each standardised silver column to spot any cleaning missed."""
    return values.profile_value_domains(_resolve_silver(spark, source))


def check_code_mappings(spark: SparkSession, source: Source) -> DataFrame:
    """List each raw code with its mapped label to identify unmapped codes."""
    return values.profile_code_mappings(_resolve_bronze(spark, source))


def check_gender_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Check that ERP gender cleaning is idempotent by reapplying it to each cleaned value."""
    return values.check_gender_idempotence(_resolve_silver(spark, source)[DEMOGRAPHICS])


def check_product_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Find product versions with a null or negative cost and report the cleaned cost."""
    return values.find_invalid_costs(_resolve_bronze(spark, source)[PRODUCTS])


def check_product_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find product versions whose source and derived end dates differ or precede the start."""
    return values.find_inconsistent_end_dates(_resolve_bronze(spark, source)[PRODUCTS])


def check_product_timelines(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each product's cleaned versions, validating end dates against the next start."""
    return timelines.summarize_product_timelines(
        _resolve_silver(spark, source)[PRODUCTS]
    )


def check_birthdates(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find ERP birthdates before 1900 or after ``as_of``."""
    return values.find_out_of_range_birthdates(
        _resolve_bronze(spark, source)[DEMOGRAPHICS], as_of
    )


def check_integer_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw sales dates that are non-positive, the wrong length, out of range or nonexistent."""
    return values.find_invalid_integer_dates(_resolve_bronze(spark, source)[SALES])


def check_text_lengths(
    spark: SparkSession, source: Source, width: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Compare the value lengths of each raw string column with the declared width."""
    return values.profile_text_lengths(_resolve_bronze(spark, source), width)


def bronze_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each raw column's null, blank and distinct counts and top value frequency."""
    return values.profile_columns(_resolve_bronze(spark, source))


def check_sales_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales lines whose order date is after the ship date or due date."""
    return sales.find_late_orders(_resolve_bronze(spark, source)[SALES])


def check_repeated_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate order lines, whether exact duplicates or conflicting versions."""
    return sales.find_duplicate_lines(_resolve_bronze(spark, source)[SALES])


def sales_repair_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the sales lines and revenue affected by amount and price repairs."""
    return sales.summarize_repairs(_resolve_bronze(spark, source)[SALES])


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly sales line counts and revenue across bronze, silver and gold."""
    star = Star.over(_resolve_silver(spark, source), SURROGATE_KEYS)
    return sales.reconcile_layers(
        _resolve_bronze(spark, source)[SALES], star.lines, star.fact
    )


def check_fact_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find fact rows with no matching customer or no matching product."""
    return links.find_orphans(
        Star.over(_resolve_silver(spark, source), SURROGATE_KEYS).around_orphans().fact
    )


def check_missing_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find referenced customer IDs, product numbers and category IDs with no parent row."""
    return links.find_missing_references(_resolve_silver(spark, source))


def check_unused_members(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers and current products with no sales, and categories with no products."""
    return links.find_unused_members(_resolve_silver(spark, source))


def check_join_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate dimension business keys and measure how much they inflate the fact table."""
    return links.measure_join_fanout(_resolve_silver(spark, source))


def crm_erp_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer numbers that are missing or duplicated in the CRM or either ERP table."""
    return links.find_coverage_mismatches(_resolve_silver(spark, source))


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group CRM IDs by shared customer numbers to identify customers with multiple IDs."""
    return links.build_identity_groups(_resolve_bronze(spark, source)[CUSTOMERS])


def gender_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often the CRM and ERP agree on gender and which value the dimension uses."""
    silver = _resolve_silver(spark, source)
    return customers.count_gender_pairs(silver[CUSTOMERS], silver[DEMOGRAPHICS])


def superseded_customers(spark: SparkSession, source: Source) -> DataFrame:
    """List the CRM records dropped when deduplicating to the latest per customer, with reasons."""
    return customers.find_superseded_records(_resolve_bronze(spark, source)[CUSTOMERS])


def _check_bronze_and_silver(
    spark: SparkSession, source: Source, check: Callable[[Layer], DataFrame]
) -> DataFrame:
    layers = {
        "bronze": _resolve_bronze(spark, source),
        "silver": _resolve_silver(spark, source),
    }
    return union_with_label(
        {name: check(layer) for name, layer in layers.items()}, "layer"
    )


def _resolve_bronze(spark: SparkSession, source: Source) -> Layer:
    return (
        source.bronze() if isinstance(source, Warehouse) else read_bronze(spark, source)
    )


def _resolve_silver(
    spark: SparkSession, source: Source, as_of: date = SNAPSHOT_DATE
) -> Layer:
    return (
        source.silver()
        if isinstance(source, Warehouse)
        else read_silver(spark, source, as_of)
    )
