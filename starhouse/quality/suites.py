"""Data quality suites for bronze, silver and gold. Every check always runs and returns a row."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.amounts import is_inconsistent
from starhouse.functions.numbers import holds
from starhouse.functions.text import UNKNOWN, has_outer_spaces
from starhouse.gold.star import Star
from starhouse.operators.reshape import union_all, union_with_label
from starhouse.quality.links import is_orphan, nullify_dangling_keys
from starhouse.quality.rules import (
    MIN_VALID_DATE,
    ORDER_DATE_INT_RANGE,
    ORDER_DATE_RANGE,
    count_violations,
    is_ordered_late,
    find_duplicate_values,
)
from starhouse.silver.cleaning import CODE_LABELS, label_of
from starhouse.warehouse.tables import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    SALES_AMOUNT_COLUMNS,
    SALES_DATE_COLUMNS,
    Layer,
)

# Primary key uniqueness check per table, as (check name, ID column).
PRIMARY_KEYS = {
    CUSTOMERS: ("customer_id", "cst_id"),
    PRODUCTS: ("product_id", "prd_id"),
}


def check_bronze(bronze: Layer, as_of: date) -> DataFrame:
    """Run 15 checks on the raw tables and return check_name, rows_checked and violations.

    These are the same checks as for silver, except that dates are compared in their source format
    and a code is a violation if it has no label mapping.
    """
    unmapped_code_rules = {
        column: label_of(column) == UNKNOWN for column in CODE_LABELS
    }
    return _check_tables(
        bronze, _build_common_rules(as_of, ORDER_DATE_INT_RANGE, unmapped_code_rules)
    )


def check_silver(silver: Layer, as_of: date) -> DataFrame:
    """Run 15 checks on silver and return check_name, violations (invalid row count) and passed."""
    return _with_passed_flag(_check_tables(silver, build_silver_rules(as_of)))


def build_silver_rules(as_of: date) -> dict[str, dict[str, Column]]:
    """Build row-level violation predicates, keyed by silver table and check name."""
    domain_rules = {
        column: ~F.col(column).isin(*labels.values(), UNKNOWN)
        for column, labels in CODE_LABELS.items()
    }
    domain_rules["gen"] |= F.col("gen").isNull()
    return _build_common_rules(as_of, ORDER_DATE_RANGE, domain_rules)


def check_star(star: Star) -> DataFrame:
    """Run 6 checks on a star schema and return check_name, violations and passed.

    Four checks count duplicate surrogate and business keys in the dimensions. ``fact_orphans``
    counts fact rows with a missing dimension key, and ``fact_extra_rows`` is the fact row count
    minus the number of silver sales lines it was built from.
    """
    return _check_gold(star.customers, star.products, star.fact, star.lines)


def check_gold(
    customers_df: DataFrame,
    products_df: DataFrame,
    fact_df: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Run the ``check_star`` checks on stored tables, where the fact may have dangling keys."""
    return _check_gold(
        customers_df,
        products_df,
        nullify_dangling_keys(fact_df, customers_df, products_df),
        lines,
    )


def _check_gold(
    customers_df: DataFrame,
    products_df: DataFrame,
    fact_df: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    duplicate_counts = {
        f"{column}_unique": find_duplicate_values(dimension_df, column).agg(
            F.count("*").alias("violations")
        )
        for dimension_df, column in [
            (customers_df, "customer_key"),
            (products_df, "product_key"),
            (customers_df, "customer_id"),
            (products_df, "product_number"),
        ]
    }
    fact_counts_df = fact_df.agg(
        F.count_if(is_orphan()).alias("fact_orphans"),
        (F.count("*") - lines.agg(F.count("*")).scalar()).alias("fact_extra_rows"),
    )
    return _with_passed_flag(
        union_with_label(duplicate_counts, "check_name").unionByName(
            fact_counts_df.unpivot(
                [], fact_counts_df.columns, "check_name", "violations"
            )
        )
    )


def _build_common_rules(
    as_of: date, order_date_range: tuple, domain_rules: Mapping[str, Column]
) -> dict[str, dict[str, Column]]:
    """Build the violation predicates shared by bronze and silver."""
    return {
        CUSTOMERS: {
            "first_name_spaces": has_outer_spaces(F.col("cst_firstname")),
            "marital_domain": domain_rules["cst_marital_status"],
        },
        PRODUCTS: {
            "product_name_spaces": has_outer_spaces(F.col("prd_nm")),
            "product_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "product_line_domain": domain_rules["prd_line"],
            "product_date_order": F.col("prd_end_dt") < F.col("prd_start_dt"),
        },
        SALES: {
            "order_date_range": ~F.col("sls_order_dt").between(*order_date_range),
            "sales_date_order": is_ordered_late(*map(F.col, SALES_DATE_COLUMNS)),
            "sales_consistency": is_inconsistent(*map(F.col, SALES_AMOUNT_COLUMNS)),
        },
        DEMOGRAPHICS: {
            "birthdate_range": ~F.col("bdate").between(MIN_VALID_DATE, as_of),
            "erp_gender_domain": domain_rules["gen"],
        },
        CATEGORIES: {
            "category_spaces": has_outer_spaces(F.col("cat"))
            | has_outer_spaces(F.col("subcat"))
            | has_outer_spaces(F.col("maintenance")),
            "maintenance_domain": ~holds(F.col("maintenance").isin("Yes", "No")),
        },
    }


def _check_tables(layer: Layer, rules: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """Count the violations with one scan per table."""
    return union_all(
        count_violations(layer[table], table_rules, PRIMARY_KEYS.get(table))
        for table, table_rules in rules.items()
    )


def _with_passed_flag(counts_df: DataFrame) -> DataFrame:
    return counts_df.select(
        "check_name", "violations", (F.col("violations") == 0).alias("passed")
    )
