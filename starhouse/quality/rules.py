"""Shared thresholds and helpers for data quality checks."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import total
from starhouse.operators.reshape import filter_not_null

# Valid date ranges. Bounds are inclusive.
MIN_VALID_DATE = date(1900, 1, 1)
ORDER_DATE_RANGE = (MIN_VALID_DATE, date(2050, 1, 1))
ORDER_DATE_INT_RANGE = tuple(int(f"{bound:%Y%m%d}") for bound in ORDER_DATE_RANGE)

# Text column width declared by the source systems, in characters.
MAX_TEXT_LENGTH = 50


def is_ordered_late(order_date: Column, ship_date: Column, due_date: Column) -> Column:
    """Return a predicate matching lines whose order date is after the ship date or due date."""
    return order_date > F.least(ship_date, due_date)


def count_violations(
    df: DataFrame,
    rules: Mapping[str, Column],
    primary_key: tuple[str, str] | None = None,
) -> DataFrame:
    """Evaluate all rules in one scan and return check_name, rows_checked and violations per rule.

    Each rule is a predicate that is true for invalid rows. ``primary_key`` is an optional
    (check name, ID column) pair that adds a check counting rows with a null or duplicate ID.
    """
    agg_exprs = [F.count("*").alias("rows_checked")]
    agg_exprs += [
        F.count_if(predicate).alias(name) for name, predicate in rules.items()
    ]
    if primary_key is None:
        counts_df = df.agg(*agg_exprs)
    else:
        check_name, id_column = primary_key
        counts_by_id_df = df.groupBy(id_column).agg(*agg_exprs)
        is_invalid_id = F.col(id_column).isNull() | (F.col("rows_checked") > 1)
        counts_df = counts_by_id_df.agg(
            total("rows_checked").alias("rows_checked"),
            total(F.when(is_invalid_id, F.col("rows_checked"))).alias(check_name),
            *(total(name).alias(name) for name in rules),
        )
    check_columns = counts_df.columns[1:]
    return counts_df.unpivot(
        "rows_checked", check_columns, "check_name", "violations"
    ).select("check_name", "rows_checked", "violations")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_name: str
) -> DataFrame:
    """Unpivot ``columns`` into (column_name, ``value_name``) rows in a single scan."""
    return df.unpivot([], list(columns), "column_name", value_name)


def count_occurrences(df: DataFrame, count_name: str = "row_count") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_name))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate non-null values with their row_count."""
    return count_occurrences(filter_not_null(df, column).select(column)).filter(
        F.col("row_count") > 1
    )
