"""Value-level checks for whitespace, codes, costs, dates and string lengths."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import has_eight_digits, is_impossible_date
from starhouse.functions.numbers import holds, total
from starhouse.functions.text import has_outer_spaces, is_blank, map_code_to_label
from starhouse.operators.reshape import explode_records, union_all, union_with_label
from starhouse.quality.rules import (
    MIN_VALID_DATE,
    ORDER_DATE_INT_RANGE,
    MAX_TEXT_LENGTH,
    unpivot_columns,
    count_occurrences,
)
from starhouse.silver.cleaning import (
    CODE_LABELS,
    clean_demographics,
    clean_products,
    normalize_country,
    label_of,
)
from starhouse.warehouse.tables import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES_DATE_COLUMNS,
    Layer,
)

_NAME_COLUMNS = {
    CUSTOMERS: ["cst_firstname", "cst_lastname"],
    PRODUCTS: ["prd_nm"],
    CATEGORIES: ["cat", "subcat", "maintenance"],
}
_CODED_COLUMNS = {
    CUSTOMERS: ["cst_marital_status", "cst_gndr"],
    PRODUCTS: ["prd_line"],
    DEMOGRAPHICS: ["gen"],
    LOCATIONS: ["cntry"],
}


def _unpivot_layer(
    layer: Layer, columns_by_table: dict[str, list[str]], value_name: str
) -> DataFrame:
    return union_all(
        unpivot_columns(layer[table], columns, value_name)
        for table, columns in columns_by_table.items()
    )


def padded_texts(layer: Layer) -> DataFrame:
    """Return a layer's names and category values that have leading or trailing spaces."""
    values_df = _unpivot_layer(layer, _NAME_COLUMNS, "text_value")
    return count_occurrences(values_df.filter(has_outer_spaces(F.col("text_value"))))


def profile_value_domains(silver: Layer) -> DataFrame:
    """Return each standardised column's values with their row_count, sorted by column and value."""
    values_df = _unpivot_layer(
        silver, {**_CODED_COLUMNS, CATEGORIES: ["maintenance"]}, "text_value"
    )
    return count_occurrences(values_df).orderBy("column_name", "text_value")


def profile_code_mappings(bronze: Layer) -> DataFrame:
    """Return each raw code with its mapped label and row_count."""
    column = F.col("column_name")
    code = F.col("raw_value")
    label = F.when(column == "cntry", normalize_country(code))
    for name, labels in CODE_LABELS.items():
        label = label.when(column == name, map_code_to_label(code, labels))
    code_counts_df = count_occurrences(
        _unpivot_layer(bronze, _CODED_COLUMNS, "raw_value")
    )
    return code_counts_df.select(column, code, label.alias("clean_value"), "row_count")


def check_gender_idempotence(demographics_df: DataFrame) -> DataFrame:
    """Compare each silver gender with its re-cleaned value; valid labels should not change."""
    return count_occurrences(demographics_df.select("gen")).select(
        F.col("gen").alias("stored_label"),
        label_of("gen").alias("recleaned_label"),
        label_of("gen").eqNullSafe(F.col("gen")).alias("is_stable"),
        "row_count",
    )


def find_invalid_costs(versions_df: DataFrame) -> DataFrame:
    """Return raw product versions with a null or negative cost, along with the cleaned cost."""
    invalid_df = versions_df.filter(~holds(F.col("prd_cost") >= 0))
    with_raw_values_df = invalid_df.withColumns(
        {"raw_key": F.col("prd_key"), "raw_cost": F.col("prd_cost")}
    )
    return clean_products(with_raw_values_df).select(
        "prd_id",
        "raw_key",
        "raw_cost",
        F.col("prd_cost").alias("clean_cost"),
        (F.col("prd_cost") < 0).alias("still_invalid"),
    )


def find_inconsistent_end_dates(versions_df: DataFrame) -> DataFrame:
    """Return raw versions whose source and derived end dates differ or precede the start date."""
    with_raw_values_df = versions_df.withColumns(
        {"delivered_end": F.col("prd_end_dt").cast("date"), "raw_key": F.col("prd_key")}
    )
    start_date, source_end, derived_end = map(
        F.col, ["prd_start_dt", "delivered_end", "prd_end_dt"]
    )
    flagged_df = clean_products(with_raw_values_df).select(
        "prd_id",
        "raw_key",
        start_date.alias("start_date"),
        source_end,
        derived_end.alias("derived_end"),
        (~source_end.eqNullSafe(derived_end)).alias("ends_differ"),
        holds(source_end < start_date).alias("delivered_before_start"),
        holds(derived_end < start_date).alias("derived_before_start"),
    )
    return flagged_df.filter(
        "ends_differ OR delivered_before_start OR derived_before_start"
    )


def find_out_of_range_birthdates(demographics_df: DataFrame, as_of: date) -> DataFrame:
    """Return raw ERP birthdates before 1900 or after ``as_of``, along with the cleaned date."""
    raw_birthdate = F.col("raw_birthdate")
    out_of_range_df = demographics_df.withColumn(
        "raw_birthdate", F.col("bdate")
    ).filter(~raw_birthdate.between(MIN_VALID_DATE, as_of))
    return clean_demographics(out_of_range_df, as_of).select(
        "cid",
        raw_birthdate,
        F.when(raw_birthdate > as_of, "future").otherwise("too_old").alias("problem"),
        F.col("bdate").alias("clean_birthdate"),
    )


def find_invalid_integer_dates(raw_sales_df: DataFrame) -> DataFrame:
    """Return invalid integer-encoded dates in raw sales, each with the first check it fails."""
    date_int = F.col("raw_value")
    failure_reason = (
        F.when(date_int <= 0, "not_positive")
        .when(~has_eight_digits(date_int), "wrong_length")
        .when(~date_int.between(*ORDER_DATE_INT_RANGE), "out_of_range")
        .when(is_impossible_date(date_int), "no_such_day")
    )
    flagged_df = unpivot_columns(
        raw_sales_df, SALES_DATE_COLUMNS, "raw_value"
    ).withColumn("problem", failure_reason)
    return count_occurrences(flagged_df.filter(F.col("problem").isNotNull()))


def profile_text_lengths(bronze: Layer, width: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Return each raw string column's max length in code points and row count over ``width``."""

    def measure_lengths(df: DataFrame) -> DataFrame:
        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        length_stats_df = df.agg(
            *(
                F.max(F.length(name)).alias(f"longest_{name}")
                for name in string_columns
            ),
            *(
                F.count_if(F.length(name) > width).alias(f"beyond_{name}")
                for name in string_columns
            ),
        )
        return length_stats_df.select(
            explode_records(
                {
                    "column_name": F.lit(name),
                    "max_length": F.col(f"longest_{name}"),
                    "too_long": F.col(f"beyond_{name}"),
                }
                for name in string_columns
            )
        )

    return union_with_label(
        {name: measure_lengths(bronze[name]) for name in BRONZE}, "table_name"
    )


def profile_columns(bronze: Layer) -> DataFrame:
    """Return row, null, blank and distinct counts and the top value frequency per raw column.

    Each table is scanned once, and its columns share one pre-aggregated shuffle.
    """
    return union_with_label(
        {name: _profile_table(bronze[name]) for name in BRONZE}, "table_name"
    )


def _profile_table(df: DataFrame) -> DataFrame:
    # Identify columns by position and keep integers numeric so grouping keys are cheap to hash.
    stack_args = (
        (
            f"{position}, NULL, bigint({name})"
            if data_type in ("int", "bigint")
            else f"{position}, string({name}), NULL"
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    stack_expr = (
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (position, text, number)"
    )
    # Add a zero count for each position so the columns of an empty table are still reported.
    positions_df = df.sparkSession.range(len(df.columns), numPartitions=1)
    value_counts_df = count_occurrences(
        df.selectExpr(stack_expr), "copies"
    ).unionByName(
        positions_df.selectExpr("int(id) AS position", "0 AS copies"),
        allowMissingColumns=True,
    )
    frequency = F.col("copies")
    is_null = F.isnull("text") & F.isnull("number")
    return value_counts_df.groupBy(
        F.get(F.lit(df.columns), "position").alias("column_name")
    ).agg(
        total(frequency).alias("row_count"),
        total(F.when(is_null, frequency)).alias("null_count"),
        total(F.when(is_blank(F.col("text")), frequency)).alias("blank_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(frequency)).alias("top_count"),
    )
