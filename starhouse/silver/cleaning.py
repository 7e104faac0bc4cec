"""Cleaning rules that transform each bronze table into its silver counterpart.

Rows are only dropped from the customer table. Customers and products are shuffled by key; the other
four tables, including sales, are cleaned without a shuffle.
"""

from datetime import date
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.amounts import repair_amount, repair_price
from starhouse.functions.dates import date_from_integer
from starhouse.functions.text import (
    UNKNOWN,
    Matching,
    lookup_value,
    map_code_to_label,
    strip_prefix,
)
from starhouse.operators.dedup import deduplicate_by_key
from starhouse.operators.validity import with_end_date
from starhouse.warehouse.tables import (
    CATEGORIES,
    CLEANED_COLUMNS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_AMOUNT_COLUMNS,
    SALES_DATE_COLUMNS,
    Layer,
)

# Source system code-to-label mappings, by column.
CODE_LABELS = {
    "cst_marital_status": {"S": "Single", "M": "Married"},
    "cst_gndr": {"M": "Male", "F": "Female"},
    "prd_line": {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"},
    "gen": {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"},
}
# ERP country codes. Unlike the codes above, these are case-sensitive by default.
COUNTRY_NAMES = {
    "US": "United States",
    "USA": "United States",
    "DE": "Germany",
    "": UNKNOWN,
}
# Prefix on most customer numbers in the ERP demographics table.
ERP_ID_PREFIX = "NAS"

CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)


def label_of(column_name: str) -> Column:
    """Map the codes in one of the ``CODE_LABELS`` columns to their labels."""
    return map_code_to_label(F.col(column_name), CODE_LABELS[column_name])


def normalize_country(country: Column, matching: Matching = Matching.EXACT) -> Column:
    """Map country codes to names and trim unmapped values. Nulls become ``UNKNOWN``."""
    trimmed = F.trim(country)
    return F.coalesce(
        lookup_value(trimmed, COUNTRY_NAMES, matching), trimmed, F.lit(UNKNOWN)
    )


def standardize_customer_records(records: DataFrame) -> DataFrame:
    """Trim customer names and map codes to labels, without dropping any records."""
    return records.withColumns(
        {
            "cst_firstname": F.trim("cst_firstname"),
            "cst_lastname": F.trim("cst_lastname"),
            "cst_marital_status": label_of("cst_marital_status"),
            "cst_gndr": label_of("cst_gndr"),
        }
    )


def customer_dedup_order() -> list[Column]:
    """Return an ascending sort key that ranks each customer's latest record first.

    Null dates count as oldest. The attributes break ties, so deduplication is deterministic
    regardless of row order or how the rows were split into batches.
    """
    create_date = F.col("cst_create_date")
    return [
        create_date.isNull(),
        -F.unix_date(create_date),
        *map(F.col, CUSTOMER_ATTRIBUTES),
    ]


def clean_customers(records: DataFrame) -> DataFrame:
    """Return the latest standardized record for each customer id, dropping null ids."""
    standardized_df = standardize_customer_records(
        records.filter(F.col("cst_id").isNotNull())
    )
    return deduplicate_by_key(standardized_df, ["cst_id"], customer_dedup_order())


def clean_products(
    products_df: DataFrame, matching: Matching = Matching.EXACT
) -> DataFrame:
    """Split the product key, fill null costs, map product line codes and derive end dates.

    The source key is a five-character category, a hyphen and the product number; versions are
    grouped by the full key. The source end date is unreliable and is overwritten. Columns outside
    the declared schema are passed through and used as final tie-breakers.
    """
    extra_columns = [
        name for name in products_df.columns if name not in CLEANED_COLUMNS[PRODUCTS]
    ]
    standardized_df = products_df.withColumns(
        {
            "prd_cost": F.coalesce("prd_cost", F.lit(0)),
            "prd_line": label_of("prd_line"),
            "_product": matching.key(F.col("prd_key")),
        }
    )
    tie_breakers = [
        "prd_id",
        "prd_nm",
        "prd_cost",
        "prd_line",
        "prd_key",
        *extra_columns,
    ]
    history_df = with_end_date(
        standardized_df, "_product", "prd_start_dt", tie_breakers, "prd_end_dt"
    )
    return history_df.withColumns(
        {
            "cat_id": F.translate(F.substring("prd_key", 1, 5), "-", "_"),
            "prd_key": F.substr("prd_key", F.lit(7)),
            "prd_start_dt": F.col("prd_start_dt").cast("date"),
        }
    ).select(*CLEANED_COLUMNS[PRODUCTS], *extra_columns)


def filter_current_versions(products_df: DataFrame) -> DataFrame:
    """Filter cleaned products to their current versions, i.e. those with no end date."""
    return products_df.filter(F.col("prd_end_dt").isNull())


def clean_sales(lines: DataFrame) -> DataFrame:
    """Parse integer dates and repair amount and price, leaving other columns unchanged.

    Both repairs run in a single projection, so each uses only the original source values.
    """
    return lines.withColumns(_build_sales_repair_exprs(lines.sparkSession.sparkContext))


@lru_cache(maxsize=1)
def _build_sales_repair_exprs(_context: SparkContext) -> dict[str, Column]:
    """Build the repair expressions. Cached per SparkContext, as this takes ~1,000 JVM calls."""
    amount, quantity, price = map(F.col, SALES_AMOUNT_COLUMNS)
    return {
        **{name: date_from_integer(F.col(name)) for name in SALES_DATE_COLUMNS},
        "sls_sales": repair_amount(amount, quantity, price),
        "sls_price": repair_price(amount, quantity, price),
    }


def clean_demographics(
    demographics_df: DataFrame, as_of: date, matching: Matching = Matching.EXACT
) -> DataFrame:
    """Strip the ERP id prefix, null out birthdates after ``as_of`` and map gender codes."""
    return demographics_df.withColumns(
        {
            "cid": strip_prefix(F.col("cid"), ERP_ID_PREFIX, matching),
            "bdate": F.when(F.col("bdate") <= as_of, F.col("bdate")),
            "gen": label_of("gen"),
        }
    )


def clean_locations(
    locations_df: DataFrame, matching: Matching = Matching.EXACT
) -> DataFrame:
    """Remove hyphens from the id to get the customer number, and map country codes to names."""
    return locations_df.withColumns(
        {
            "cid": F.replace("cid", F.lit("-")),
            "cntry": normalize_country(F.col("cntry"), matching),
        }
    )


def clean_table(
    table_name: str, bronze_df: DataFrame, as_of: date, matching: Matching
) -> DataFrame:
    """Apply the cleaning rules for the given bronze table. Categories need no cleaning."""
    transforms = {
        CUSTOMERS: clean_customers,
        PRODUCTS: lambda df: clean_products(df, matching),
        SALES: clean_sales,
        DEMOGRAPHICS: lambda df: clean_demographics(df, as_of, matching),
        LOCATIONS: lambda df: clean_locations(df, matching),
        CATEGORIES: lambda df: df,
    }
    return transforms[table_name](bronze_df)


def clean_layer(
    bronze: Layer, as_of: date, matching: Matching = Matching.EXACT
) -> Layer:
    """Return a lazily evaluated silver layer derived from ``bronze`` as of the given date."""
    return Layer(
        lambda name: clean_table(name, bronze[name], as_of, matching), matching
    )
