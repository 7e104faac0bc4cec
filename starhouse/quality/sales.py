"""Sales line quality checks and cross-layer audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.amounts import is_inconsistent, repair_amount, repair_price
from starhouse.functions.dates import date_from_integer, month_start
from starhouse.functions.numbers import holds, total
from starhouse.operators.reshape import filter_not_null, union_with_label
from starhouse.quality.rules import (
    ORDER_DATE_RANGE,
    is_ordered_late,
    find_duplicate_values,
    count_occurrences,
)
from starhouse.scratch import stage
from starhouse.silver.cleaning import clean_sales
from starhouse.warehouse.tables import (
    SALES_AMOUNT_COLUMNS,
    SALES_DATE_COLUMNS,
    SALES_LINE_KEY,
)


def find_late_orders(raw_sales_df: DataFrame) -> DataFrame:
    """Return sales lines whose order date is after the ship date or due date once cleaned.

    Valid dates sort in the same order as their integer encodings, so the raw lines are filtered
    first and only the few candidates are cleaned.
    """
    order_date, ship_date, due_date = map(F.col, SALES_DATE_COLUMNS)
    is_late = is_ordered_late(order_date, ship_date, due_date)
    candidates_df = clean_sales(stage(raw_sales_df.filter(is_late)))
    return candidates_df.filter(is_late).select(
        *SALES_LINE_KEY,
        *SALES_DATE_COLUMNS,
        holds(order_date > ship_date).alias("after_ship"),
        holds(order_date > due_date).alias("after_due"),
    )


def find_inconsistent_amounts(sales_df: DataFrame) -> DataFrame:
    """Return inconsistent amount, quantity and price combinations in raw or cleaned sales."""
    amount, quantity, price = map(F.col, SALES_AMOUNT_COLUMNS)
    inconsistent_df = sales_df.filter(is_inconsistent(amount, quantity, price))
    return count_occurrences(
        inconsistent_df.select(amount.cast("bigint"), quantity, price.cast("bigint")),
        "line_count",
    )


def find_duplicate_lines(raw_sales_df: DataFrame) -> DataFrame:
    """Return duplicate order lines; a version_count of 1 indicates exact duplicates.

    Nearly all lines are unique, and counting key hashes filters them out cheaply. The remaining
    candidates are compared in full, so hash collisions affect performance but not correctness.
    """
    hashed_df = filter_not_null(raw_sales_df, *SALES_LINE_KEY).withColumn(
        "hash", F.xxhash64(*SALES_LINE_KEY)
    )
    candidates_df = hashed_df.join(
        stage(find_duplicate_values(hashed_df, "hash")), "hash", "left_semi"
    )
    versions_df = count_occurrences(candidates_df.drop("hash"), "copies")
    amount = repair_amount(*map(F.col, SALES_AMOUNT_COLUMNS))
    return (
        versions_df.groupBy(*SALES_LINE_KEY)
        .agg(
            F.sum("copies").alias("line_count"),
            F.count("*").alias("version_count"),
            total(amount * F.col("copies")).alias("total_sales"),
        )
        .filter(F.col("line_count") > 1)
    )


def summarize_repairs(raw_sales_df: DataFrame) -> DataFrame:
    """Aggregate lines and revenue by amount and price change: kept, filled, nulled or replaced."""

    def classify_change(before: Column, after: Column) -> Column:
        return (
            F.when(before.eqNullSafe(after), "kept")
            .when(before.isNull(), "filled")
            .when(after.isNull(), "nulled")
            .otherwise("replaced")
        )

    amount, quantity, price = map(F.col, SALES_AMOUNT_COLUMNS)
    repaired_df = raw_sales_df.withColumns(
        {
            "new_amount": repair_amount(amount, quantity, price),
            "new_price": repair_price(amount, quantity, price),
        }
    )
    return repaired_df.groupBy(
        classify_change(amount, F.col("new_amount")).alias("amount_change"),
        classify_change(price, F.col("new_price")).alias("price_change"),
    ).agg(
        F.count("*").alias("line_count"),
        total(amount).alias("raw_sales"),
        total("new_amount").alias("clean_sales"),
    )


def reconcile_layers(
    raw_sales_df: DataFrame, silver_sales_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Compute line counts and revenue per order month independently for bronze, silver and gold.

    ``linked_amount`` is the revenue from fact rows with both a customer key and a product key.
    """

    def aggregate_by_month(
        df: DataFrame, date_expr: Column, amount_column: str, is_linked: Column
    ) -> DataFrame:
        return df.groupBy(month_start(date_expr).alias("sales_month")).agg(
            F.count("*").alias("lines"),
            F.sum(amount_column).alias("amount"),
            F.sum(F.when(is_linked, F.col(amount_column))).alias("linked"),
        )

    has_keys = F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()
    order_date = F.col("sls_order_dt")
    totals_by_layer = {
        "bronze": aggregate_by_month(
            raw_sales_df, date_from_integer(order_date), "sls_sales", F.lit(False)
        ),
        "silver": aggregate_by_month(
            silver_sales_df, order_date, "sls_sales", F.lit(False)
        ),
        "gold": aggregate_by_month(
            fact_df, F.col("sales_date"), "sales_amount", has_keys
        ),
    }
    measures = (
        total(F.when(F.col("layer") == layer, F.col(measure))).alias(
            f"{layer}_{measure}"
        )
        for layer in totals_by_layer
        for measure in ("lines", "amount")
    )
    grouped_by_month = union_with_label(totals_by_layer, "layer").groupBy("sales_month")
    return grouped_by_month.agg(*measures, total("linked").alias("linked_amount"))


def with_rule_violations(fact_df: DataFrame) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of violated rules (empty for valid rows)."""
    dates = map(F.col, ["sales_date", "shipping_date", "due_date"])
    rules = {
        "amounts": is_inconsistent(
            F.col("sales_amount"), F.col("quantity"), F.col("price")
        ),
        "customer": F.col("customer_key").isNull(),
        "date_order": is_ordered_late(*dates),
        "order_date": ~holds(F.col("sales_date").between(*ORDER_DATE_RANGE)),
        "product": F.col("product_key").isNull(),
    }
    violations = (F.when(rules[name], name) for name in sorted(rules))
    return fact_df.withColumn("broken_rules", F.concat_ws(",", *violations))
