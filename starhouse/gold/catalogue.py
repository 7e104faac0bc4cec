"""Data catalogue for the star schema, with column descriptions and completeness statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import total
from starhouse.gold.descriptions import COLUMN_DESCRIPTIONS
from starhouse.gold.dimensions import CUSTOMER_DIMENSION
from starhouse.gold.star import Star
from starhouse.operators.reshape import explode_records, union_all


def describe_star(star: Star) -> DataFrame:
    """Return one row per gold column: position, type, description, row count and null count."""
    tables = {
        "dim_customers": (
            star.customers,
            star.customers.agg(*_count_exprs(star.customers)),
        ),
        "dim_products": (
            star.products,
            star.products.agg(*_count_exprs(star.products)),
        ),
        "fact_sales": (star.fact, _compute_fact_counts(star)),
    }
    return union_all(
        _describe_table(name, df, counts_df) for name, (df, counts_df) in tables.items()
    )


def _count_exprs(df: DataFrame) -> list[Column]:
    """Build aggregate expressions for the row count and each column's non-null count."""
    return [
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in df.columns),
    ]


def _compute_fact_counts(star: Star) -> DataFrame:
    """Count fact rows and non-null values, pre-aggregating by customer to avoid a full shuffle."""
    sales_df, customers_df = star.split_at(CUSTOMER_DIMENSION)
    customer_counts_df = sales_df.groupBy("member").agg(
        *_count_exprs(sales_df.drop("member"))
    )
    sum_exprs = [total(name).alias(name) for name in customer_counts_df.columns[1:]]
    surrogate_key = CUSTOMER_DIMENSION.key
    if surrogate_key in customers_df.columns:
        sum_exprs.append(
            total(F.when(F.col(surrogate_key).isNotNull(), F.col("row_count"))).alias(
                surrogate_key
            )
        )
    return customer_counts_df.join(customers_df, "member", "left").agg(*sum_exprs)


def _describe_table(table_name: str, df: DataFrame, counts_df: DataFrame) -> DataFrame:
    return counts_df.select(
        explode_records(
            {
                "object_name": F.lit(table_name),
                "column_name": F.lit(column),
                "column_position": F.lit(position),
                "data_type": F.lit(data_type),
                "description": F.lit(COLUMN_DESCRIPTIONS[table_name][column]),
                "row_count": F.col("row_count"),
                "null_count": F.col("row_count") - F.col(column),
            }
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
    )
