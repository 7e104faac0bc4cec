"""Helpers for adding columns to DataFrames with arbitrary column names."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing input columns with the same names."""
    temp_name = temp_column_name()
    with_struct_df = rows.withColumn(temp_name, struct_col)
    fields = with_struct_df.schema[temp_name].dataType.fieldNames()
    return with_struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def flatten_struct(
    rows: DataFrame, struct_name: str, **extra_cols: Column
) -> DataFrame:
    """Select the fields of ``struct_name`` plus ``extra_cols``, which replace same-named fields."""
    temp_name = temp_column_name()
    extra_struct = F.struct(
        *(column.alias(field) for field, column in extra_cols.items())
    )
    return with_struct_fields(
        rows.select(f"{struct_name}.*", extra_struct.alias(temp_name)), F.col(temp_name)
    ).drop(temp_name)
