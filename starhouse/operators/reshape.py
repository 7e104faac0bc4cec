"""Helpers for filtering, unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, supports filter pushdown."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all DataFrames, prepending a ``label_col`` column with each one's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for ``select`` that expands each row into one row per record."""
    structs = (
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))
