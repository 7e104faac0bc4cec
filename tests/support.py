"""Test helpers for building input data and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.parquet import (
    CUSTOMER_CHANGES,
    EXTRACT_LINES,
    PRODUCT_CHANGES,
    SALES_CHANGES,
)
from starhouse.specs import prepend_dependencies
from starhouse.warehouse.catalog import Warehouse
from starhouse.warehouse.tables import BRONZE, parse_ddl_columns

SOURCES = {
    table.name: table
    for table in (
        *BRONZE.values(),
        CUSTOMER_CHANGES,
        PRODUCT_CHANGES,
        SALES_CHANGES,
        EXTRACT_LINES,
    )
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    column_types = {
        name: _ARROW_TYPES[dtype] for name, dtype in parse_ddl_columns(schema).items()
    }
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SOURCES[table_name].schema, rows), path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SOURCES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query that can reference the source tables and any job's SQL spec."""
    with duckdb.connect() as connection:
        for name in SOURCES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(prepend_dependencies(query)))


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, query).to_pylist()]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(actual_df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame matches the query's schema and rows, ignoring row order."""
    expected = run_sql(folder, query)
    assert [(name, _ARROW_TYPES[dtype]) for name, dtype in actual_df.dtypes] == [
        (column.name, column.type) for column in expected.schema
    ]
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_non_float_sort_key)
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=_non_float_sort_key
    )
    assert actual_rows == [tuple(map(_approx_if_float, row)) for row in expected_rows]


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect``, this is the final AQE plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new prefix to simulate a session with an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.root, f"t{uuid4().hex[:8]}_")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
