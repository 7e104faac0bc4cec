"""The star schema: sales lines joined to both dimensions, as DataFrames and as catalog views.

Unmatched sales lines get a null surrogate key, and lines that match several dimension rows fan
out. Both cases are kept in the fact table and reported by the gold quality checks.

Both dimensions grow over time, so neither is broadcast without a size check. Products are
broadcast if they fit in memory. Otherwise Spark plans the join, shuffling the sales lines and
splitting skewed partitions.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.text import Matching
from starhouse.gold.descriptions import COLUMN_DESCRIPTIONS
from starhouse.gold.dimensions import (
    CUSTOMER_DIMENSION,
    DIMENSIONS,
    PRODUCT_DIMENSION,
    Dimension,
)
from starhouse.operators.digests import row_hash
from starhouse.operators.joins import fits_broadcast, find_orphan_keys
from starhouse.operators.sieve import prefilter_by_any_key
from starhouse.scratch import stage
from starhouse.session import run_concurrently, has_large_tables, get_shuffle_partitions
from starhouse.warehouse.tables import SALES, SILVER, Layer

SURROGATE_KEYS = (CUSTOMER_DIMENSION.key, PRODUCT_DIMENSION.key)
FACT_COLUMNS = tuple(COLUMN_DESCRIPTIONS["fact_sales"])
FLAT_COLUMNS = tuple(
    COLUMN_DESCRIPTIONS["fact_sales"]
    | COLUMN_DESCRIPTIONS["dim_customers"]
    | COLUMN_DESCRIPTIONS["dim_products"]
)

# Maps silver sales column names to fact table column names.
_FACT_COLUMN_MAPPING = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "sales_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}


@dataclass(frozen=True)
class Star:
    """The gold layer as DataFrames: both dimensions and the silver sales lines.

    If ``few_products`` is set, products are broadcast so the product join needs no shuffle.
    """

    customers: DataFrame
    products: DataFrame
    lines: DataFrame
    matching: Matching = Matching.EXACT
    few_products: bool = False

    @classmethod
    def over(
        cls,
        silver: Layer,
        requested_columns: Collection[str] = FLAT_COLUMNS,
        folder: str | None = None,
    ) -> "Star":
        """Build the star schema from a silver layer, with the requested dimension columns.

        Both dimensions are computed eagerly and staged under ``folder``, so Spark knows their
        sizes before shuffling any sales lines. Requesting fewer columns makes this cheaper.
        """
        if unknown_columns := sorted(set(requested_columns) - set(FLAT_COLUMNS)):
            raise ValueError(f"no such gold columns: {', '.join(unknown_columns)}")
        build_tasks = [
            partial(dimension.build, silver, requested_columns, folder)
            for dimension in DIMENSIONS
        ]
        customers_df, products_df = run_concurrently(
            silver[SALES].sparkSession, build_tasks
        )
        return cls(
            customers_df,
            products_df,
            silver[SALES],
            silver.matching,
            fits_broadcast(products_df),
        )

    @cached_property
    def flat(self) -> DataFrame:
        """The fact table denormalized with customer and product attributes (null if unmatched).

        The attributes come from the surrogate key lookups, so no additional joins are needed.
        """
        return self._flat(CUSTOMER_DIMENSION, PRODUCT_DIMENSION)

    @cached_property
    def slim_flat(self) -> DataFrame:
        """``flat`` optimized for queries that need only a product's key or one short attribute.

        Broadcast products are joined first, on the map side. The tasks that sort sales lines by
        customer then hold neither the product numbers nor the product table in memory.
        """
        if not self.few_products:
            return self.flat
        return self._flat(PRODUCT_DIMENSION, CUSTOMER_DIMENSION)

    @property
    def fact(self) -> DataFrame:
        """All sales lines with their customer and product surrogate keys (null if unmatched)."""
        return _select_existing_columns(FACT_COLUMNS, self.slim_flat)

    @property
    def hashed_fact(self) -> DataFrame:
        """Equivalent to ``hash_fact_rows(self.fact)``, but hashed before the customer shuffle."""
        sales_df = self._linked(self.lines, PRODUCT_DIMENSION).withColumnsRenamed(
            _FACT_COLUMN_MAPPING
        )
        hashed_df = sales_df.select(CUSTOMER_DIMENSION.line_column, _line_hash())
        return self._linked(hashed_df, CUSTOMER_DIMENSION).select(
            CUSTOMER_DIMENSION.key, "line_hash"
        )

    def split_at(self, dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        """Return the sales and dimension DataFrames whose left join on ``member`` gives the fact.

        Pre-aggregating sales by ``member`` before that join avoids shuffling individual lines.
        The sales already include any fan-out from the other dimension, which is cheap if none of
        its columns were requested. They also include its surrogate key if that was requested.
        """

        def with_join_key(df: DataFrame, column: str) -> DataFrame:
            return df.withColumn(
                "member", F.expr(dimension.member_sql(column, self.matching))
            )

        (other_dimension,) = (dim for dim in DIMENSIONS if dim is not dimension)
        sales_df = with_join_key(
            self._linked(self.lines, other_dimension), dimension.line_column
        )
        return (
            _select_existing_columns(
                ["member", *FACT_COLUMNS],
                sales_df.withColumnsRenamed(_FACT_COLUMN_MAPPING),
            ),
            with_join_key(self._rows_of(dimension), dimension.business_key),
        )

    def around_orphans(self) -> "Star":
        """Return a copy whose sales lines are prefiltered to orphan candidates.

        Keeps every line with no matching customer or product, plus a few false positives. Only
        distinct keys are joined to the dimensions. The lines are then filtered by the orphan keys
        on the map side, and the result is staged.
        """
        join_keys = {
            f"_{dim.name}": self._member(dim, dim.line_column) for dim in DIMENSIONS
        }
        lookup_tasks = [
            partial(self._unknown_members, dimension) for dimension in DIMENSIONS
        ]
        orphan_key_dfs = run_concurrently(self.lines.sparkSession, lookup_tasks)
        orphan_keys = {
            name: keys_df.toDF(name)
            for name, keys_df in zip(join_keys, orphan_key_dfs, strict=True)
        }
        candidates_df = prefilter_by_any_key(
            self.lines.withColumns(join_keys), orphan_keys
        )
        return replace(self, lines=stage(candidates_df.drop(*join_keys)))

    def _unknown_members(self, dimension: Dimension) -> DataFrame:
        sales_keys_df = self.lines.select(
            self._member(dimension, dimension.line_column)
        )
        dimension_keys_df = self._rows_of(dimension).select(
            self._member(dimension, dimension.business_key)
        )
        return stage(find_orphan_keys(sales_keys_df, dimension_keys_df).select("value"))

    def _member(self, dimension: Dimension, column: str) -> Column:
        return F.expr(dimension.member_sql(column, self.matching))

    def _flat(
        self, first_dimension: Dimension, second_dimension: Dimension
    ) -> DataFrame:
        joined_df = self._linked(
            self._linked(self.lines, first_dimension), second_dimension
        )
        return _select_existing_columns(
            FLAT_COLUMNS, joined_df.withColumnsRenamed(_FACT_COLUMN_MAPPING)
        )

    def _rows_of(self, dimension: Dimension) -> DataFrame:
        return self.customers if dimension is CUSTOMER_DIMENSION else self.products

    def _linked(self, sales_df: DataFrame, dimension: Dimension) -> DataFrame:
        dimension_df = self._rows_of(dimension)
        if dimension is PRODUCT_DIMENSION and self.few_products:
            dimension_df = F.broadcast(dimension_df)
        return sales_df.join(
            dimension_df, F.expr(dimension.link(self.matching)), "left"
        )


def hash_fact_rows(fact_df: DataFrame) -> DataFrame:
    """Return each fact row's ``customer_key`` and a ``line_hash`` of its other columns."""
    return fact_df.select(CUSTOMER_DIMENSION.key, _line_hash())


def create_views(
    spark: SparkSession,
    resolve_silver_name: Callable[[str], str],
    resolve_gold_name: Callable[[str], str],
    matching: Matching,
    temporary: bool = False,
) -> None:
    """Create or replace the three gold views, with a comment on every column.

    ``resolve_silver_name`` and ``resolve_gold_name`` map a table or view name to its catalog name.
    The views are not materialized, so they always reflect current silver data. The persistent
    fact view's broadcast hint is based on product size at creation, so recreate it after a load.
    Temporary views run that size check only for large tables, where it is worth the extra job.
    """
    silver_names = {name: resolve_silver_name(name) for name in SILVER}
    source_columns = {name: source for source, name in _FACT_COLUMN_MAPPING.items()}
    queries = {
        dimension.name: dimension.view_sql(
            get_shuffle_partitions(spark), matching
        ).format(**silver_names)
        for dimension in DIMENSIONS
    }
    products_sql = PRODUCT_DIMENSION.rows_sql(matching).format(**silver_names)
    broadcast_products = (not temporary or has_large_tables(spark)) and fits_broadcast(
        spark.sql(products_sql).select("product_id", PRODUCT_DIMENSION.business_key)
    )
    queries["fact_sales"] = f"""
        SELECT {"/*+ BROADCAST(products) */" if broadcast_products else ""}
            {", ".join(source_columns.get(name, name) for name in FACT_COLUMNS)}
        FROM {silver_names[SALES]}
        LEFT JOIN {resolve_gold_name("dim_customers")} ON {CUSTOMER_DIMENSION.link(matching)}
        LEFT JOIN {resolve_gold_name("dim_products")} AS products ON {PRODUCT_DIMENSION.link(matching)}
    """
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    for view, query in queries.items():
        columns_ddl = ", ".join(
            f"{name} COMMENT '{description}'"
            for name, description in COLUMN_DESCRIPTIONS[view].items()
        )
        spark.sql(
            f"CREATE OR REPLACE {view_type} {resolve_gold_name(view)} ({columns_ddl}) AS {query}"
        )


def create_session_views(spark: SparkSession, silver: Layer) -> None:
    """Register temporary views for the silver tables (``silver_<table>``) and the star schema."""
    for name in SILVER:
        silver[name].createOrReplaceTempView(f"silver_{name}")
    create_views(spark, "silver_{}".format, str, silver.matching, temporary=True)


def _line_hash() -> Column:
    hash_columns = [name for name in FACT_COLUMNS if name != CUSTOMER_DIMENSION.key]
    return row_hash(hash_columns).alias("line_hash")


def _select_existing_columns(columns: Collection[str], df: DataFrame) -> DataFrame:
    return df.selectExpr(*(name for name in columns if name in df.columns))
