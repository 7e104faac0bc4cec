"""Customer and product dimensions, each defined once and exposed as a DataFrame and as view SQL.

The sources have no key constraints, so a customer or product may match several ERP rows. Each
match produces a separate dimension row with its own surrogate key.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import UNKNOWN, Matching
from starhouse.gold.descriptions import COLUMN_DESCRIPTIONS
from starhouse.operators.copies import replicate_rows, replicate_rows_sql
from starhouse.operators.numbering import stage_with_row_numbers, row_number_sql
from starhouse.scratch import stage
from starhouse.warehouse.tables import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    Layer,
)

# The CRM is the source of truth for gender. Fall back to the ERP only if the CRM value is unknown.
RESOLVED_GENDER = f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')"


@dataclass(frozen=True)
class Dimension:
    """A dimension's source query and the sort order used to assign its surrogate ``key``.

    ``rows_sql`` references its silver ``inputs`` as ``{table}`` placeholders. If ``is_counted``
    is set, rows are pre-aggregated with their duplicate count in ``copies``. ``line_column`` is
    the foreign key in the sales lines that references ``business_key``.
    """

    name: str
    key: str
    business_key: str
    line_column: str
    is_keyed_by_text: bool
    inputs: Sequence[str]
    rows_sql: Callable[[Matching], str]
    is_counted: bool
    order: Sequence[str]

    def member_sql(self, column: str, matching: Matching) -> str:
        """Return SQL that normalizes a business key or sales foreign key into the join key."""
        return matching.key_sql(column) if self.is_keyed_by_text else column

    def link(self, matching: Matching) -> str:
        """Return the SQL join condition between the sales lines and this dimension."""
        join_columns = self.business_key, self.line_column
        return " = ".join(self.member_sql(column, matching) for column in join_columns)

    def rows(self, silver: Layer) -> DataFrame:
        """Return the dimension without its surrogate key. Evaluation is lazy."""
        query = self.rows_sql(silver.matching)
        if self.is_counted:
            query = f"SELECT * EXCEPT (_copy) FROM ({replicate_rows_sql(query, self.order)})"
        return self._run(query, silver)

    def build(
        self, silver: Layer, requested_columns: Collection[str], folder: str | None
    ) -> DataFrame:
        """Stage the dimension data needed to join ``requested_columns`` onto the sales lines.

        Skips the sort unless the surrogate key is requested. If none of its columns is requested,
        the dimension only affects join fan-out, so only the few duplicate business keys are kept.
        """
        output_columns = [
            name
            for name in COLUMN_DESCRIPTIONS[self.name]
            if name in {self.business_key, *requested_columns}
        ]
        if set(requested_columns).isdisjoint(output_columns):
            return stage(self._repeated_keys(silver), folder)
        dimension_df = self.rows(silver)
        if self.key not in requested_columns:
            return stage(dimension_df.select(output_columns), folder)
        input_columns = [
            name
            for name in dimension_df.columns
            if name in {*output_columns, *self.order}
        ]
        return stage_with_row_numbers(
            dimension_df.select(input_columns), self.order, self.key, folder
        ).select(output_columns)

    def view_sql(self, num_partitions: int, matching: Matching) -> str:
        """Return SQL for the full dimension, assigning keys across about ``num_partitions`` tasks.

        Rows are packed into a single struct until the final shuffle. This prevents column pruning,
        so Spark reuses one result for the range boundaries, the partition sizes and the rows,
        however often a query references the view.
        """
        counted_sql = self.rows_sql(matching)
        if not self.is_counted:
            counted_sql = (
                f"SELECT *, count(*) AS copies FROM ({counted_sql}) GROUP BY ALL"
            )
        columns = list(COLUMN_DESCRIPTIONS[self.name])
        sort_columns = [
            *self.order,
            *(name for name in columns if name not in {self.key, *self.order}),
        ]
        packed_sql = f"SELECT struct({', '.join(sort_columns)}) AS _row, copies FROM ({counted_sql})"
        expanded_sql = f"SELECT _row.*, struct(_row, _copy) AS _key FROM ({replicate_rows_sql(packed_sql, ['_row'])})"
        numbered_sql = row_number_sql(
            expanded_sql, sort_columns, self.key, num_partitions
        )
        return f"SELECT {', '.join(columns)} FROM ({numbered_sql})"

    def _repeated_keys(self, silver: Layer) -> DataFrame:
        join_key = F.expr(self.member_sql(self.business_key, silver.matching))
        row_count = F.sum("copies") if self.is_counted else F.count("*")
        dimension_df = self._run(self.rows_sql(silver.matching), silver)
        key_counts_df = dimension_df.groupBy(join_key.alias(self.business_key)).agg(
            row_count.alias("copies")
        )
        return replicate_rows(key_counts_df.filter("copies > 1"), [self.business_key])

    def _run(self, query: str, silver: Layer) -> DataFrame:
        input_dfs = {name: silver[name] for name in self.inputs}
        return input_dfs[self.inputs[0]].sparkSession.sql(query, **input_dfs)


def _customer_rows_sql(matching: Matching) -> str:
    """Return SQL that joins CRM customers to pre-aggregated ERP demographics and locations.

    Spark cannot split a skewed key on the right side of a left join, so duplicate ERP rows are
    collapsed into counts first. This limits each id to one row per distinct set of attributes.
    The sort-merge hint gives every reference to the view the same plan, so its result is reused.
    """
    erp_join_key = matching.key_sql("cid")
    crm_join_key = matching.key_sql("cst_key")
    return f"""
        SELECT /*+ MERGE(people, places) */
            cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
            cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
            {RESOLVED_GENDER} AS gender, bdate AS birthdate, cst_create_date AS create_date,
            coalesce(people.copies, 1) * coalesce(places.copies, 1) AS copies
        FROM {{crm_cust_info}}
        LEFT JOIN (
            SELECT {erp_join_key} AS id, bdate, gen, count(*) AS copies
            FROM {{erp_cust_az12}} GROUP BY ALL
        ) AS people ON people.id = {crm_join_key}
        LEFT JOIN (
            SELECT {erp_join_key} AS id, cntry, count(*) AS copies FROM {{erp_loc_a101}} GROUP BY ALL
        ) AS places ON places.id = {crm_join_key}
    """


def _product_rows_sql(matching: Matching) -> str:
    return f"""
        SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
            cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
            prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
        FROM {{crm_prd_info}}
        LEFT JOIN {{erp_px_cat_g1v2}} ON {matching.key_sql("id")} = {matching.key_sql("cat_id")}
        WHERE prd_end_dt IS NULL
    """


CUSTOMER_DIMENSION = Dimension(
    name="dim_customers",
    key="customer_key",
    business_key="customer_id",
    line_column="sls_cust_id",
    is_keyed_by_text=False,
    inputs=(CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
    rows_sql=_customer_rows_sql,
    is_counted=True,
    order=("customer_id", "country", "gender", "birthdate"),
)

PRODUCT_DIMENSION = Dimension(
    name="dim_products",
    key="product_key",
    business_key="product_number",
    line_column="sls_prd_key",
    is_keyed_by_text=True,
    inputs=(PRODUCTS, CATEGORIES),
    rows_sql=_product_rows_sql,
    is_counted=False,
    order=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
)

DIMENSIONS = (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)
