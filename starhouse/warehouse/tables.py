"""Schema definitions for the source tables and the bronze and silver layers.

Both layers keep the source system names, ``<system>_<entity>``. Metadata columns added by the
warehouse are prefixed with ``dwh_``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from starhouse.functions.text import Matching

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

LOAD_TIME_COLUMN = "dwh_create_date"
BATCH_ID_COLUMN = "dwh_batch"
SALES_LINE_KEY = ("sls_ord_num", "sls_prd_key")
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_AMOUNT_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")


@dataclass(frozen=True)
class Table:
    """A table definition: its layer, name and an ordered mapping of column names to SQL types.

    Unpartitioned tables that share a ``publication`` are replaced together atomically.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    publication: str | None = None
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.partition_by not in (None, list(self.columns)[-1]):
            raise ValueError(
                f"{self.name}: the partition column must be the last column"
            )

    @classmethod
    def in_batches(cls, layer: str, name: str, columns: Mapping[str, str]) -> "Table":
        """Define a table partitioned by batch ID, with one partition per merge or micro-batch."""
        return cls(layer, name, {**columns, BATCH_ID_COLUMN: "bigint"}, BATCH_ID_COLUMN)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def parse_ddl_columns(ddl: str) -> dict[str, str]:
    """Parse a DDL string with simple types, such as ``"id bigint, name string"``, into a dict."""
    return dict(column.split() for column in ddl.split(","))


# The columns of each extract, in CSV field order. Tables are listed in load order.
_RAW_COLUMNS = {
    CUSTOMERS: {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    SALES: {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        **dict.fromkeys(SALES_DATE_COLUMNS, "int"),
        **dict.fromkeys(SALES_AMOUNT_COLUMNS, "int"),
    },
    LOCATIONS: {"cid": "string", "cntry": "string"},
    DEMOGRAPHICS: {"cid": "string", "bdate": "date", "gen": "string"},
    CATEGORIES: {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
}

# The columns of each table after cleaning. Tables are listed in load order.
CLEANED_COLUMNS = {
    CUSTOMERS: _RAW_COLUMNS[CUSTOMERS],
    PRODUCTS: {
        "prd_id": "bigint",
        "cat_id": "string",
        **_RAW_COLUMNS[PRODUCTS],
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    SALES: {
        **_RAW_COLUMNS[SALES],
        **dict.fromkeys(SALES_DATE_COLUMNS, "date"),
        "sls_sales": "bigint",
        "sls_price": "bigint",
    },
    DEMOGRAPHICS: _RAW_COLUMNS[DEMOGRAPHICS],
    LOCATIONS: _RAW_COLUMNS[LOCATIONS],
    CATEGORIES: _RAW_COLUMNS[CATEGORIES],
}

BRONZE = {
    name: Table("bronze", name, columns) for name, columns in _RAW_COLUMNS.items()
}
SILVER = {
    name: Table("silver", name, {**columns, LOAD_TIME_COLUMN: "timestamp"})
    for name, columns in CLEANED_COLUMNS.items()
}


class Layer:
    """The six tables of a bronze or silver layer, each loaded lazily on first access.

    ``matching`` controls how their string join keys are compared.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        matching: Matching = Matching.EXACT,
    ) -> None:
        self._open_table = cache(open_table)
        self.matching = matching

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)
