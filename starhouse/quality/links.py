"""Key uniqueness and referential integrity checks.

Where possible, sales lines are aggregated to one row per key before joining, so hot keys such as
a walk-in account or a best-selling product do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import total
from starhouse.functions.text import is_blank
from starhouse.gold.dimensions import DIMENSIONS, Dimension
from starhouse.operators.components import connected_components
from starhouse.operators.joins import join_aggregate, find_orphan_keys
from starhouse.operators.reshape import filter_not_null, union_with_label
from starhouse.quality.rules import find_duplicate_values, count_occurrences
from starhouse.scratch import stage
from starhouse.silver.cleaning import filter_current_versions
from starhouse.warehouse.tables import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)


def bad_primary_keys(layer: Layer) -> DataFrame:
    """Return a layer's null or duplicate customer and product IDs with their row_count."""
    ids_by_table = {
        CUSTOMERS: layer[CUSTOMERS].select(F.col("cst_id").alias("id_value")),
        PRODUCTS: layer[PRODUCTS].select(F.col("prd_id").alias("id_value")),
    }
    id_counts_df = count_occurrences(union_with_label(ids_by_table, "table_name"))
    return id_counts_df.filter(F.col("id_value").isNull() | (F.col("row_count") > 1))


def find_orphans(fact_df: DataFrame) -> DataFrame:
    """Return fact rows with a null key, adding ``missing_side``: 'customer', 'product' or 'both'.

    If the keys were just looked up from the dimensions, these are the only possible orphans.
    """
    missing_customer = F.col("customer_key").isNull()
    missing_product = F.col("product_key").isNull()
    missing_side = (
        F.when(~missing_product, "customer")
        .when(~missing_customer, "product")
        .otherwise("both")
    )
    return fact_df.filter(is_orphan()).withColumn("missing_side", missing_side)


def is_orphan() -> Column:
    """Return a predicate matching fact rows with a null customer or product key."""
    return F.col("customer_key").isNull() | F.col("product_key").isNull()


def nullify_dangling_keys(
    fact_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Set a stored fact table's foreign keys to null where they have no matching dimension row.

    Only distinct keys are joined to the dimensions. The fact rows are then joined to the dangling
    keys, if there are any.
    """
    result_df = fact_df
    for key, dimension_df in {
        "customer_key": customers_df,
        "product_key": products_df,
    }.items():
        fact_keys_df = (
            filter_not_null(fact_df, key)
            .select(F.col(key).alias("_dangling"))
            .distinct()
        )
        dangling_df = stage(
            fact_keys_df.join(
                dimension_df, F.col("_dangling") == F.col(key), "left_anti"
            )
        )
        if not dangling_df.isEmpty():
            joined_df = result_df.join(
                dangling_df, F.col(key) == F.col("_dangling"), "left"
            )
            result_df = joined_df.withColumn(key, F.nullif(key, "_dangling")).drop(
                "_dangling"
            )
    return result_df


def find_missing_references(silver: Layer) -> DataFrame:
    """Return each relation's orphaned foreign key values with their referencing row counts."""
    missing_by_relation = {
        relation: find_orphan_keys(child_df, parent_df).select(
            F.col("value").cast("string").alias("missing_value"), "row_count"
        )
        for relation, (child_df, parent_df) in _get_foreign_key_relations(
            silver
        ).items()
    }
    return union_with_label(missing_by_relation, "relation")


def find_unused_members(silver: Layer) -> DataFrame:
    """Return unreferenced customers, current products and categories."""
    unused_by_type = {
        relation.partition("_")[2]: filter_not_null(parent_df, "value")
        .distinct()
        .join(child_df.distinct(), "value", "left_anti")
        .select(F.col("value").cast("string").alias("member_value"))
        for relation, (child_df, parent_df) in _get_foreign_key_relations(
            silver
        ).items()
    }
    return union_with_label(unused_by_type, "member_type")


def _get_foreign_key_relations(silver: Layer) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Map each ``<child>_<parent>`` relation to its child and parent keys, aliased as ``value``."""

    def select_key(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.col(column).alias("value"))

    sales_df = silver[SALES]
    products_df = filter_current_versions(silver[PRODUCTS])
    return {
        "sales_customer": (
            select_key(sales_df, "sls_cust_id"),
            select_key(silver[CUSTOMERS], "cst_id"),
        ),
        "sales_product": (
            select_key(sales_df, "sls_prd_key"),
            select_key(products_df, "prd_key"),
        ),
        "product_category": (
            select_key(products_df, "cat_id"),
            select_key(silver[CATEGORIES], "id"),
        ),
    }


def measure_join_fanout(silver: Layer) -> DataFrame:
    """Return duplicate dimension business keys with the extra lines and revenue they produce."""

    def measure_dimension_fanout(dimension: Dimension) -> DataFrame:
        key = dimension.business_key
        sales_by_key_df = (
            silver[SALES]
            .groupBy(F.col(dimension.line_column).alias(key))
            .agg(F.count("*").alias("lines"), total("sls_sales").alias("sales"))
        )
        extra_rows = F.col("row_count") - 1
        return (
            find_duplicate_values(dimension.rows(silver), key)
            .join(sales_by_key_df, key, "left")
            .fillna(0, ["lines", "sales"])
            .select(
                F.col(key).cast("string").alias("business_key"),
                F.col("row_count").alias("dimension_rows"),
                F.col("lines").alias("sales_lines"),
                (F.col("lines") * extra_rows).alias("extra_lines"),
                (F.col("sales") * extra_rows).alias("extra_sales"),
            )
        )

    fanout_by_dimension = {
        dimension.name: measure_dimension_fanout(dimension) for dimension in DIMENSIONS
    }
    return union_with_label(fanout_by_dimension, "dimension_name")


def find_coverage_mismatches(silver: Layer) -> DataFrame:
    """Return customer numbers that do not appear exactly once in all three customer tables."""
    keys_by_source = {
        "crm_rows": silver[CUSTOMERS].select(F.col("cst_key").alias("cid")),
        "demographic_rows": silver[DEMOGRAPHICS].select("cid"),
        "location_rows": silver[LOCATIONS].select("cid"),
    }
    return (
        filter_not_null(union_with_label(keys_by_source, "source"), "cid")
        .groupBy(F.col("cid").alias("customer_number"))
        .agg(
            *(
                F.count_if(F.col("source") == source).alias(source)
                for source in keys_by_source
            )
        )
        .filter((F.least(*keys_by_source) != 1) | (F.greatest(*keys_by_source) != 1))
    )


def build_identity_groups(customers_df: DataFrame) -> DataFrame:
    """Assign each customer ID to a group of IDs transitively linked by shared customer numbers.

    ``customers_df`` holds raw CRM records; blank numbers create no edges. ``group_id`` is the
    group's minimum ID. Each ID is linked only to the minimum ID with the same number, which keeps
    the edge count linear in the record count even if most records share a placeholder number.
    """
    with_id_df = customers_df.filter(F.col("cst_id").isNotNull())
    with_number_df = with_id_df.filter(~is_blank(F.col("cst_key")))
    shared_numbers_df = (
        with_number_df.groupBy("cst_key")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    edges_df = join_aggregate(with_number_df, shared_numbers_df, "cst_key").select(
        "cst_id", "first_id"
    )
    components_df = connected_components(edges_df).toDF("cst_id", "group_id")

    group_sizes_df = components_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    groups_df = join_aggregate(components_df, group_sizes_df, "group_id").unionByName(
        group_sizes_df.withColumn("cst_id", F.col("group_id"))
    )
    return (
        with_id_df.select("cst_id")
        .distinct()
        .join(groups_df, "cst_id", "left")
        .select(
            "cst_id",
            F.coalesce("group_id", "cst_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
