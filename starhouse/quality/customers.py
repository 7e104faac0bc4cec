"""Audits of customer deduplication in silver and CRM/ERP conflict resolution in gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import holds
from starhouse.functions.text import UNKNOWN
from starhouse.gold.dimensions import RESOLVED_GENDER
from starhouse.operators.dedup import deduplicate_by_key
from starhouse.operators.joins import join_aggregate
from starhouse.quality.rules import count_occurrences
from starhouse.scratch import stage
from starhouse.silver.cleaning import customer_dedup_order, standardize_customer_records


def find_superseded_records(raw_df: DataFrame) -> DataFrame:
    """Return standardized CRM records that silver drops, labeled 'null_id', 'tie' or 'older'."""
    # Staged row IDs distinguish the surviving record from its exact duplicates.
    standardized_df = standardize_customer_records(raw_df).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    staged_df = stage(standardized_df)
    deduplicated_df = deduplicate_by_key(
        staged_df, ["cst_id"], [*customer_dedup_order(), "_row"]
    ).select(
        "cst_id",
        F.col("_row").alias("_kept"),
        F.col("cst_create_date").alias("kept_create_date"),
    )
    reason = (
        F.when(F.col("cst_id").isNull(), "null_id")
        .when(F.col("cst_create_date").eqNullSafe(F.col("kept_create_date")), "tie")
        .otherwise("older")
    )
    return (
        join_aggregate(staged_df, deduplicated_df, "cst_id", "left")
        .filter(~F.col("_row").eqNullSafe(F.col("_kept")))
        .select(*raw_df.columns, "kept_create_date", reason.alias("reason"))
    )


def count_gender_pairs(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count the pairs of cleaned CRM and ERP rows for each combination of genders.

    Both sides are aggregated before the join, so a customer number duplicated on both sides
    multiplies two counts instead of causing a join fan-out.
    """
    crm_counts = count_occurrences(
        customers.select(F.col("cst_key").alias("cid"), "cst_gndr"), "crm_rows"
    )
    erp_counts = count_occurrences(demographics.select("cid", "gen"), "erp_rows")
    pair_count = F.col("crm_rows") * F.coalesce("erp_rows", F.lit(1))
    crm_gender = F.col("cst_gndr")
    erp_gender = F.col("gen")
    return (
        crm_counts.join(erp_counts, "cid", "left")
        .groupBy(crm_gender, erp_gender)
        .agg(F.sum(pair_count).alias("pair_count"))
        .select(
            crm_gender.alias("crm_gender"),
            erp_gender.alias("erp_gender"),
            F.expr(RESOLVED_GENDER).alias("resolved_gender"),
            holds(
                (crm_gender != erp_gender)
                & (crm_gender != UNKNOWN)
                & (erp_gender != UNKNOWN)
            ).alias("is_conflict"),
            "pair_count",
        )
    )
