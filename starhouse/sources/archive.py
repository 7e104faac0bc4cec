"""Utilities for restoring CSV extracts from an archive table with one row per line."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.folders import folder_exists, make_folder
from starhouse.functions.numbers import integer_divide
from starhouse.functions.text import lookup_value
from starhouse.warehouse.tables import BRONZE

LINES_PER_PART = 500_000

_FILE_NAMES_DIR = "_file_names"


def unpack_extracts(
    lines_df: DataFrame,
    folder: str,
    table_names: Collection[str] = tuple(BRONZE),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Append the archived files for ``table_names`` to ``<folder>/target_table=<table>/``.

    ``lines_df`` has the columns target_table, file_name, line_no and line_text. Each file is
    written as a folder of CSV parts, each with a header, so that no single task has to write a
    large file. The folder is named by a hash of the file name to be valid on any file system. A
    lookup table under ``<folder>/_file_names`` stores the original names.
    """
    data_lines_df = lines_df.filter(
        F.col("target_table").isin(*table_names) & (F.col("line_no") != 1)
    )
    file_id = F.sha2("file_name", 224).alias("file_id")
    lookup_df = (
        data_lines_df.select("target_table", "file_name")
        .distinct()
        .select("*", file_id)
    )
    lookup_df.write.parquet(
        f"{folder}/{_FILE_NAMES_DIR}", mode="append", partitionBy="target_table"
    )

    partition_columns = ["target_table", "file_id", "part"]
    body_df = data_lines_df.select(
        "target_table",
        file_id,
        integer_divide(F.col("line_no"), F.lit(lines_per_part)).alias("part"),
        "line_no",
        "line_text",
    )
    header_by_table = {name: ",".join(BRONZE[name].columns) for name in table_names}
    headers_df = (
        body_df.select(*partition_columns)
        .distinct()
        .withColumn("line_text", lookup_value(F.col("target_table"), header_by_table))
    )
    (
        body_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .mode("append")
        .text(folder, lineSep="\r\n")
    )
    for name in table_names:
        make_folder(lines_df.sparkSession, f"{folder}/target_table={name}")


def with_file_names(lines_df: DataFrame, path: str) -> DataFrame:
    """Add the original ``file_name``, resolved from ``file_path``, to lines read from ``path``."""
    spark = lines_df.sparkSession
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    parent, _, table_folder = path.rstrip("/").rpartition("/")
    lookup_path = f"{parent}/{_FILE_NAMES_DIR}/{table_folder}"
    if not folder_exists(spark, lookup_path):
        return lines_df.withColumn("file_name", F.url_decode(encoded_name))

    lookup_df = (
        spark.read.schema("file_id string, file_name string")
        .parquet(lookup_path)
        .distinct()
    )
    return (
        lines_df.withColumn(
            "file_id", F.regexp_extract("file_path", r"/file_id=(\w+)/", 1)
        )
        .join(lookup_df, "file_id", "left")
        .withColumn("file_name", F.coalesce("file_name", F.url_decode(encoded_name)))
    )


def resolve_source_folders(
    spark: SparkSession, folder: str, table_names: Collection[str] = tuple(BRONZE)
) -> dict[str, str]:
    """Map each table to its unpacked extract folder, falling back to ``<folder>/<table>``."""

    def resolve_folder(table_name: str) -> str:
        unpacked_path = f"{folder}/target_table={table_name}"
        return (
            unpacked_path
            if folder_exists(spark, unpacked_path)
            else f"{folder}/{table_name}"
        )

    return {name: resolve_folder(name) for name in table_names}
