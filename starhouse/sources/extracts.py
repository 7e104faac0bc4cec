"""Read and parse CRM and ERP CSV extracts.

Files are UTF-8, with a header on the first line and LF or CRLF line endings. There is no quoting:
every comma is a delimiter, and quotes and spaces are treated as data. An empty field is null.

Files are read as text and parsed here because Spark's CSV reader is too permissive for a layer that
must match the source exactly: it accepts other date formats, silently drops lines of control
characters, and cannot report which field is invalid. Large text files are still split across
tasks.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starhouse.functions.text import is_blank
from starhouse.operators.numbering import ROW_OFFSET_BITS
from starhouse.session import clone_session
from starhouse.warehouse.tables import Table

# Schema for rejected lines.
REJECTION_COLUMNS = {
    "file_name": "string",
    "line_text": "string",
    "field_count": "int",
    "reason": "string",
    "bad_column": "string",
}

# Required format for each data type. The cast then validates numeric ranges and calendar dates.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def create_extract_session(spark: SparkSession) -> SparkSession:
    """Create a session for extracts that reads each file split into its own partition.

    Headers are detected by position only, since the same text later in a file is a data line. In
    this session, the header is the first row of a partition that starts at file offset zero.
    """
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    overrides = {"openCostInBytes": max_partition_bytes, "maxPartitionNum": 2**31 - 1}
    return clone_session(
        spark, {f"spark.sql.files.{key}": value for key, value in overrides.items()}
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines from ``path`` (a file, folder or glob) as a batch or streaming DataFrame.

    ``reader`` must come from a session built by ``create_extract_session``. ``in_first_split``
    flags the lines in a file's first split, which contains the header.
    """
    return reader.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse each line into the table's typed columns by position and add validation results.

    ``reason`` is null for valid lines; otherwise it is 'too_few_fields', 'too_many_fields' or
    'bad_value'. For 'bad_value', ``bad_column`` names the leftmost invalid column. ``line_text``
    is only retained for rejected lines.
    """
    split_df = lines_df.withColumn("_fields", F.split("line_text", ","))
    fields = {
        name: F.get("_fields", position) for position, name in enumerate(table.columns)
    }
    typed_df = split_df.withColumns(
        {
            name: _try_cast_field(fields[name], data_type)
            for name, data_type in table.columns.items()
        }
    )
    cast_failures = (
        F.when(F.col(name).isNull() & (field != ""), F.lit(name))
        for name, field in fields.items()
    )
    field_count = F.size("_fields")
    expected_count = len(table.columns)
    validated_df = typed_df.withColumns(
        {
            "field_count": field_count,
            "bad_column": F.when(
                field_count == expected_count, F.coalesce(*cast_failures)
            ),
        }
    ).withColumn(
        "reason",
        F.when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_value"),
    )
    return validated_df.withColumn(
        "line_text", F.when(is_rejected(), F.col("line_text"))
    ).drop("_fields")


def is_rejected() -> Column:
    """Return a predicate matching lines that failed validation in ``parse_lines``."""
    return F.col("reason").isNotNull()


def parse_data_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the output of ``read_lines``, dropping headers and blank lines without a shuffle."""
    is_first_row = F.monotonically_increasing_id() % 2**ROW_OFFSET_BITS == 0
    # Adding the nondeterministic id last also stops Spark inlining the parsing into later filters.
    parsed_df = parse_lines(lines_df, table).withColumn(
        "_header", F.col("in_first_split") & is_first_row
    )
    is_not_blank = F.col("line_text").isNull() | ~is_blank(F.col("line_text"))
    return parsed_df.filter(~F.col("_header") & is_not_blank).drop(
        "_header", "in_first_split"
    )


def _try_cast_field(field: Column, data_type: str) -> Column:
    """Cast ``field`` to ``data_type``, returning null if it is empty or invalid."""
    if data_type == "string":
        return F.when(field != "", field)
    return F.when(
        field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
    )
