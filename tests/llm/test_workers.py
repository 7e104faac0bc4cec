import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from starhouse.llm.workers import apply_kernel
from tests.support import settings


def test_chained_kernels_preserve_row_alignment_across_slice_sizes(spark):
    text = F.repeat(F.lit("ab"), (F.col("id") * 37 % 900).cast("int"))
    docs = spark.range(2000, numPartitions=2).select(text.alias("text"))
    reversed_text = apply_kernel(
        lambda texts: pc.utf8_reverse(texts), "text", "string", 20_000
    )
    uppercase_text = apply_kernel(
        lambda texts: pc.utf8_upper(texts), reversed_text, "string", 3000
    )
    rows_per_slice = apply_kernel(
        lambda texts: pa.repeat(len(texts), len(texts)), "text", "bigint", 3000
    )
    result = docs.select(
        "text", uppercase_text.alias("shouted"), rows_per_slice.alias("company")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        rows = result.collect()
    assert len(rows) == 2000
    assert all(
        row.shouted == row.text[::-1].upper() and row.company <= 6 for row in rows
    )
