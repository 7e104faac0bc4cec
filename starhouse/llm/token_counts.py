"""Per-document token counts from flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are
split into blocks that are scanned for separators independently. A prefix scan over the blocks then
gives each block the number of preceding documents and the start offset of its first document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.workers import ship_library
from starhouse.operators.running import with_running_totals
from starhouse.scratch import stage, temporary_folder
from starhouse.session import get_shuffle_partitions

# Target blocks per task, kept low so that retries are cheap. A task loads one block at a time.
_BLOCKS_PER_TASK = 32

_SCAN_SCHEMA = (
    "path string, first bigint, length bigint, ends array<bigint>, last_end bigint"
)


@dataclass(frozen=True)
class TokenFormat:
    """The layout of a token file: the document separator id and the NumPy dtype of the ids."""

    separator: int
    dtype: str = "<u2"

    def __post_init__(self) -> None:
        if not np.iinfo(self.dtype).min <= self.separator <= np.iinfo(self.dtype).max:
            raise ValueError(f"ids of type {self.dtype} cannot hold {self.separator}")

    @property
    def width(self) -> int:
        """The size of a token id in bytes."""
        return np.dtype(self.dtype).itemsize


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a folder or glob without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path for use on executors."""
    if path.startswith("/"):
        path = f"file:{path}"
    if path.startswith("s3a:"):
        path = f"s3:{path.removeprefix('s3a:')}"
    return FileSystem.from_uri(quote(path, safe=":/@"))


def count_tokens(
    files: DataFrame, layout: TokenFormat, block_tokens: int = 2**22
) -> DataFrame:
    """Return one row per document in ``files``, a DataFrame of ``path`` and ``length`` in bytes.

    The output columns are ``path``, ``ordinal`` (zero-based within each file), ``start`` (token
    offset), ``n_tokens`` (excluding the separator) and ``terminated``. Tokens after a file's last
    separator form an unterminated document. Consecutive separators produce an empty document, and
    a document may span any number of blocks.

    Duplicate paths are scanned once. Empty files and rows with a null ``path`` or ``length``
    produce no output. Trailing partial tokens and other input columns are ignored.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be at least 1")
    spark = files.sparkSession
    ship_library(spark)
    lengths = files.groupBy("path").agg(
        F.expr(f"max(length) div {layout.width}").alias("length")
    )
    block_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_tokens))

    with temporary_folder(spark, "token-scan") as scratch:
        non_empty_files = lengths.filter("path IS NOT NULL AND length > 0")
        blocks = stage(
            non_empty_files.withColumn("first", F.explode(block_starts)), scratch
        )
        n_partitions = max(
            get_shuffle_partitions(spark), blocks.count() // _BLOCKS_PER_TASK
        )
        repartitioned = blocks.repartition(n_partitions, "path", "first")
        scanned = stage(
            repartitioned.mapInArrow(
                partial(_scan_document_ends, layout, block_tokens), _SCAN_SCHEMA
            ),
            scratch,
        )
        blocks_with_totals = with_running_totals(
            scanned,
            ["path"],
            ["first"],
            {"through": F.size("ends")},
            {"end_before": "last_end"},
        )

    # Pair each document end with the previous one; the first document in a file starts at 0.
    previous_ends = F.array_prepend("ends", F.coalesce("end_before", F.lit(-1)))
    bounds = F.arrays_zip(
        F.slice(previous_ends, 1, F.size("ends")).alias("after"), "ends"
    )
    documents = blocks_with_totals.select(
        "path",
        "length",
        (F.col("through") - F.size("ends")).alias("documents_before"),
        F.posexplode(bounds).alias("place", "bounds"),
    )
    return documents.selectExpr(
        "path",
        "documents_before + place AS ordinal",
        "bounds.after + 1 AS start",
        "bounds.ends - bounds.after - 1 AS n_tokens",
        "bounds.ends < length AS terminated",
    )


def _scan_document_ends(
    layout: TokenFormat, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document ends as token offsets in the file, skipping blocks with none."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        start = block["first"]
        n_tokens = min(block_tokens, block["length"] - block["first"])
        file_system, path = resolve_arrow_path(block["path"])
        with file_system.open_input_file(path) as file:
            content = file.read_at(n_tokens * layout.width, start * layout.width)
        ids = np.frombuffer(content, layout.dtype, n_tokens)
        ends = start + np.flatnonzero(ids == layout.separator)
        if start + n_tokens == block["length"] and ids[-1] != layout.separator:
            ends = np.append(ends, block["length"])
        if ends.size:
            metadata = {
                "path": block["path"],
                "first": start,
                "length": block["length"],
            }
            yield pa.RecordBatch.from_pylist(
                [metadata | {"ends": ends, "last_end": int(ends[-1])}]
            )
