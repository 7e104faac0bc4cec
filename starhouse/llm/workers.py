"""Helpers for running vectorised kernels in Spark's Python workers with bounded memory."""

from collections.abc import Callable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starhouse.folders import write_file
from starhouse.scratch import create_application_folder

Kernel = Callable[[pa.Array], pa.Array]

# Approximate number of bytes or list elements per kernel call. A single value is never split.
SLICE_SIZE = 2**20

_LIBRARY_DIR = Path(__file__).resolve().parent.parent
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the workers, unless it was submitted as an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _LIBRARY_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_LIBRARY_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_LIBRARY_DIR.parent))
    archive_path = (
        f"{create_application_folder(spark, 'code')}/starhouse-{uuid4().hex}.zip"
    )
    write_file(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _shipped_app_ids.add(sc.applicationId)


def apply_kernel(
    kernel: Kernel, column: Column | str, return_type: str, slice_size: int = SLICE_SIZE
) -> Column:
    """Apply ``kernel`` to ``column`` as an Arrow UDF, one slice of rows at a time.

    Each slice's result is yielded immediately, so neither the worker nor the executor buffers the
    output of a whole batch, which for token ids is larger than the input text.
    """
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield kernel(batch[row_slice])
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that Spark doesn't rerun it for every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)


def sanitise_text(text: Column | str) -> Column:
    """Prepare text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of under ``size`` bytes or list elements, excluding each one's last row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    # Add a fixed overhead to each row, since kernels also keep per-row state.
    row_sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 512
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))
