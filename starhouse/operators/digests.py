"""Hash digests for comparing large sets of rows without joining them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of a row's values."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a row's contribution to its group digest, as a decimal so that sums don't overflow."""
    return row_hash(columns).cast("decimal(28, 0)")


def group_digest(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum of a group's rows, including duplicates.

    It sums 64-bit hashes, so different groups collide with a probability of about 1 in 10**19.
    """
    return F.coalesce(F.sum(row_digest(columns)), F.lit(0))
