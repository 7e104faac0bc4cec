"""Consecutive row numbers from 1, ascending with nulls first, without a single-partition sort.

Rows are range-partitioned. Each partition is numbered independently and offset by the row count
of the preceding partitions. The range boundaries only affect load balancing, not the result.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.scratch import stage

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33
# Sampled boundaries give uneven partitions; several partitions per task balance the load.
_PARTITIONS_PER_TASK = 8
# Caps a view's boundary array and partition offset table, which are both sent to every task.
MAX_RANGE_BOUNDARIES = 2**14 - 1


def stage_with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, folder: str | None = None
) -> DataFrame:
    """Stage ``df`` under ``folder`` and prepend a row number column ordered by ``order_by``.

    Uses the range partitions of a global sort. Staging fixes each row's partition, so the
    numbers stay stable after executor loss.
    """
    # Break ties by input partition so that even exact duplicates are spread across tasks.
    sorted_df = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    staged_df = stage(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), folder
    )

    partition_id = F.shiftright("_id", ROW_OFFSET_BITS).cast("int")
    row_counts = dict(staged_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return staged_df.select(
        (partition_offset + F.col("_id") % 2**ROW_OFFSET_BITS).alias(output_col),
        *df.columns,
    )


def row_number_sql(
    query: str, order_by: Sequence[str], output_col: str, tasks: int
) -> str:
    """Build SQL that prepends a row number column, ordered by ``order_by``, to ``query``.

    Intended for views, which cannot stage data and must stay correct when their tables change.
    The input is read three times (to sample boundaries, count rows per partition and assign
    numbers), so ``query`` should end in a shuffle that Spark can reuse.

    ``query`` must include a ``_key`` column that sorts the same way as ``order_by``. Rows with
    equal keys land in the same partition, so the key should also distinguish duplicates.
    """
    num_boundaries = min(_PARTITIONS_PER_TASK * tasks - 1, MAX_RANGE_BOUNDARIES)
    partitioned_sql = f"SELECT *, ({_range_boundaries_sql(query, num_boundaries)}) AS _cuts, 0 AS _slice FROM ({query})"
    # Unroll the binary search: a lambda would copy the boundary array into every row.
    for stride in (2**bit for bit in reversed(range(num_boundaries.bit_length()))):
        step = f"if(get(_cuts, _slice | {stride - 1}) <= _key, {stride}, 0)"
        partitioned_sql = f"SELECT * EXCEPT (_slice), _slice | {step} AS _slice FROM ({partitioned_sql})"
    return f"""
        WITH sliced AS (SELECT * EXCEPT (_cuts, _key) FROM ({partitioned_sql})),
        offsets AS (
            SELECT _slice, sum(count(*)) OVER (ORDER BY _slice) - count(*) AS _offset
            FROM sliced
            GROUP BY _slice
        )
        SELECT /*+ BROADCAST(offsets) */
            _offset + row_number() OVER (PARTITION BY _slice ORDER BY {", ".join(order_by)}) AS {output_col},
            * EXCEPT (_slice, _offset)
        FROM sliced LEFT JOIN offsets USING (_slice)
    """


def _range_boundaries_sql(query: str, num_boundaries: int) -> str:
    """Build SQL that returns one sorted array of up to ``num_boundaries`` values of ``_key``.

    Selects the keys with the smallest hashes. Unlike a random sample, this is deterministic across
    evaluations and executors. Only about one key in ``num_boundaries`` passes the hash filter,
    which keeps the final selection small regardless of how many tasks read the input.
    """
    return f"""
        SELECT sort_array(collect_list(_key))
        FROM (
            SELECT _key
            FROM ({query})
            WHERE xxhash64(_key) < {2**64 // num_boundaries - 2**63}
            ORDER BY xxhash64(_key), _key
            LIMIT {num_boundaries}
        )
    """
