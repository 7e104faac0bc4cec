"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Only built-in Spark expressions are used. A row's shard and slot can be computed from its row
number, the row count and the seed, independently of other rows.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.columns import flatten_struct
from starhouse.operators.numbering import stage_with_row_numbers

FEISTEL_STEPS = 8


def permute_index(index: Column, count: int, seed: int = 0) -> Column:
    """Apply a pseudorandom permutation to indices from 0 to ``count - 1``.

    The Feistel network permutes a near-square grid just large enough for ``count`` (Black and
    Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Out-of-range results are resolved by
    cycle walking, which visits each padding cell at most once and so always terminates in range.
    There are fewer than ``sqrt(count)`` padding cells, so cycle walking is rarely needed.
    """
    height = isqrt(max(count - 1, 0)) + 1
    width = max(-(-count // height), 1)
    padding_cells = height * width - count

    def apply_round(cell: Column, round_index: Column) -> Column:
        left = F.call_function("div", cell, F.lit(width))
        right = cell % width
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("bigint"), round_index, right), F.lit(height)
        )
        return right * height + (left + round_hash) % height

    def apply_feistel(cell: Column) -> Column:
        return F.aggregate(F.lit(list(range(FEISTEL_STEPS))), cell, apply_round)

    def advance_cycle(cell: Column, _: Column) -> Column:
        return F.when(cell < count, cell).otherwise(apply_feistel(cell))

    def cycle_walk(cell: Column) -> Column:
        in_range_cell = F.aggregate(
            F.array_repeat(F.lit(True), padding_cells), cell, advance_cycle
        )
        return F.when(cell < count, cell).otherwise(in_range_cell)

    return F.transform(F.array(apply_feistel(index.cast("bigint"))), cycle_walk)[0]


def with_shards(
    df: DataFrame, order_by: Sequence[str], n_shards: int, seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (consecutive from 0 within each shard).

    Shard sizes differ by at most one row. Rows are numbered by the ``order_by`` columns, nulls
    first, so the result depends on the seed and the data but not on partitioning. Rows that tie on
    ``order_by`` get distinct positions in an unspecified order. Existing ``shard`` and ``slot``
    columns are replaced, and empty input stays empty.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    sort_keys = [f"key_{index}" for index in range(len(order_by))]
    packed = df.select(*order_by, F.struct("*")).toDF(*sort_keys, "row")
    numbered = stage_with_row_numbers(packed, sort_keys, "number")
    position = permute_index(F.col("number") - 1, numbered.count(), seed)
    return flatten_struct(
        numbered.withColumn("position", position),
        "row",
        shard=(F.col("position") % n_shards).cast("int"),
        slot=F.expr(f"position div {n_shards}"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``with_shards`` to a new directory as Parquet, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in filename order yields
    its rows in slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
