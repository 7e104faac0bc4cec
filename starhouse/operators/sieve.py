"""Bloom filter prefiltering for selective joins, to avoid shuffling most of a large table.

The key set may be too large to broadcast, so a Bloom filter is broadcast instead: a table of
bounded size in which each key sets three bits of one word. A row with any of its bits unset
cannot match. Only the remaining rows go through the exact join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starhouse.operators.joins import matching, anti_join

MAY_MATCH = "_may_match"

# Number of hash bits that select a key's word. More keys raise the false positive rate.
_WORD_BITS = 20


def prefilter_sql(rows: str, others: str, keys: Sequence[str]) -> str:
    """Build SQL that adds ``MAY_MATCH`` to ``rows``, false only for keys absent from ``others``.

    Keys must be strings or integers. Matching is null-safe.
    """
    hash_expr = f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS _hash"
    word_index = f"shiftrightunsigned(_hash, {64 - _WORD_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    return f"""
        SELECT /*+ BROADCAST(sieve) */ * EXCEPT (_hash, _word, _bits),
            (({bitmask}) & ~coalesce(_bits, 0L)) = 0 AS {MAY_MATCH}
        FROM (SELECT *, {hash_expr} FROM ({rows}))
        LEFT JOIN (
            SELECT {word_index} AS _word, bit_or({bitmask}) AS _bits
            FROM (SELECT {hash_expr} FROM ({others}))
            GROUP BY ALL
        ) AS sieve ON _word = {word_index}
    """


def prefiltered_semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``matching`` with a Bloom prefilter, for when few rows match. Reads ``others`` twice."""
    return matching(
        _prefilter_by_keys(rows, others, keys).filter(MAY_MATCH).drop(MAY_MATCH),
        others,
        keys,
    )


def prefiltered_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``anti_join`` with a Bloom prefilter, for when few rows match. Reads both sides twice."""
    flagged_df = _prefilter_by_keys(rows, others, keys)
    false_positives = anti_join(flagged_df.filter(MAY_MATCH), others, keys)
    return (
        flagged_df.filter(f"NOT {MAY_MATCH}")
        .unionByName(false_positives)
        .drop(MAY_MATCH)
    )


def prefilter_by_any_key(rows: DataFrame, others: Mapping[str, DataFrame]) -> DataFrame:
    """Keep rows where any key column matches its table in ``others``, allowing false positives."""
    flagged_df = rows.selectExpr("*", "false AS _any")
    for key, keys_df in others.items():
        probed_df = _prefilter_by_keys(flagged_df, keys_df, [key])
        flagged_df = probed_df.withColumn(
            "_any", probed_df["_any"] | probed_df[MAY_MATCH]
        ).drop(MAY_MATCH)
    return flagged_df.filter("_any").drop("_any")


def _prefilter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    query = prefilter_sql("SELECT * FROM {rows}", "SELECT * FROM {others}", keys)
    return rows.sparkSession.sql(query, rows=rows, others=others)
