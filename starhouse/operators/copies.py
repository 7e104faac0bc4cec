"""Row replication by a count column that scales to arbitrarily large counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def replicate_rows_sql(source_query: str, keys: Sequence[str]) -> str:
    """Build SQL that repeats each row of ``source_query`` ``copies`` times, indexed by ``_copy``.

    Copies are generated in chunks of about sqrt(``copies``). The chunks are first rebalanced by
    ``keys`` and offset, so no task generates all copies of a row or holds them in one array.
    """
    return f"""
        SELECT * EXCEPT (copies, _first),
            explode(sequence(_first, least(_first + ceil(sqrt(copies)), copies) - 1)) AS _copy
        FROM (
            SELECT /*+ REBALANCE({", ".join(keys)}, _first) */ *,
                explode(sequence(0, copies - 1, ceil(sqrt(copies)))) AS _first
            FROM ({source_query})
        )
    """


def replicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column. Counts must be positive."""
    query = replicate_rows_sql("SELECT * FROM {counted}", keys)
    return df.sparkSession.sql(query, counted=df).drop("_copy")
