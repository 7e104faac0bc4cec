"""Broadcast join helpers for filtering rows by a small key set without shuffling their text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to broadcast. Affects only the query plan, never the results.
MAX_BROADCAST_KEYS = 500_000


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Count a materialised key table and return whether it is small enough to broadcast."""
    return keys.count() <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``can_broadcast_keys``, or return ``keys`` for a shuffle join."""
    return F.broadcast(keys) if can_broadcast_keys(keys) else keys
