"""SparkSession creation and the Spark configuration that the jobs are tuned for."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Optimize skewed joins even if it adds a shuffle, e.g. between two joins on the same key.
DEFAULT_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Use RocksDB: streams keep state for every customer and sales line, which outgrows executor heap.
STREAM_SETTINGS = {
    **DEFAULT_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use a shuffled hash join when every dimension partition is this small, to avoid sorting the fact
# table. This needs more memory, so it only applies to sessions built by this library.
_HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# A sales line takes about 10 bytes in Parquet, 35 in a shuffle and over 300 during a sort and join.
# Spark's default partition sizes of 128 and 64 MB would therefore need gigabytes of memory.
LARGE_TABLE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # By default a skewed partition (e.g. a walk-in account's sales) is only split above 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
# On-disk bytes of the largest table per initial shuffle partition.
STORED_BYTES_PER_PARTITION = 4 * 2**20
# A table needing more partitions than this is large, regardless of the session's partition count.
_SMALL_TABLE_PARTITIONS = 12

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Tracks the last auto-tuned value of the setting above, to distinguish it from a user override.
_TUNED_PARTITIONS_KEY = "spark.starhouse.fittedPartitions"
_HAS_LARGE_TABLES_KEY = "spark.starhouse.hasLargeTables"
_tuning_lock = Lock()

# These can only be set when a session starts.
_STARTUP_SETTINGS = {
    # Capturing the Python call site of every column often takes longer than a small load itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share cleaning and dimension stages, so keep their generated code cached across jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("starhouse")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return with_default_settings(
        builder.getOrCreate(), DEFAULT_SETTINGS | _HASH_JOIN_SETTINGS
    )


def with_default_settings(
    spark: SparkSession, defaults: Mapping[str, str] = DEFAULT_SETTINGS
) -> SparkSession:
    """Apply any ``defaults`` not already set on the session. They do not affect query results."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_partitions_for_size(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the partition count with table size to keep individual tasks small.

    Adaptive execution coalesces small partitions but never splits those of a sort or aggregation,
    so the initial shuffle partition count is sized for the largest table seen so far. A session
    with enough partitions still needs the lower target size, or they would be coalesced again.
    Explicit session settings are preserved.
    """
    target_partitions = ceil(stored_bytes / STORED_BYTES_PER_PARTITION)
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if target_partitions <= min(shuffle_partitions, _SMALL_TABLE_PARTITIONS):
        return
    with _tuning_lock:
        with_default_settings(
            spark, LARGE_TABLE_SETTINGS | {_HAS_LARGE_TABLES_KEY: "true"}
        )
        if target_partitions <= shuffle_partitions:
            return
        initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        is_tuned = initial_partitions == spark.conf.get(_TUNED_PARTITIONS_KEY, None)
        if initial_partitions is None or (
            is_tuned and int(initial_partitions) < target_partitions
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, target_partitions)
            spark.conf.set(_TUNED_PARTITIONS_KEY, target_partitions)


def has_large_tables(spark: SparkSession) -> bool:
    """Return whether the session has read a table large enough to trigger partition tuning."""
    return spark.conf.get(_HAS_LARGE_TABLES_KEY, None) == "true"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the executor and driver heap sizes, in bytes."""
    executor_mb = spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g")
    return min(executor_mb * 2**20, spark._jvm.Runtime.getRuntime().maxMemory())


def clone_session(
    spark: SparkSession, changes: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the same catalog and settings, applying ``changes`` as overrides."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | changes).items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def clone_with_max_partitions(spark: SparkSession, width: int) -> SparkSession:
    """Return a session with at most ``width`` shuffle partitions, without modifying ``spark``."""
    partition_settings = _SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY
    keys_to_cap = [
        key for key in partition_settings if int(spark.conf.get(key) or 0) > width
    ]
    return (
        clone_session(spark, dict.fromkeys(keys_to_cap, width))
        if keys_to_cap
        else spark
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle.

    Results are returned in input order. If one fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
