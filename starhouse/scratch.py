"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor. Every folder has a fresh random name, and only
those folders are ever removed.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starhouse.folders import get_fs_and_path, make_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    file_system, path = get_fs_and_path(
        spark, "file:" + tempfile.mkdtemp(prefix="starhouse-")
    )
    file_system.deleteOnExit(path)
    sc.setCheckpointDir(path.toString())
    return sc.getCheckpointDir()


def create_application_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    folder = f"{get_shared_root(spark)}/starhouse-{label}-{uuid4().hex}"
    file_system, path = get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def create_scoped_folder(spark: SparkSession, label: str) -> str:
    """Create a directory deleted when the innermost scope (or, if none, the application) exits."""
    if _scope.get() is None:
        return create_application_folder(spark, label)
    folder = f"{_scope.get()}/{label}-{uuid4().hex}"
    make_folder(spark, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory that is deleted when the ``with`` block exits."""
    folder = create_application_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, path = get_fs_and_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data staged within the ``with`` block on exit.

    A job's result may depend on staged data, so either consume it within the block or pass it to
    the yielded function, which stages it outside this scope.
    """
    outer_context = copy_context()
    with temporary_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield partial(outer_context.run, stage)
        finally:
            _scope.reset(token)


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet under ``folder`` or the current scope and read it back.

    This truncates the lineage of a DataFrame that is read multiple times. It also gives Spark
    accurate size statistics, so the data is only broadcast in a join when it is actually small.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scoped_folder(spark, 'stage')}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
