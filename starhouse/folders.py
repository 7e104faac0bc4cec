"""Hadoop FileSystem helpers for paths on HDFS, an object store or a local disk."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, folder: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of a folder, including its scheme."""
    fs, path = get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, path = get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, path = get_fs_and_path(spark, folder)
    return fs.exists(path)


def get_size_bytes(spark: SparkSession, path_or_glob: str) -> int:
    """Return the total file size under a path or glob, or 0 if files are moved concurrently."""
    fs, path = get_fs_and_path(spark, path_or_glob)
    paths = [path]
    if not fs.exists(path):
        paths = [status.getPath() for status in fs.globStatus(path) or []]
    try:
        return sum(
            fs.getContentSummary(matched_path).getLength() for matched_path in paths
        )
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise
        return 0


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it doesn't exist."""
    fs, path = get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def write_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small new file via a hidden temp file, so Spark never reads a partial write."""
    folder, _, name = file_path.rpartition("/")
    fs, temp_path = get_fs_and_path(spark, f"{folder}/_{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, get_fs_and_path(spark, file_path)[1]):
        raise OSError(f"cannot create {file_path}")
