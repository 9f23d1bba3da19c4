"""Minimal Hadoop FileSystem helpers for any file system that Spark can read."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob."""
    fs, glob = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, marker = _get_fs_and_path(spark, path)
    fs.createNewFile(marker)


def rename_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the destination exists or the rename fails."""
    fs, src = _get_fs_and_path(spark, path)
    _, dst = _get_fs_and_path(spark, new_path)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Could not rename {path} to {new_path}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named temporary directory in ``parent``. Only the new directory is deleted on exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, temp_dir = _get_fs_and_path(spark, path)
    fs.mkdirs(temp_dir)
    fs.deleteOnExit(temp_dir)
    return path


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the paths that match a Hadoop glob, including nested files."""
    fs, glob = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(glob) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )
