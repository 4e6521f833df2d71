"""Listing folders of the shared file system through Spark's Hadoop configuration.

Works for any file system the session can read (local, HDFS, object stores),
because it uses the same Hadoop ``FileSystem`` Spark itself reads with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) so a file stream can watch it before files arrive."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created for itself (never one given by a caller)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
