"""File and directory operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def has_visible_entries(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains any entry not hidden by a leading `_` or `.`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_subfolders(
    spark: SparkSession, path: str, pattern: str = "[!_.]*"
) -> list[str]:
    """Return the sorted names of subdirectories of `path` that match a glob (by default, all non-hidden ones)."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    return sorted(
        entry.getPath().getName()
        for entry in fs.globStatus(glob_path) or ()
        if entry.isDirectory()
    )


def names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the names of the files and directories in `path` that match a glob."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    return [entry.getPath().getName() for entry in fs.globStatus(glob_path) or ()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as output_stream:
        output_stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()
