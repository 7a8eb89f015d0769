"""Small-file I/O and folder listings on any file system that Spark supports."""

from __future__ import annotations

import posixpath
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check for the ``_SUCCESS`` marker that Spark creates when a write completes."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children from a single listing, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Join the paths into one string in the JVM to avoid Py4J round trips for each element.
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\n")
    return [posixpath.basename(path) for path in listing.splitlines()]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file by writing and renaming a temporary one, so readers never see a partial write."""
    (fs, temp_path), (_, target_path) = _resolve_hadoop_path(
        spark, f"{path}.draft"
    ), _resolve_hadoop_path(spark, path)
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Cannot write {path}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
