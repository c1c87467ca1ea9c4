"""Helpers built on the Hadoop FileSystem API, so they work on any filesystem that Spark can read."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it is missing."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under `folder`."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.createNewFile(hadoop_path)
