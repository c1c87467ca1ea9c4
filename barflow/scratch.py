"""Scratch directories on storage that survives executor loss.

All data is written to new, randomly named directories under ``spark.checkpoint.dir``. Only those directories
are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import unquote

from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession

from barflow.sources.storage import resolve_path

_enclosing_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure a shared checkpoint directory is set and return it. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = Path(tempfile.mkdtemp(prefix="barflow-")).as_uri()
        fs, path = resolve_path(spark, root)
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty directory, deleted when the enclosing `scope` exits or, without one, on application exit."""
    parent = _enclosing_scope.get() or ensure_checkpoint_dir(spark)
    fs, path = resolve_path(spark, f"{parent}/barflow-{uuid.uuid4().hex}")
    fs.mkdirs(path)
    if _enclosing_scope.get() is None:
        fs.deleteOnExit(path)
    return path.toString()


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in a long-running session."""
    scope_dir = create_temp_dir(spark)
    token = _enclosing_scope.set(scope_dir)
    try:
        yield
    finally:
        _enclosing_scope.reset(token)
        fs, path = resolve_path(spark, scope_dir)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet and read it back, to truncate lineage and get accurate size statistics."""
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitions(rows: DataFrame) -> RDD[Row]:
    """Materialize `rows` as an RDD with one partition per file; a regular scan would bin-pack the files by size."""
    spark = rows.sparkSession
    files = (unquote(uri) for uri in sorted(materialize(rows).inputFiles()))
    return spark.sparkContext.union(
        [spark.read.schema(rows.schema).parquet(file).coalesce(1).rdd for file in files]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
