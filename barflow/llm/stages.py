"""Run a pipeline of corpus stages, each reading the previous stage's Parquet output."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from barflow import scratch
from barflow.llm.corpus import read_documents
from barflow.llm.stored import materialize_result
from barflow.sources import storage

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels")
_COMPLETION_MARKER = "_COMPLETE"


class StageTable(NamedTuple):
    """A stage's output path and row count, and whether the output was reused from an earlier run."""

    stage: str
    path: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Apply `stages` to the documents in `data_dir`. Each scratch table is removed once the next is written."""
    if not stages:
        return read_documents(spark, data_dir)
    *upstream, (_, last_stage) = stages
    return materialize_result(
        spark,
        lambda: last_stage(spark, run_stages(spark, upstream, data_dir), data_dir),
    ).rows


def write_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, out_dir: str
) -> list[StageTable]:
    """Like `run_stages`, but checkpoint every table under `out_dir` and resume after the last completed stage.

    A table is reused only if it was built from the same upstream table or, for the first stage, from inputs with
    the same paths and sizes. Each attempt writes to its own directory, so nothing is overwritten or deleted.
    Use a new `out_dir` after changing a stage's logic.
    """
    docs = read_documents(spark, data_dir)
    lineage_id = _describe_inputs(spark, data_dir)
    tables = []
    for name, stage in stages:
        stage_dir = f"{out_dir}/{name}/from-{zlib.crc32(lineage_id.encode()):08x}"
        completed_attempt = _find_completed_attempt(spark, stage_dir)
        lineage_id = completed_attempt or uuid.uuid4().hex
        path = f"{stage_dir}/{lineage_id}"
        if not completed_attempt:
            with scratch.scope(spark):
                stage(spark, docs, data_dir).write.parquet(path)
            storage.touch(spark, f"{path}/{_COMPLETION_MARKER}")
        docs = spark.read.parquet(path)
        tables.append(
            StageTable(name, path, docs.count(), reused=completed_attempt is not None)
        )
    return tables


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempts = storage.list_dir(spark, stage_dir)
    return next(
        (
            name
            for name in attempts
            if storage.exists(spark, f"{stage_dir}/{name}/{_COMPLETION_MARKER}")
        ),
        None,
    )


def _describe_inputs(spark: SparkSession, data_dir: str) -> str:
    paths = (
        storage.resolve_path(spark, f"{data_dir}/{table}.parquet")[1].toString()
        for table in _INPUT_TABLES
    )
    return " ".join(
        f"{path}={storage.size_in_bytes(spark, path)}"
        for path in paths
        if storage.exists(spark, path)
    )
