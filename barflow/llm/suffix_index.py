"""Incremental suffix index built from sorted tables using the logarithmic method (Bentley and Saxe, 1980).

Each level is a sparse suffix array: the positions of sampled suffixes, sorted by their prefix (the seed). All
levels share the same bucketing, so probing and merging levels are sort-merge joins without a shuffle.
After n batches there are about log n levels, and each suffix has been rewritten at most log n times.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import scratch
from barflow.llm.stored import SHUFFLE_CLEANUP_CONF, ScratchTable
from barflow.session import default_settings, get_shuffle_partitions
from barflow.sources.storage import resolve_path

# Let bucketed scans report their output ordering to avoid a redundant sort.
_SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class IndexLevel(NamedTuple):
    """A table that indexes `batches` batches."""

    batches: int
    table: str
    folder: str


class SuffixIndex:
    """Indexes batches of suffixes and reports those that share a seed. Use it as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._buckets = get_shuffle_partitions(spark)
        self.levels: list[IndexLevel] = []

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_exc_info) -> None:
        while self.levels:
            self._discard(self.levels.pop())

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index rows of ``seed``, ``place`` (position) and ``uses`` (seed occurrences at that position).

        Returns the ``seed`` and ``place`` of every new or indexed suffix found to share a seed by adding this batch.
        The index keeps one representative suffix per seed, since the others have already been reported.
        """
        with default_settings(self._spark, SHUFFLE_CLEANUP_CONF | _SORTED_SCAN_CONF):
            self._merge_equal_levels()
            existing_levels = [self._read(level) for level in self.levels]
            distinct = suffixes.groupBy("seed").agg(
                F.min("place").alias("place"), F.sum("uses").alias("uses")
            )
            self.levels.append(
                self._write(distinct.repartition(self._buckets, "seed"), batches=1)
            )
            batch = self._read(self.levels[-1])
            probes = [
                level.join(batch.hint("merge"), "seed", "left_semi")
                for level in existing_levels
            ]
            matches = ScratchTable(
                reduce(DataFrame.union, probes, batch.where("uses > 1")).select(
                    "seed", "place"
                )
            )
        return (
            suffixes.join(matches.lookup(), "seed", "left_semi")
            .select("seed", "place")
            .union(matches.rows)
        )

    def _merge_equal_levels(self) -> None:
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            pair = self.levels[-2:]
            old_df = self._read(pair[0]).alias("old")
            new_df = self._read(pair[1]).alias("new")
            merged_df = old_df.join(new_df.hint("merge"), "seed", "full").selectExpr(
                "seed",
                "coalesce(old.place, new.place) AS place",
                "nvl(old.uses, 0) + nvl(new.uses, 0) AS uses",
            )
            self.levels[-2:] = [self._write(merged_df, 2 * pair[0].batches)]
            for level in pair:
                self._discard(level)

    def _write(self, df: DataFrame, batches: int) -> IndexLevel:
        level = IndexLevel(
            batches,
            f"suffix_level_{uuid.uuid4().hex}",
            scratch.create_temp_dir(self._spark),
        )
        writer = (
            df.write.format("parquet").bucketBy(self._buckets, "seed").sortBy("seed")
        )
        writer.option("path", f"{level.folder}/rows").saveAsTable(level.table)
        return level

    def _read(self, level: IndexLevel) -> DataFrame:
        return self._spark.table(level.table)

    def _discard(self, level: IndexLevel) -> None:
        self._spark.sql(f"DROP TABLE {level.table}")
        filesystem, path = resolve_path(self._spark, level.folder)
        filesystem.delete(path, True)
