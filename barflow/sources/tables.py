"""Parquet tables whose writes are safe to interrupt and rerun. Each table supports one writer at a time."""

from __future__ import annotations

import random
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.session import create_empty_df
from barflow.sources import storage

# Each delta folder slows down reads, so compact once there are more than this many active folders.
MAX_FOLDERS = 16

# Maximum number of key values to push down to the Parquet reader as a filter.
MAX_PUSHED_KEYS = 200

# For tables of at least LARGE_TABLE_BYTES, it is worth estimating the size of the join keys. Keys that fit in
# MAX_BROADCAST_BYTES are broadcast to avoid shuffling the table.
LARGE_TABLE_BYTES = 16 << 20
MAX_BROADCAST_BYTES = 32 << 20

# Files are sorted by a hash bucket of the first key column, so readers can skip Parquet pages of other buckets.
KEY_BUCKETS = 1 << 16

# Superseded folders are retained for this many further writes so that in-flight reads can finish.
GRACE_WRITES = 16


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


class AppendOnlyTable(_Table):
    """An append-only table in which each key is written at most once."""

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written."""
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, df: DataFrame) -> None:
        """Append rows whose key is not already in the table."""
        new_rows = df.join(self.read(), list(self.keys), "left_anti")
        # Write each attempt to its own folder. In a shared folder, Spark would also commit the completed tasks
        # of an earlier killed write, duplicating their rows.
        new_rows.selectExpr(*self.columns).write.parquet(
            f"{self.path}/attempt={uuid.uuid4()}"
        )


class DailyAppendOnlyTable(_Table):
    """An append-only table, partitioned by ``run_date``, in which each key is written at most once per date."""

    def _day(self, run_date: date) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.path}/run_date={run_date}", self.schema, self.keys
        )

    def read(self, run_date: date) -> DataFrame:
        """Read the `run_date` partition without listing or opening files in other partitions."""
        return self._day(run_date).read().withColumn("run_date", F.lit(run_date))

    def append(self, run_date: date, df: DataFrame) -> DataFrame:
        """Append rows with new keys to the `run_date` partition (first write wins) and return the stored partition."""
        self._day(run_date).append(df)
        return self.read(run_date)


@dataclass(frozen=True)
class PartitionedAppendOnlyTable(_Table):
    """An append-only table partitioned by the SQL expression `period`. Rows may arrive for any partition.

    Rows with the same key must map to the same partition, so that a key lookup scans only that partition.
    """

    period: str

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. These are calendar periods, so cardinality is bounded."""
        return [row[0] for row in df.selectExpr(self.period).distinct().collect()]

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Read all partitions, or only `periods`. Files in other partitions are not listed or opened."""
        partitions = {
            name
            for name in storage.list_dir(self.spark, self.path)
            if name.startswith("period=")
        }
        if periods is not None:
            partitions &= {f"period={period}" for period in periods}
        if not partitions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in sorted(partitions))
        )

    def append(self, df: DataFrame, periods: Sequence[str] | None = None) -> None:
        """Append rows whose key is not already in the table. Pass `periods` to avoid an extra scan of `df`."""
        existing_rows = self.read(self.periods_of(df) if periods is None else periods)
        self.record(df.join(existing_rows, list(self.keys), "left_anti"))

    def record(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys. Readers must deduplicate."""
        with_period = df.selectExpr(*self.columns, f"{self.period} AS period").hint(
            "rebalance", "period"
        )
        # A unique attempt ID prevents this write from committing the completed tasks of an earlier killed write.
        writer = with_period.write.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().getrandbits(31),
        )
        writer.partitionBy("period").parquet(self.path, mode="append")


class _VersionFolder(NamedTuple):
    """The output folder of one write, which supersedes earlier writes from version `first` onward."""

    version: int
    first: int
    path: str


@dataclass(frozen=True)
class KeyedTable(_Table):
    """A merge-on-read table with atomic upserts by key. A key may have multiple rows.

    Each write creates a folder named after its version range: ``v1-7`` is a full snapshot at version 7, and
    ``v8-8`` is the next delta. A folder is committed only once Spark writes its ``_SUCCESS`` marker.
    Interrupted writes therefore have no effect, readers keep the version they opened, and upserts write only
    the changed rows. Each writer deletes its own superseded folders after a grace period of `GRACE_WRITES` writes.
    """

    # Maps each folder written by this instance to the last version at which it was active.
    _last_current: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if nothing has been written."""
        return self._read("true")

    def require(self) -> DataFrame:
        """Read the current rows, raising `FileNotFoundError` rather than treating a missing table as empty."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self.read()

    def read_matching(self, lookup_df: DataFrame, column: str) -> DataFrame:
        """Read the current rows that match `lookup_df` on `column`.

        `column` must be the first key column. Pushing down a filter on the hash buckets, and on the values
        themselves when there are few, lets Parquet skip non-matching pages.
        """
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        keys_df = lookup_df.select(
            F.col(column).cast(StructType.fromDDL(self.schema)[column].dataType)
        ).distinct()
        key_rows = keys_df.selectExpr(column, self._bucket).take(MAX_PUSHED_KEYS + 1)
        can_push_down_keys = len(key_rows) <= MAX_PUSHED_KEYS
        buckets = (
            key_rows
            if can_push_down_keys
            else keys_df.selectExpr(self._bucket).distinct().collect()
        )
        bucket_ids = ", ".join(str(row["_bucket"]) for row in buckets) or "NULL"
        df = self._read(f"_bucket IN ({bucket_ids}) OR _bucket IS NULL")
        if can_push_down_keys:
            return df.where(F.col(column).isin([row[column] for row in key_rows]))
        keys_df = self._for_matching(keys_df, self._current_folders()[0])
        return df.join(keys_df, column, "left_semi").selectExpr(*self.columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(df.selectExpr(*self.columns), first=1)

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> None:
        """Insert or replace the rows for each key in `df`, and delete keys that appear only in `cleared`."""
        if not self.exists():
            self.replace(df)
            return
        changes = df.selectExpr(*self.columns, "true AS _kept")
        if cleared is not None:
            changes = changes.unionByName(
                cleared.selectExpr(*self.keys, "false AS _kept"),
                allowMissingColumns=True,
            )
        version = self._next_version()
        self._write(changes.selectExpr("*", f"{version} AS _version"), first=version)
        if len(folders := self._current_folders()) > MAX_FOLDERS:
            self._compact(folders)

    def superseded_folders(self) -> list[str]:
        """List folders that new reads no longer use. Those from earlier runs can be deleted once their reads finish."""
        active = self._current_folders()
        return [
            folder.path
            for folder in self._folders()
            if active and folder < active[-1] and folder not in active
        ]

    @property
    def _bucket(self) -> str:
        return f"int(pmod(xxhash64({self.keys[0]}), {KEY_BUCKETS})) AS _bucket"

    def _read(self, buckets: str) -> DataFrame:
        folders = self._current_folders()
        if not folders:
            return create_empty_df(self.spark, self.schema)
        snapshot = self._scan(folders[:1], self.schema, buckets)
        if len(folders) == 1:
            return snapshot
        changes = self._newest_changes(folders[1:], buckets)
        changed_keys = self._for_matching(changes.select(*self.keys), folders[0])
        unchanged_rows = snapshot.join(changed_keys, list(self.keys), "left_anti")
        return unchanged_rows.selectExpr(*self.columns).union(
            changes.where("_kept").selectExpr(*self.columns)
        )

    def _for_matching(self, keys_df: DataFrame, snapshot: _VersionFolder) -> DataFrame:
        """Broadcast small key sets for semi/anti joins. Otherwise Spark shuffles a large table before sizing them."""
        if storage.size_in_bytes(self.spark, snapshot.path) < LARGE_TABLE_BYTES:
            return keys_df
        row_bytes = " + ".join(
            f"32 + coalesce(octet_length(string({name})), 0)"
            for name in keys_df.columns
        )
        estimated_bytes = (
            keys_df.distinct().selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        )
        return (
            F.broadcast(keys_df.distinct())
            if estimated_bytes <= MAX_BROADCAST_BYTES
            else keys_df
        )

    def _scan(
        self, folders: list[_VersionFolder], schema: str, buckets: str
    ) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, _bucket int").parquet(
            *(folder.path for folder in folders)
        )
        return df.where(buckets).drop("_bucket")

    def _newest_changes(
        self, folders: list[_VersionFolder], buckets: str = "true"
    ) -> DataFrame:
        changes = self._scan(
            folders, f"{self.schema}, _kept boolean, _version int", buckets
        )
        if len(folders) == 1:
            return changes
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return changes.withColumn("_age", version_rank).where("_age = 1").drop("_age")

    def _compact(self, folders: list[_VersionFolder]) -> None:
        """Compact the newest folders. A large folder is rewritten only once later ones total at least its size."""
        sizes = [storage.size_in_bytes(self.spark, folder.path) for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(folders) - 2,
        )
        if start == 0:
            self.replace(self.read())
        else:
            self._write(
                self._newest_changes(folders[start:]), first=folders[start].first
            )

    def _folders(self) -> list[_VersionFolder]:
        matches = (
            re.fullmatch(r"v(\d+)-(\d+)", name)
            for name in storage.list_dir(self.spark, self.path)
        )
        return sorted(
            _VersionFolder(int(m[2]), int(m[1]), f"{self.path}/{m[0]}")
            for m in matches
            if m
        )

    def _current_folders(self) -> list[_VersionFolder]:
        """Return the active (committed and not superseded) folders, oldest first."""
        active: list[_VersionFolder] = []
        for folder in reversed(self._folders()):
            is_superseded = active and folder.version >= active[0].first
            if not is_superseded and storage.exists(
                self.spark, f"{folder.path}/_SUCCESS"
            ):
                active.insert(0, folder)
        return active

    def _next_version(self) -> int:
        return max((folder.version for folder in self._folders()), default=0) + 1

    def _write(self, df: DataFrame, first: int) -> None:
        version = self._next_version()
        path = f"{self.path}/v{first}-{version}"
        writer = (
            df.selectExpr("*", self._bucket)
            .sortWithinPartitions("_bucket", *self.keys)
            .write
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._last_current[path] = version
        self._expire_own_folders(version)

    def _expire_own_folders(self, version: int) -> None:
        active_paths = {folder.path for folder in self._current_folders()}
        for path, last_active_version in list(self._last_current.items()):
            if path in active_paths:
                self._last_current[path] = version
            elif version - last_active_version > GRACE_WRITES:
                filesystem, hadoop_path = storage.resolve_path(self.spark, path)
                filesystem.delete(hadoop_path, True)
                del self._last_current[path]
