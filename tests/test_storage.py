from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from barflow import scratch
from barflow.sources import tables
from barflow.sources.tables import (
    DailyAppendOnlyTable,
    AppendOnlyTable,
    KeyedTable,
    PartitionedAppendOnlyTable,
)
from tests.builders import make_df
from tests.compare import collect_sorted_tuples

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def test_missing_table_reads_as_empty_and_require_raises(table):
    assert collect_sorted_tuples(table.read()) == []
    with pytest.raises(FileNotFoundError):
        table.require()


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("c", 1)]))
    snapshot_df = table.read()
    table.upsert(
        make_df(spark, SCHEMA, [("a", 3), ("d", 1)]),
        cleared=make_df(spark, "key string", [("a",), ("b",)]),
    )
    assert collect_sorted_tuples(table.read()) == [("a", 3), ("c", 1), ("d", 1)]
    table.upsert(
        make_df(spark, SCHEMA, [("b", 5), ("b", 6)]),
        cleared=make_df(spark, "key string", [("d",)]),
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 3),
        ("b", 5),
        ("b", 6),
        ("c", 1),
    ]
    assert collect_sorted_tuples(snapshot_df) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    table.replace(make_df(spark, SCHEMA, []))
    assert collect_sorted_tuples(table.read()) == []


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        write(
            table,
            spark.range(9).selectExpr(
                "'a' AS key", "int(IF(id = 8, raise_error('lost'), id)) AS value"
            ),
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(make_df(spark, SCHEMA, [("b", 2)]))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(("stored_rows", "is_rewritten"), [(4, True), (5000, False)])
def test_compaction_merges_small_folders_and_skips_large_ones(
    spark, table, monkeypatch, stored_rows, is_rewritten
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table.replace(
        spark.range(stored_rows, numPartitions=1).selectExpr(
            "string(id) AS key", "0 AS value"
        )
    )
    for step in (1, 2, 3):
        table.upsert(
            make_df(spark, SCHEMA, [("new", step)]),
            cleared=make_df(spark, SCHEMA, [(str(step),)]),
        )
    assert collect_sorted_tuples(
        table.read().where("key IN ('0', '1', '2', '3', 'new')")
    ) == [("0", 0), ("new", 3)]
    assert (f"{table.path}/v1-1" in table.superseded_folders()) == is_rewritten
    assert len(list(Path(table.path).iterdir())) - len(table.superseded_folders()) <= 2


@pytest.mark.parametrize("most_pushed", [1, 100])
def test_read_matching(spark, table, monkeypatch, most_pushed):
    monkeypatch.setattr(tables, "MAX_PUSHED_KEYS", most_pushed)
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)]))
    keys_df = make_df(spark, "key string", [("a",), ("a",), ("c",), ("z",)])
    assert collect_sorted_tuples(table.read_matching(keys_df, "key")) == [
        ("a", 1),
        ("c", 3),
    ]


def test_read_matching_filters_by_bucket_above_key_pushdown_limit(
    spark, table, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "MAX_PUSHED_KEYS", 1)
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("m", 2), ("z", 3)]))
    table.upsert(
        make_df(spark, SCHEMA, [("z", 4)]), cleared=make_df(spark, SCHEMA, [("a",)])
    )
    matched_df = table.read_matching(
        make_df(spark, "key string", [("a",), ("z",)]), "key"
    )
    matched_df.explain("formatted")
    assert "In(_bucket" in capsys.readouterr().out and collect_sorted_tuples(
        matched_df
    ) == [("z", 4)]


def test_writer_expires_only_its_own_superseded_folders(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    monkeypatch.setattr(tables, "GRACE_WRITES", 2)
    KeyedTable(spark, table.path, SCHEMA, ["key"]).replace(
        make_df(spark, SCHEMA, [("a", 0)])
    )
    for step in range(12):
        snapshot_df = table.read()
        table.upsert(make_df(spark, SCHEMA, [("a", step + 1)]))
        assert len(list(Path(table.path).iterdir())) <= 8
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 11)], [("a", 12)])
    assert Path(table.path, "v1-1").exists()


def test_append_reads_only_affected_partitions_and_ignores_uncommitted_files(
    spark, tmp_path
):
    append_table = PartitionedAppendOnlyTable(
        spark, str(tmp_path), SCHEMA, ["key"], "left(key, 1)"
    )
    append_table.append(make_df(spark, SCHEMA, [("a1", 1)]))
    df = make_df(spark, SCHEMA, [("a1", 9), ("a2", 2), ("b1", 3)])
    df.write.parquet(
        str(
            tmp_path
            / "_temporary"
            / "0"
            / "task_202407011300000000_0001_m_000000"
            / "period=a"
        )
    )
    # This deliberately corrupt file fails the test if the unrelated partition is scanned.
    (tmp_path / "period=z").mkdir()
    (tmp_path / "period=z" / "part.parquet").write_text("unreadable")
    append_table.append(df)
    assert collect_sorted_tuples(append_table.read(["a", "b", "c"])) == [
        ("a1", 1),
        ("a2", 2),
        ("b1", 3),
    ]


def test_daily_append_keeps_first_write_per_key_and_day(spark, tmp_path):
    append_table = DailyAppendOnlyTable(
        spark, str(tmp_path / "journal"), SCHEMA, ["key"]
    )
    monday = date(2024, 7, 1)
    tuesday = date(2024, 7, 2)
    append_table.append(monday, make_df(spark, SCHEMA, [("a", 1)]))
    append_table.append(tuesday, make_df(spark, SCHEMA, [("a", 2)]))
    append_table.append(monday, make_df(spark, SCHEMA, [("a", 9), ("b", 9)]))
    all_days_df = spark.read.parquet(append_table.path).drop("attempt")
    assert collect_sorted_tuples(all_days_df) == [
        ("a", 1, monday),
        ("a", 2, tuesday),
        ("b", 9, monday),
    ]


def test_append_ignores_task_output_from_uncommitted_write(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path / "journal"), SCHEMA, ["key"])
    append_table.append(make_df(spark, SCHEMA, [("a", 1)]))
    # Simulate the files left by a writer killed after its last task but before the job commit.
    [output_dir] = {file.parent for file in Path(append_table.path).rglob("*.parquet")}
    df = make_df(spark, SCHEMA, [("b", 2)])
    df.write.parquet(
        str(output_dir / "_temporary" / "0" / "task_202407011300000000_0001_m_000000")
    )
    append_table.append(df)
    assert collect_sorted_tuples(append_table.read()) == [("a", 1), ("b", 2)]


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_files(spark):
    unscoped_path = Path(urlparse(scratch.create_temp_dir(spark)).path)
    with scratch.scope(spark):
        scoped_path = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_path.exists()
    assert unscoped_path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists() and not scoped_path.exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("most_bytes", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_large_table_is_shuffled_only_if_changed_keys_exceed_broadcast_limit(
    spark, table, as_if_large, monkeypatch, capsys, most_bytes, join
):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", most_bytes)
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    table.upsert(
        make_df(spark, SCHEMA, [("a", 2), ("a", 3)]),
        cleared=make_df(spark, SCHEMA, [("c", 0)]),
    )
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("a", 3), ("b", 1)]
    table.read().explain()
    assert join in capsys.readouterr().out
