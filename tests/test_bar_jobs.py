from datetime import date, timedelta
from pathlib import Path

import pytest

from barflow.jobs import bars as jobs
from barflow.jobs import features as feature_jobs
from barflow.operators import features
from barflow.operators.bars import most_liquid
from barflow.sources import bar_csv, schemas
from tests.builders import (
    FETCHED_AT,
    FIRST_DAY,
    make_bar_rows,
    make_bars_df,
    make_csv_file,
    make_df,
    stop,
    make_trending_closes,
)
from tests.compare import assert_same_rows, collect_sorted_tuples

NEXT_DAY_FETCHED = FETCHED_AT + timedelta(1)


def test_invalid_revision_is_quarantined_without_fallback_to_older_version(
    spark, warehouse
):
    downloads = make_bar_rows("A", [10, 11, 12]) + make_bar_rows(
        "A", [float("nan"), -1], NEXT_DAY_FETCHED
    )
    stored_df = jobs.clean_history(
        make_df(spark, schemas.DAILY_BARS, downloads * 2), warehouse
    )
    assert collect_sorted_tuples(stored_df, "close_price") == [(12,)]
    rejected_df = spark.read.parquet(warehouse.path("quarantine/bars"))
    assert [
        row[1] for row in collect_sorted_tuples(rejected_df, "bar_date", "reason")
    ] == ["missing_value", "out_of_range"]


def test_ingest_quarantines_malformed_input_and_overwrites_on_rerun(spark, warehouse):
    # These malformed downloads are synthetic test data.
    text = "Price,Close,High,Low,Open,Volume\r\nTicker,A,A,A,A,A\r\n2020-01-02,4,3,2,1,5.0\r\n2020-01-03,4,3"
    files = [
        (1, "A.B.csv", NEXT_DAY_FETCHED, text),
        (2, "B.csv", NEXT_DAY_FETCHED, "<html>"),
        (3, "C.csv", NEXT_DAY_FETCHED, None),
    ]
    stored_df = jobs.ingest_files(make_df(spark, schemas.BAR_FILES, files), warehouse)
    assert collect_sorted_tuples(stored_df) == [
        ("A.B", date(2020, 1, 2), 1, 3, 2, 4, 5, NEXT_DAY_FETCHED, 1)
    ]
    rejected_rows = collect_sorted_tuples(
        warehouse.rejected_lines.read(), "file_id", "line_no", "reason"
    )
    assert rejected_rows == [
        (1, 4, "field_count"),
        (2, None, "bad_header"),
        (3, None, "empty"),
    ]
    assert jobs.ingest_files(
        make_df(spark, schemas.BAR_FILES, files[2:]), warehouse
    ).isEmpty()


def test_refresh_reports_outcomes_and_is_idempotent(spark, warehouse):
    jobs.clean_history(make_bars_df(spark, A=[1, 2, 3], B=[1]), warehouse)
    downloads = [
        make_csv_file(1, make_bar_rows("A", [1, 2, 9, 4])[1:], NEXT_DAY_FETCHED),
        make_csv_file(2, make_bar_rows("B", [7]), FETCHED_AT),
    ]
    files = make_df(spark, schemas.BAR_FILES, downloads)
    first_refresh_df = jobs.refresh_history(files, warehouse)
    assert collect_sorted_tuples(
        first_refresh_df, "symbol", "close_price", "outcome"
    ) == [
        ("A", 1, "kept"),
        ("A", 2, "confirmed"),
        ("A", 4, "inserted"),
        ("A", 9, "revised"),
        ("B", 1, "kept"),
    ]
    assert_same_rows(
        jobs.refresh_history(files, warehouse).drop("outcome"),
        first_refresh_df.drop("outcome"),
    )


def test_export_writes_one_sorted_file_per_symbol_and_overwrites_previous_export(
    spark, warehouse
):
    jobs.export_files(make_bars_df(spark, OLD=[1]), warehouse, date.max)
    bars = make_bars_df(
        spark, **{"A.B-1": make_trending_closes(30), "007": [1e-5], "": [1e22]}
    ).repartition(3)
    assert_same_rows(
        jobs.export_files(bars, warehouse, date.max), bars.drop("fetched_at")
    )
    [csv_path] = Path(warehouse.path("export/bars")).glob("symbol=A.B-1/*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "Date,Close,High,Low,Open,Volume" and lines == sorted(lines)


def test_ingests_directory_of_plain_csv_files(spark, warehouse, tmp_path):
    (tmp_path / "A B.C.csv").write_text(
        "Date,Close,High,Low,Open,Volume\n2020-01-01,4,3,2,1,5\n"
    )
    stored_df = jobs.ingest_files(
        bar_csv.read_download_folder(spark, str(tmp_path)), warehouse
    )
    assert collect_sorted_tuples(stored_df, "symbol", "bar_date", "close_price") == [
        ("A B.C", FIRST_DAY, 4)
    ]


def test_feature_refresh_recovers_from_interruption_and_rewrites_only_changed_symbols(
    spark, warehouse, monkeypatch
):
    closes = make_trending_closes(70)
    history = jobs.clean_history(
        make_bars_df(spark, grows=closes[:60], halts=closes[:55], same=closes),
        warehouse,
    )
    feature_jobs.rebuild(history, warehouse)
    downloads = [
        make_bar_rows("grows", closes),
        make_bar_rows("halts", [5] * 55),
        make_bar_rows("same", closes),
    ]
    files = [
        make_csv_file(n, rows, NEXT_DAY_FETCHED) for n, rows in enumerate(downloads)
    ]
    jobs.upsert_files(make_df(spark, schemas.BAR_FILES, files), warehouse)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(features, "cleanup_audit", stop)
        feature_jobs.refresh(warehouse)
    assert_same_rows(
        feature_jobs.refresh(warehouse), features.feature_table(warehouse.bars.read())
    )
    audit = collect_sorted_tuples(
        warehouse.feature_audit.read(), "symbol", "rows_before", "rows_after"
    )
    assert audit == [("grows", 70, 16), ("halts", 55, 0), ("same", 70, 16)]
    rewritten_symbols = (
        spark.read.parquet(f"{warehouse.features.path}/v[2-9]-*")
        .select("symbol")
        .distinct()
    )
    assert collect_sorted_tuples(rewritten_symbols) == [("grows",), ("halts",)]

    paths_before = sorted(Path(warehouse.features.path).iterdir())
    feature_jobs.refresh(warehouse)
    assert sorted(Path(warehouse.features.path).iterdir()) == paths_before


def test_liquidity_rank_breaks_ties_by_symbol_regardless_of_partitioning(spark):
    tied_bars = make_bars_df(
        spark, **{symbol: make_trending_closes(31) for symbol in "gfedcba"}
    ).repartition(5)
    assert collect_sorted_tuples(
        most_liquid(tied_bars), "liquidity_rank", "symbol"
    ) == list(enumerate("abcde", start=1))
