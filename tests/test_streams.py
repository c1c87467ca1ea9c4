"""Test stream recovery by feeding shuffled input files one at a time, failing mid-run and replaying a micro-batch."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barflow.jobs.bars import clean_history
from barflow.jobs.scoring import generate_signals
from barflow.jobs.training import save_symbol_models
from barflow.operators.features import feature_table
from barflow.plans.sql import build_expected_sql
from barflow.sources.inputs import read_input, stream_input
from barflow.sources.schemas import INPUTS
from barflow.streaming import accounts, bars, trades
from tests.builders import SMALL_MODEL_SETTINGS, MONDAY, make_df, stop
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples


def drain_stream_with_restart(stream):
    stored_batches = []

    def store_and_fail_on_second_batch(batch_df):
        stored_batches.append(stream.store_batch(batch_df))
        if len(stored_batches) == 2:
            stop()

    failing_stream = replace(stream, store_batch=store_and_fail_on_second_batch)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        failing_stream.drain()
    failing_stream.drain()
    assert len(stored_batches) == 4


def test_streamed_signals_match_batch_scoring_of_refreshed_bars(
    spark, awkward_dir, warehouse
):
    history_df = clean_history(read_input(spark, awkward_dir, "daily_bars"), warehouse)
    save_symbol_models(feature_table(history_df), warehouse, SMALL_MODEL_SETTINGS)
    drain_stream_with_restart(
        bars.model_signals(stream_input(spark, awkward_dir, "bar_files", 1), warehouse)
    )

    expected_bars = run_sql(
        build_expected_sql("refresh_bar_history"), awkward_dir
    ).drop_columns("outcome")
    assert_same_rows(warehouse.bars.read().drop("file_id"), expected_bars)
    streamed_signals_df = warehouse.signals.read()
    batch_signals_df = generate_signals(warehouse.bars.read(), warehouse).join(
        streamed_signals_df, "symbol", "left_semi"
    )
    assert not batch_signals_df.isEmpty()
    assert_same_rows(
        streamed_signals_df.where("scored").drop("scored"),
        batch_signals_df.selectExpr(
            "symbol", "bar_date", "p_up AS confidence", "trade_signal"
        ),
    )


def drain_stream_per_batch(
    spark, input_dir, warehouse, build_stream, table_name, *batches
):
    """Restart the stream for each batch of rows and assert that the query is stateless."""
    for rows in batches:
        make_df(spark, INPUTS[table_name], rows).write.parquet(
            f"{input_dir}/{table_name}.parquet", mode="append"
        )
        query = build_stream(
            stream_input(spark, str(input_dir), table_name), warehouse
        ).start()
        query.awaitTermination()
        assert not query.lastProgress.stateOperators


def test_late_trade_updates_its_bar_and_late_duplicate_is_ignored(
    spark, tmp_path, warehouse
):
    first_trade, late_trade, next_week_trade = (
        (n, "A", MONDAY + timedelta(seconds=seconds), MONDAY, 10.0 * n, 1)
        for n, seconds in enumerate([30, 5, 604_800], 1)
    )
    batches = [first_trade], [next_week_trade], [late_trade, first_trade]
    drain_stream_per_batch(
        spark, tmp_path, warehouse, trades.minute_bars, "market_trades", *batches
    )
    assert collect_sorted_tuples(
        warehouse.minute_bars.read(),
        "bar_start",
        "open_price",
        "close_price",
        "n_trades",
    ) == [
        (MONDAY, 20, 10, 2),
        (MONDAY + timedelta(7), 30, 30, 1),
    ]


def test_future_dated_run_does_not_cause_later_arrivals_to_be_dropped(
    spark, tmp_path, warehouse
):
    future_run = (1, 7, "9999-01-01", "0", "80")
    june_run = (2, 7, "2024-06-03", "0", "100")
    late_june_run = (3, 7, "2024-06-01", "0", "50")
    drain_stream_per_batch(
        spark,
        tmp_path,
        warehouse,
        accounts.account_figures,
        "run_log",
        [future_run, june_run],
        [late_june_run, june_run],
    )
    assert collect_sorted_tuples(warehouse.account_figures.read()) == [
        (7, 3, 0, 0, 0, "9999-01-01", 80, 100, 50, -50)
    ]
