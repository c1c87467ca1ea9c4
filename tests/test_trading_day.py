from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barflow.jobs import logs, trading
from barflow.operators import decisions, sizing
from barflow.operators.decisions import Book
from barflow.operators.signals import build_watchlist_signals
from barflow.sources import schemas
from tests.builders import MONDAY, make_df, stop
from tests.compare import assert_same_rows, collect_sorted_tuples

TODAY = MONDAY.date()
WATCHLIST = [
    "BUY1",
    "BUY2",
    "DEAR",
    "NOQUOTE",
    "PENDING",
    "UNSCORED",
    "LOSS",
    "GAIN",
    "FADED",
    "KEPT",
    "ODD",
]


@pytest.fixture
def book(spark):
    pnl_by_symbol = {
        "LOSS": "-0.02",
        "GAIN": "0.05",
        "FADED": "0",
        "KEPT": "-0.00001",
        "ODD": "N/A",
        "OTHER": "-0.5",
    }
    positions = [
        (1, symbol, "4", None, None, None, pnl) for symbol, pnl in pnl_by_symbol.items()
    ]
    orders = [
        (1, 1, "PENDING", "sell", "new"),
        (2, 1, "UNSCORED", "buy", "new"),
        (3, 2, "X", "buy", "new"),
    ]
    return Book(
        accounts=make_df(
            spark,
            schemas.ACCOUNTS,
            [(1, None, "10000", "12000"), (2, None, "N/A"), (3, None, "5")],
        ),
        watchlists=make_df(
            spark,
            schemas.WATCHLISTS,
            [(1, *entry) for entry in enumerate(WATCHLIST)] + [(2, 0, "BUY1")],
        ),
        positions=make_df(spark, schemas.OPEN_POSITIONS, positions),
        orders=make_df(spark, schemas.BROKER_ORDERS, orders),
        prices=make_df(
            spark,
            "symbol string, price double",
            [("BUY1", 300.0), ("BUY2", 200.0), ("DEAR", 5000.125)],
        ),
    )


@pytest.fixture
def scores(spark):
    rows = [
        (symbol, TODAY, int(symbol != "FADED"), 0.725)
        for symbol in WATCHLIST
        if symbol != "UNSCORED"
    ]
    return make_df(
        spark, "symbol string, bar_date date, prediction int, p_up double", rows
    )


def test_run_day_covers_all_decision_branches_and_log_round_trips(
    spark, book, scores, warehouse
):
    summary_df = trading.run_day(book, lambda: scores, MONDAY, warehouse)
    assert collect_sorted_tuples(summary_df) == [
        (1, "2024-07-01T13:00:00", "10000", "12000", 11, 9, 3, 3, 1, 3, 1, 1),
        (3, "2024-07-01T13:00:00", "5", None, 0, 0, 0, 0, 0, 0, 0, 1),
    ]
    run_log_df = warehouse.run_log.read()
    assert run_log_df.where("account_id = 1").select("trades.action_text").first()[
        0
    ] == [
        "BUY 3 shares @ ~$300.00 (~$1,000, 72% confidence)",
        "BUY 4 shares @ ~$200.00 (~$910, 72% confidence)",
        "SKIP (not enough cash for 1 share, need ~$5000.12)",
        "BUY 1 shares @ ~$0.00 (~$830, 72% confidence)",
        "SKIP (order already pending)",
        "SKIP (no position, no buy signal)",
        "SELL 4 shares (stop-loss hit: -2.00%)",
        "SELL 4 shares (take-profit: 5.00%)",
        "SELL 4 shares (signal)",
        "HOLD (keeping 4 shares, P/L: -0.00%)",
        "NONE",
    ]
    assert collect_sorted_tuples(
        warehouse.cancel_intents.read(TODAY), "order_id", "reason"
    ) == [(2, "hold_signal")]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("quarantine/accounts")), "account_id"
    ) == [(2,)]
    ingested_df = logs.ingest_uploads(warehouse.run_log_json.read(TODAY), warehouse)
    assert collect_sorted_tuples(
        ingested_df.drop("file_id", "entry_no")
    ) == collect_sorted_tuples(run_log_df.drop("run_id", "file_id"))


def test_restart_completes_original_decisions_after_cash_changes(
    book, scores, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(decisions, "order_intents", stop)
        trading.run_day(book, lambda: scores, MONDAY, warehouse)
    low_cash_book = replace(book, accounts=book.accounts.replace("10000", "10", "cash"))
    restart_summary = collect_sorted_tuples(
        trading.run_day(
            low_cash_book, lambda: scores, MONDAY + timedelta(hours=1), warehouse
        )
    )
    assert (
        collect_sorted_tuples(trading.run_day(book, lambda: scores, MONDAY, warehouse))
        == restart_summary
    )
    intents_df = warehouse.order_intents.read(TODAY)
    assert collect_sorted_tuples(intents_df, "send_no", "qty") == [
        (1, 3),
        (2, 4),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 4),
    ]
    assert collect_sorted_tuples(warehouse.run_log.read(), "account_id", "cash") == [
        (1, "10000"),
        (3, "5"),
    ]

    next_day_df = trading.run_day(
        book, lambda: scores, MONDAY + timedelta(1), warehouse
    )
    assert collect_sorted_tuples(next_day_df, "account_id", "n_logged_runs") == [
        (1, 2),
        (3, 2),
    ]
    assert warehouse.order_intents.read(TODAY).count() == 6


@pytest.mark.parametrize("job", ["run_day", "execute_trades"])
def test_same_day_rerun_ignores_input_changes_for_processed_accounts(
    spark, book, scores, warehouse, job
):
    def run_job(book):
        getattr(trading, job)(
            book, (lambda: scores) if job == "run_day" else scores, MONDAY, warehouse
        )
        output_tables = (
            warehouse.decisions,
            warehouse.order_intents,
            warehouse.cancel_intents,
        )
        return [collect_sorted_tuples(table.read(TODAY)) for table in output_tables]

    first_run_outputs = run_job(
        replace(book, watchlists=book.watchlists.where("symbol != 'BUY1'"))
    )
    manual_order_df = make_df(spark, schemas.BROKER_ORDERS, [(4, 1, "Y", "buy", "new")])
    assert (
        run_job(replace(book, orders=book.orders.union(manual_order_df)))
        == first_run_outputs
    )


@pytest.mark.parametrize("days_back", [1, 2])
def test_run_day_skips_scoring_and_writes_on_weekends(book, warehouse, days_back):
    assert trading.run_day(
        book, stop, MONDAY - timedelta(days_back), warehouse
    ).isEmpty()
    assert not Path(warehouse.root).exists()


def test_execute_trades_is_idempotent(book, scores, warehouse):
    first_run_df = trading.execute_trades(book, scores, MONDAY, warehouse)
    assert_same_rows(
        trading.execute_trades(book, scores, MONDAY, warehouse), first_run_df
    )
    assert (
        warehouse.order_intents.read(TODAY).count(),
        warehouse.cancel_intents.read(TODAY).count(),
    ) == (6, 2)


def test_unquoted_symbols_can_be_skipped(book, scores):
    decisions_df = decisions.decide(
        build_watchlist_signals(book.watchlists, scores), book, unquoted_shares=0
    )
    assert collect_sorted_tuples(
        decisions_df.where("symbol = 'NOQUOTE'"), "action_type", "qty"
    ) == [("SKIP", 0)]


def test_remaining_cash_carries_forward_across_large_watchlist(spark):
    buys_df = spark.range(25_000).selectExpr(
        "1L AS account_id",
        "string(id) AS symbol",
        "id AS list_rank",
        "true AS is_sized",
        "1000D AS cash",
    )
    priced_df = buys_df.withColumns(
        {"size_pct": F.lit(10), "price": F.expr("IF(list_rank % 12000 = 0, 1D, 1e6)")}
    )
    assert collect_sorted_tuples(
        sizing.size_buys_sequentially(priced_df).where("shares > 0"), "shares"
    ) == [(81,), (90,), (100,)]


def test_cash_is_reduced_by_cost_of_capped_share_quantity(spark):
    schema = "account_id long, list_rank int, is_sized boolean, cash double, size_pct int, price double"
    buys_df = make_df(
        spark, schema, [(1, 0, True, 1e21, 10, 1.0), (1, 1, True, 1e21, 10, 1e9)]
    )
    first, second = collect_sorted_tuples(
        sizing.size_buys_sequentially(buys_df), "list_rank", "shares", "dollars"
    )
    assert (first[1], second[2]) == (2**63 - 1, (1e21 - 2**63) * 0.1)
