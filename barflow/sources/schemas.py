"""Explicit schemas for the input and warehouse tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable

from barflow.columns import FEATURE_TABLE_COLUMNS, MODEL_FEATURES

_OHLCV = "open_price double, high_price double, low_price double, close_price double, volume bigint"


def _build_feature_ddl(names: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {'int' if name in ('day_of_week', 'target') else 'double'}"
        for name in names
    )


# Inputs

MARKET_TRADES = """trade_id bigint, symbol string, traded_at timestamp_ntz, reported_at timestamp_ntz,
    price double, shares bigint, venue string"""
INDEX_BARS = f"bar_date date, {_OHLCV}, fetched_at timestamp_ntz"
DAILY_BARS = f"symbol string, {INDEX_BARS}"
BAR_FILES = (
    "file_id bigint, file_name string, fetched_at timestamp_ntz, csv_text string"
)
MODEL_SCORES = """score_id bigint, symbol string, bar_date date, algo string, prediction int, p_up double,
    scored_at timestamp_ntz"""
ACCOUNTS = """account_id bigint, account_status string, cash string, portfolio_value string,
    created_at timestamp_ntz"""
WATCHLISTS = "account_id bigint, list_rank int, symbol string"
OPEN_POSITIONS = """account_id bigint, symbol string, qty string, avg_entry_price string,
    current_price string, unrealized_pl string, unrealized_plpc string, opened_at timestamp_ntz"""
BROKER_ORDERS = """order_id bigint, account_id bigint, symbol string, side string, order_status string,
    qty string, filled_qty string, filled_avg_price string, submitted_at timestamp_ntz,
    updated_at timestamp_ntz"""
ORDER_UPDATES = f"update_id bigint, {BROKER_ORDERS}"
RUN_LOG = """run_id bigint, account_id bigint, run_time string, cash string, portfolio_value string,
    signals array<struct<ticker: string, trade_signal: string>>,
    trades array<struct<decided_at: string, ticker: string, trade_signal: string, action_text: string,
                        confidence: double>>"""
LOG_FILES = (
    "file_id bigint, account_id bigint, uploaded_at timestamp_ntz, json_text string"
)

INPUTS = {
    "market_trades": MARKET_TRADES,
    "daily_bars": DAILY_BARS,
    "index_bars": INDEX_BARS,
    "bar_files": BAR_FILES,
    "model_scores": MODEL_SCORES,
    "accounts": ACCOUNTS,
    "watchlists": WATCHLISTS,
    "open_positions": OPEN_POSITIONS,
    "broker_orders": BROKER_ORDERS,
    "order_updates": ORDER_UPDATES,
    "run_log": RUN_LOG,
    "log_files": LOG_FILES,
}

# Market data and features

STORED_BARS = f"{DAILY_BARS}, file_id bigint"
REJECTED_LINES = (
    "file_id bigint, symbol string, line_no int, line string, reason string"
)
VALID_TRADES = "trade_id bigint, symbol string, traded_at timestamp_ntz, price double, shares bigint"
MINUTE_BARS = (
    f"symbol string, bar_start timestamp_ntz, {_OHLCV}, n_trades bigint, vwap double"
)
LATEST_PRICES = "symbol string, trade_id bigint, traded_at timestamp_ntz, price double, usable boolean"
FEATURES = f"symbol string, bar_date date, {_OHLCV}, {_build_feature_ddl(FEATURE_TABLE_COLUMNS)}"
FEATURE_AUDIT = """symbol string, rows_before bigint, rows_after bigint, missing map<string, bigint>,
    bars_digest bigint"""
LIVE_FEATURES = f"""symbol string, bar_date date, bars_behind int, close_price double,
    {_build_feature_ddl(MODEL_FEATURES)}"""

# Models

ENSEMBLE = """feature_names array<string>, importances array<double>, depth int, bias double,
    roots array<int>, split_feature array<int>, threshold array<double>, left_child array<int>,
    node_value array<double>"""
SYMBOL_MODELS = f"""symbol string, algo string, accuracy double, rf_accuracy double, gb_accuracy double,
    n_train bigint, n_test bigint, {ENSEMBLE}"""
POOLED_CHOICES = "symbol string, best_algo string, release string"
SYMBOL_SIGNALS = "symbol string, bar_date date, scored boolean, confidence double, trade_signal string"

# Trading

ACCOUNT_SNAPSHOTS = """account_id bigint, run_time string, cash string, portfolio_value string,
    n_earlier_runs bigint"""
CANCEL_INTENTS = """order_id bigint, account_id bigint, symbol string, submitted_at timestamp_ntz,
    reason string"""
DECISIONS = """account_id bigint, symbol string, list_rank int, trade_signal string, confidence double,
    action_type string, reason string, qty bigint, price double, dollars double, decided_at string,
    action_text string"""
ORDER_INTENTS = """account_id bigint, symbol string, send_no int, side string, qty bigint,
    order_type string, time_in_force string"""
BROKER_ROUTES = "account_id bigint, address string, credential_variable string"
BROKER_RECEIPTS = """message_id string, account_id bigint, sequence_no int, kind string, symbol string,
    order_id bigint, side string, qty bigint, order_type string, time_in_force string, status string,
    detail string"""
STORED_RUNS = f"{RUN_LOG}, file_id bigint"
PENDING_SYMBOLS = """account_id bigint, symbol string, n_orders bigint, n_buys bigint, n_sells bigint,
    oldest_submitted_at timestamp_ntz"""
EXIT_ALERTS = """account_id bigint, symbol string, trade_id bigint, traded_at timestamp_ntz, price double,
    pnl double, reason string"""
RUN_METRICS = """run_id bigint, account_id bigint, run_time string, run_date date, value double, n_buys bigint,
    n_sells bigint, n_skips bigint"""
ACCOUNT_METRICS = """account_id bigint, n_runs bigint, n_buys bigint, n_sells bigint, n_skips bigint,
    latest_run_time string, latest_value double, peak_value double, lowest_value double,
    drawdown_pct double"""
MONTHLY_ACCOUNT_METRICS = f"{ACCOUNT_METRICS}, month string"
