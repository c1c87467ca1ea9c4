"""Derive a BUY or HOLD signal for each watchlist symbol from model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import rules
from barflow.functions.trading import is_buy, trade_signal
from barflow.operators.joins import lookup
from barflow.operators.versions import get_latest_records

ACCOUNT_SYMBOL_KEY = ["account_id", "symbol"]


def get_latest_scores(published_scores: DataFrame) -> DataFrame:
    """Return the latest published score for each symbol, regardless of algorithm or age."""
    scores = published_scores.select(
        "symbol", "bar_date", "prediction", "p_up", "scored_at", "score_id"
    )
    return get_latest_records(
        scores, ["symbol"], ["bar_date", "scored_at", "score_id"]
    ).drop("scored_at", "score_id")


def get_final_scores(published_scores: DataFrame) -> DataFrame:
    """Return the latest score per symbol, bar and algorithm, dropping it if its class or probability is invalid."""
    latest = get_latest_records(
        published_scores, ["symbol", "bar_date", "algo"], ["scored_at", "score_id"]
    )
    return latest.where("prediction IN (0, 1) AND p_up BETWEEN 0 AND 1").drop(
        "scored_at", "score_id"
    )


def with_signal(
    scores: DataFrame, buy_threshold: float = rules.BUY_THRESHOLD
) -> DataFrame:
    """Add ``p_down`` and ``trade_signal`` columns derived from ``prediction`` and ``p_up``."""
    signal = trade_signal("prediction", "p_up", buy_threshold)
    return scores.withColumns({"p_down": F.expr("1 - p_up"), "trade_signal": signal})


def build_watchlist_signals(
    watchlists: DataFrame, scores: DataFrame, buy_threshold: float = rules.BUY_THRESHOLD
) -> DataFrame:
    """Build one signal per account and watchlist symbol (HOLD if unscored). `scores` must be unique by symbol."""
    entries = watchlists.groupBy(*ACCOUNT_SYMBOL_KEY).agg(
        F.min("list_rank").alias("list_rank")
    )
    scored = lookup(
        entries,
        scores.select("symbol", "bar_date", "prediction", "p_up"),
        ["symbol"],
        "account_id",
    )
    with_confidence = scored.selectExpr(
        *ACCOUNT_SYMBOL_KEY,
        "list_rank",
        "bar_date AS score_date",
        f"IF(p_up BETWEEN 0 AND 1, p_up, {rules.DEFAULT_CONFIDENCE}D) AS confidence",
        "prediction",
    )
    signal = trade_signal("prediction", "confidence", buy_threshold)
    return with_confidence.withColumn("trade_signal", signal).drop("prediction")


def find_buy_streaks(scores: DataFrame) -> DataFrame:
    """Find streaks of consecutive buys in `get_final_scores` output, with the date of the score that ends each."""
    window_spec = "PARTITION BY symbol, algo ORDER BY bar_date"
    # Gaps and islands: counting preceding holds gives a streak and the hold that ends it the same group ID.
    with_streak_ids = scores.withColumn("buy", is_buy("prediction", "p_up")).selectExpr(
        "*",
        f"count(IF(buy, NULL, 1)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell",
    )
    streaks = with_streak_ids.groupBy("symbol", "algo", "spell").agg(
        F.expr("min(bar_date) AS start_date"),
        F.expr("max(bar_date) FILTER (WHERE buy) AS end_date"),
        F.expr("count_if(buy) AS n_scores"),
        F.expr("max(p_up) FILTER (WHERE buy) AS peak_p_up"),
        F.expr("max(bar_date) FILTER (WHERE NOT buy) AS exit_date"),
    )
    return streaks.where("n_scores > 0").drop("spell")
