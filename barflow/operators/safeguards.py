"""Checks for silent failures in daily trading: fallback defaults, bad prices and late exits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import rules
from barflow.functions.parsing import leading_date
from barflow.operators import runs, trades
from barflow.operators.indicators import WARM_UP_BARS
from barflow.operators.market_index import skipped_sessions
from barflow.operators.signals import get_latest_scores

# A latest price is suspect if it differs from the median of the previous RECENT_TRADES trades by more than this factor.
PRICE_OUTLIER_FACTOR = 2
RECENT_TRADES = 21


def check_watchlist_coverage(
    watchlists: DataFrame, bars: DataFrame, published_scores: DataFrame, feed: DataFrame
) -> DataFrame:
    """Report how many accounts watch each symbol and the first data coverage check it fails.

    A symbol with no score is never bought, and is sold if held. A symbol with no price is bought without a quote.
    """
    account_counts = watchlists.groupBy("symbol").agg(
        F.countDistinct("account_id").alias("n_accounts")
    )
    bar_stats = bars.groupBy("symbol").agg(
        F.count("*").alias("n_bars"), F.max("bar_date").alias("last_bar_date")
    )
    valid_scores = get_latest_scores(published_scores).where(
        "prediction IN (0, 1) AND p_up BETWEEN 0 AND 1"
    )
    scores = valid_scores.selectExpr("symbol", "bar_date AS score_date")
    prices = trades.latest_prices(feed).selectExpr("symbol", "usable AS has_price")
    coverage = (
        account_counts.join(bar_stats, "symbol", "left")
        .join(scores, "symbol", "left")
        .join(prices, "symbol", "left")
    )
    return coverage.fillna({"n_bars": 0, "has_price": False}).selectExpr(
        "*",
        f"""CASE WHEN n_bars = 0 THEN 'no_bars'
                 WHEN n_bars <= {WARM_UP_BARS} THEN 'short_history'
                 WHEN score_date IS NULL THEN 'no_score'
                 WHEN score_date < last_bar_date THEN 'stale_score'
                 WHEN NOT has_price THEN 'no_price'
                 ELSE 'ok' END AS finding""",
    )


def check_latest_prices(feed: DataFrame) -> DataFrame:
    """Flag outliers by comparing each symbol's latest price with the median of the preceding valid trades.

    A bad tick would distort the size of every buy. A price with no earlier trades to confirm it is also flagged.
    """
    recency = F.dense_rank().over(
        Window.partitionBy("symbol").orderBy(*map(F.desc, trades.TRADE_ORDER))
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives a symbol's full history.
    latest_trades = (
        trades.filter_valid_trades(feed)
        .withColumn("recency", recency)
        .where(f"recency <= {RECENT_TRADES + 1}")
    )
    recent_prices = latest_trades.groupBy("symbol").agg(
        F.expr("sort_array(collect_set(struct(recency, trade_id, price))) AS recent")
    )
    with_median = (
        trades.latest_prices(feed)
        .join(recent_prices, "symbol", "left")
        .selectExpr(
            "* EXCEPT (usable, recent)",
            f"sort_array(slice(filter(recent, it -> it.trade_id != trade_id).price, 1, {RECENT_TRADES})) AS earlier",
            "(get(earlier, int((size(earlier) - 1) / 2)) + get(earlier, int(size(earlier) / 2))) / 2 AS recent_median",
        )
    )
    is_in_range = f"price BETWEEN recent_median / {PRICE_OUTLIER_FACTOR} AND recent_median * {PRICE_OUTLIER_FACTOR}"
    return with_median.selectExpr(
        "* EXCEPT (earlier)", f"({is_in_range}) IS NOT TRUE AS is_suspect"
    )


def find_missed_runs(
    run_log: DataFrame, index_bars: DataFrame, today: date
) -> DataFrame:
    """Find gaps of missed trading sessions after an account's runs, during which no exit rules were evaluated.

    An account that has stopped running has an open gap through the day before `today`, with a null ``run_after``.
    """
    run_dates = (
        runs.extract_portfolio_values(run_log)
        .select("account_id", "run_date")
        .distinct()
    )
    return skipped_sessions(
        run_dates,
        "account_id",
        "run_date",
        index_bars,
        ends=("run_before", "run_after"),
        until=today,
    )


def summarize_exit_outcomes(run_log: DataFrame) -> DataFrame:
    """Summarize logged sells by month and exit rule, including how far they overshot the rule's threshold.

    Positions are evaluated once a day, so a loss has usually exceeded the stop-loss by the time it is realized.
    """
    exits = runs.parse_actions(run_log).where(
        "action_type = 'SELL' AND reason IN ('stop_loss', 'take_profit')"
    )
    dated = exits.withColumn(
        "month_start", F.trunc(leading_date("run_time"), "month")
    ).where("month_start IS NOT NULL")
    overshoot = f"IF(reason = 'stop_loss', {rules.STOP_LOSS * 100}D - pnl_pct, pnl_pct - {rules.TAKE_PROFIT * 100}D)"
    return dated.groupBy("month_start", "reason").agg(
        F.expr("count(*) AS n_sales"),
        F.expr("avg(pnl_pct) AS mean_pnl_pct"),
        F.expr(f"avg({overshoot}) AS mean_overshoot_pct"),
        F.expr(f"max({overshoot}) AS max_overshoot_pct"),
    )
