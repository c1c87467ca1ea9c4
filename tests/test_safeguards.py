from datetime import date, timedelta

from barflow.operators import safeguards
from barflow.sources import schemas
from tests.builders import MONDAY, make_bars_df, make_df
from tests.compare import collect_sorted_tuples


def create_market_trades_df(spark, **prices_by_symbol):
    ticks = [
        (symbol, price)
        for symbol, prices in prices_by_symbol.items()
        for price in prices
    ]
    rows = [
        (n, symbol, MONDAY + timedelta(seconds=n), MONDAY, float(price), 1)
        for n, (symbol, price) in enumerate(ticks)
    ]
    return make_df(spark, schemas.MARKET_TRADES, rows * 2)


def test_missed_runs_include_all_sessions_between_last_run_and_today(spark):
    session_dates = [date(2024, 6, day) for day in range(24, 29)] + [MONDAY.date()]
    runs = [(1, 1, "2024-06-24"), (2, 1, "2024-06-26"), (3, 2, "2024-06-28")]
    sessions_df = make_df(spark, "bar_date date", [(day,) for day in session_dates])
    assert collect_sorted_tuples(
        safeguards.find_missed_runs(
            make_df(spark, schemas.RUN_LOG, runs), sessions_df, MONDAY.date()
        )
    ) == [
        (1, session_dates[0], session_dates[2], session_dates[1], session_dates[1], 1),
        (1, session_dates[2], None, session_dates[3], session_dates[4], 2),
    ]


def test_watchlist_coverage_ignores_scores_with_null_prediction(spark):
    watchlists_df = make_df(spark, schemas.WATCHLISTS, [(1, 0, "a"), (1, 1, "b")])
    scores = [
        (1, "a", MONDAY.date(), "rf", None, 0.9, MONDAY),
        (2, "b", MONDAY.date(), "rf", 1, 0.9, MONDAY),
    ]
    coverage_df = safeguards.check_watchlist_coverage(
        watchlists_df,
        make_bars_df(spark, a=[1] * 60, b=[1] * 60),
        make_df(spark, schemas.MODEL_SCORES, scores),
        create_market_trades_df(spark, a=[1], b=[1]),
    )
    assert collect_sorted_tuples(coverage_df, "symbol", "finding") == [
        ("a", "no_score"),
        ("b", "ok"),
    ]


def test_latest_price_is_validated_against_prior_trades_only(spark):
    trades_df = create_market_trades_df(
        spark,
        alone=[5],
        steady=[1] * 30 + list(range(100, 122)),
        tenfold=[100, 1000],
        zero=[4, 6, 0],
    )
    assert collect_sorted_tuples(
        safeguards.check_latest_prices(trades_df),
        "symbol",
        "recent_median",
        "is_suspect",
    ) == [
        ("alone", None, True),
        ("steady", 110, False),
        ("tenfold", 100, True),
        ("zero", 5, True),
    ]
