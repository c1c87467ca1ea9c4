"""Inference-only jobs that generate signals from recent bars and saved models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from barflow import rules, scratch
from barflow.models import per_symbol, pooled
from barflow.operators.features import live_features, get_recent_bars
from barflow.operators.signals import with_signal
from barflow.sources.warehouse import Warehouse


def generate_signals(
    bars: DataFrame, warehouse: Warehouse, buy_threshold: float = rules.BUY_THRESHOLD
) -> DataFrame:
    """Score each symbol's latest complete bar with its saved model, and return the scored symbols.

    A symbol that cannot be scored does not fail the job. The scoring report lists it with an ``unscored_reason``:
    ``no_complete_bar``, ``no_model``, or ``feature_mismatch`` if its model requires a feature that is not computed.
    """
    models = warehouse.models.require()
    return _score_and_publish(
        bars,
        lambda features: per_symbol.score(features, models),
        warehouse,
        buy_threshold,
    )


def generate_pooled_signals(
    bars: DataFrame, warehouse: Warehouse, buy_threshold: float = rules.BUY_THRESHOLD
) -> DataFrame:
    """Like `generate_signals`, but use each symbol's selected pooled model. New symbols default to random forest."""
    models, selections = load_pooled(warehouse)

    def score(features: DataFrame) -> DataFrame:
        scores = pooled.score_both(
            features.selectExpr(
                "* EXCEPT (bars_behind, close_price)", "int(NULL) AS target"
            ),
            models,
        )
        selected = scores.join(selections, "symbol", "left").where(
            "algo = coalesce(best_algo, 'rf')"
        )
        return selected.selectExpr(
            "symbol",
            "bar_date",
            "prediction",
            "p_up",
            "string(NULL) AS unscored_reason",
        )

    return _score_and_publish(bars, score, warehouse, buy_threshold)


def load_pooled(warehouse: Warehouse) -> tuple[dict[str, pooled.Model], DataFrame]:
    """Load the latest complete release of the pooled models and the model selection for each symbol."""
    selections = warehouse.pooled_choices.require()
    model_dir = warehouse.path(selections.first()["release"])
    return {
        algo: pooled.Model.load(warehouse.spark, f"{model_dir}/{algo}")
        for algo in pooled.ALGORITHMS
    }, selections


def _score_and_publish(
    bars: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    buy_threshold: float,
) -> DataFrame:
    """Score the live features and publish a report for all symbols. Recent bars are cached to scan history once."""
    columns = ("symbol", "bar_date", "prediction", "p_down", "p_up", "trade_signal")
    reason_expr = (
        "IF(bar_date IS NULL, 'no_complete_bar', unscored_reason) AS unscored_reason"
    )
    with scratch.scope(warehouse.spark), scratch.cached(
        get_recent_bars(bars, rules.LIVE_LOOKBACK_BARS)
    ) as recent_bars:
        signals = with_signal(
            score_fn(live_features(recent_bars.drop("bars_behind"))), buy_threshold
        )
        all_symbols = (
            recent_bars.where("bars_behind = 0")
            .select("symbol")
            .join(signals, "symbol", "left")
        )
        report = warehouse.publish(
            "reports/scoring", all_symbols.selectExpr(*columns, reason_expr)
        )
    return report.where("unscored_reason IS NULL").select(*columns)
