"""Jobs that build and refresh the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barflow.jobs.bars import quarantine_bars
from barflow.operators import features, trades
from barflow.operators.bars import clean_bars
from barflow.scratch import cached, materialize, scope
from barflow.session import run_concurrently
from barflow.sources.warehouse import Warehouse


def rebuild(bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the feature table, and its audit of dropped rows and missing values, from cleaned bars."""
    with cached(features.build_feature_rows(bars)) as feature_rows:
        warehouse.features.replace(features.drop_incomplete_rows(feature_rows))
        warehouse.feature_audit.replace(features.cleanup_audit(feature_rows))
    return warehouse.features.read()


def build_from_downloads(raw_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate raw bars, quarantine the invalid ones and `rebuild` from the rest."""
    _, feature_table = run_concurrently(
        warehouse.spark,
        lambda: quarantine_bars(raw_bars, warehouse),
        lambda: rebuild(clean_bars(raw_bars), warehouse),
    )
    return feature_table


def refresh(warehouse: Warehouse) -> DataFrame:
    """Recompute features for symbols whose bars have changed since the last build.

    The audit table tracks the source bars and is written last. After an interrupted run the same symbols are
    therefore still stale, and the next run overwrites their rows again.
    """
    stale_symbols = materialize(
        features.find_stale_symbols(
            warehouse.bars.require(), warehouse.feature_audit.read()
        )
    )
    if not stale_symbols.isEmpty():
        with cached(
            features.build_feature_rows(
                warehouse.bars.read_matching(stale_symbols, "symbol")
            )
        ) as feature_rows:
            warehouse.features.upsert(
                features.drop_incomplete_rows(feature_rows), cleared=stale_symbols
            )
            warehouse.feature_audit.upsert(
                features.cleanup_audit(feature_rows), cleared=stale_symbols
            )
    return warehouse.features.read()


def build_intraday(trade_feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the intraday feature table with features computed on minute bars."""
    with scope(warehouse.spark):
        return warehouse.publish(
            "intraday_features", trades.compute_intraday_features(trade_feed)
        )
