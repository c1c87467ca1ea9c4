"""Pearson correlations between the returns of symbols that share a watchlist.

Symbols are hashed into blocks, and the work is partitioned into tiles, one per pair of blocks. A watchlist
contributes two short arrays to a tile, identical array pairs are pre-aggregated, and empty tiles are never created.
This spreads the pairs of a very large watchlist, or of a symbol on every watchlist, across many tasks without
generating a row per pair and day. Correlations are then computed in a few large batches, because a symbol's
history is replicated to every batch that needs it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.partitioning import repartition_by_keys
from barflow.scratch import materialize

# Minimum number of overlapping days for a correlation to be reliable enough to report.
MIN_COMMON_DAYS = 50

# Target number of symbols per hash block.
SYMBOLS_PER_BLOCK = 128

# Ensures that even a small symbol universe produces enough tiles to use several cores.
_MIN_BLOCKS = 4

# A batch holds pairs from two bands (hash buckets) of symbols. The band count exceeds the minimum only to limit
# the number of returns per band, so that a batch's histories fit in one task.
_MIN_BANDS, _RETURNS_PER_BAND = 6, 8_000_000

# A band pair with more symbol pairs than this is split into multiple batches.
_PAIRS_PER_BATCH = 500_000

# Target number of blocks per part when splitting a watchlist for the self-join.
BLOCKS_PER_PART = 16

_PAIRS_PER_CHUNK = 64
_PAIR_SCHEMA = "symbol_a string, symbol_b string, n_accounts bigint, n_days bigint, correlation double"


def compute_watchlist_correlations(
    watchlists: DataFrame,
    returns: DataFrame,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Compute the watchlist count and ``return_cc`` correlation for each pair of symbols that share a watchlist."""
    histories = materialize(_build_return_histories(returns, watchlists))
    n_symbols, n_returns = histories.selectExpr(
        "count(*)", "coalesce(sum(size(days)), 0)"
    ).first()
    n_blocks = max(math.ceil(n_symbols / symbols_per_block), _MIN_BLOCKS)
    n_bands = max(math.ceil(n_returns / _RETURNS_PER_BAND), _MIN_BANDS)
    entries = watchlists.join(histories, "symbol", "left_semi")
    with_blocks = entries.selectExpr(
        "*", f"pmod(xxhash64(symbol), {n_blocks}) AS block"
    )
    pairs = assign_batches(materialize(_count_shared_watchlists(with_blocks)), n_bands)

    batch_symbols = pairs.selectExpr(
        "batch AS needed_in", "explode(array(symbol_a, symbol_b)) AS symbol"
    )
    batch_histories = repartition_by_keys(
        batch_symbols.distinct().join(histories, "symbol"), "needed_in"
    ).groupBy("needed_in")
    batches = repartition_by_keys(pairs, "batch").groupBy("batch")
    return batches.cogroup(batch_histories).applyInPandas(
        _correlate_batch, _PAIR_SCHEMA
    )


def assign_batches(
    pairs: DataFrame, n_bands: int = _MIN_BANDS, pairs_per_batch: int = _PAIRS_PER_BATCH
) -> DataFrame:
    """Assign each pair a ``batch``. A symbol spans at most `n_bands` batches unless `pairs_per_batch` splits them."""
    band_exprs = ", ".join(
        f"pmod(xxhash64({symbol_col}), {n_bands})"
        for symbol_col in ("symbol_a", "symbol_b")
    )
    banded = pairs.selectExpr(
        "*", f"least({band_exprs}) * {n_bands} + greatest({band_exprs}) AS bands"
    )
    batch_expr = f"shiftleft(bands, 32) + pmod(hash(symbol_a, symbol_b), ceil(count / {pairs_per_batch})) AS batch"
    return banded.join(
        F.broadcast(banded.groupBy("bands").count()), "bands"
    ).selectExpr(*pairs.columns, batch_expr)


def _build_return_histories(returns: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Collect the returns of each watchlist symbol with enough history into arrays, bounded by the number of days."""
    watchlist_returns = returns.join(
        watchlists.select("symbol").distinct(), "symbol", "left_semi"
    )
    grouped = watchlist_returns.where("return_cc IS NOT NULL").groupBy("symbol")
    collected = grouped.agg(
        F.expr(
            "collect_list(struct(unix_date(bar_date) AS day, return_cc AS value)) AS points"
        )
    )
    eligible = collected.where(f"size(points) >= {MIN_COMMON_DAYS}")
    return eligible.selectExpr(
        "symbol", "points.day AS days", "points.value AS returns"
    )


def build_watchlist_tiles(entries: DataFrame) -> DataFrame:
    """Build one row per account and tile its watchlist covers, with its symbols in each of the tile's two blocks."""
    blocks = entries.groupBy("account_id", "block").agg(
        F.expr("sort_array(collect_set(symbol)) AS symbols")
    )
    with_parts = blocks.selectExpr(
        "*",
        f"ceil(count(*) OVER (PARTITION BY account_id) / {BLOCKS_PER_PART}) AS n_parts",
    )
    replicated = with_parts.selectExpr(
        "account_id",
        "pmod(hash(block), n_parts)",
        "explode(sequence(0, n_parts - 1))",
        "block",
        "symbols",
    )
    join_keys = ["account_id", "part_a", "part_b"]
    tiles = repartition_by_keys(
        replicated.toDF(*join_keys, "block_a", "symbols_a"), *join_keys
    ).join(
        replicated.toDF("account_id", "part_b", "part_a", "block_b", "symbols_b"),
        join_keys,
    )
    return tiles.where(
        "block_a < block_b OR (block_a = block_b AND size(symbols_a) > 1)"
    )


def _count_shared_watchlists(entries: DataFrame) -> DataFrame:
    """Count the accounts whose watchlist contains both symbols of each pair."""
    tile_counts = (
        build_watchlist_tiles(entries)
        .groupBy("block_a", "block_b", "symbols_a", "symbols_b")
        .count()
    )
    exploded = repartition_by_keys(tile_counts, "symbols_a", "symbols_b").selectExpr(
        "* EXCEPT (symbols_a)", "explode(symbols_a) AS one"
    )
    candidate_pairs = exploded.selectExpr(
        "* EXCEPT (symbols_b)", "explode(symbols_b) AS other"
    )
    pairs = candidate_pairs.where("block_a < block_b OR one < other").selectExpr(
        "least(one, other) AS symbol_a", "greatest(one, other) AS symbol_b", "count"
    )
    return pairs.groupBy("symbol_a", "symbol_b").agg(F.sum("count").alias("n_accounts"))


def _correlate_batch(pairs: pd.DataFrame, histories: pd.DataFrame) -> pd.DataFrame:
    """Build a symbol-by-day return matrix for the batch and compute the correlation of each pair in `pairs`."""
    days = np.sort(pd.unique(np.concatenate(histories["days"].tolist())))
    matrix = np.full((len(histories), len(days)), np.nan)
    for row, symbol_days, returns in zip(
        matrix, histories["days"], histories["returns"]
    ):
        row[days.searchsorted(symbol_days)] = returns

    symbols = pd.Index(histories["symbol"])
    idx_a = symbols.get_indexer(pairs["symbol_a"])
    idx_b = symbols.get_indexer(pairs["symbol_b"])
    n_days = np.zeros(len(pairs), np.int64)
    correlation = np.zeros(len(pairs))
    for start in range(0, len(pairs), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        n_days[chunk], correlation[chunk] = _pearson_by_row(
            matrix[idx_a[chunk]], matrix[idx_b[chunk]]
        )
    result = pairs[["symbol_a", "symbol_b", "n_accounts"]].assign(
        n_days=n_days, correlation=correlation
    )
    return result[n_days >= MIN_COMMON_DAYS]


def _pearson_by_row(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise count and Pearson correlation of pairwise-complete values. Constant rows yield NaN."""
    mask = ~(np.isnan(x) | np.isnan(y))
    n = mask.sum(axis=1)
    first_idx = mask.argmax(axis=1)[:, None]
    # Shift each row by one of its own values so that a constant row becomes exactly zero.
    x, y = (
        np.where(mask, arr - np.take_along_axis(arr, first_idx, axis=1), 0.0)
        for arr in (x, y)
    )

    def sum_centered_products(u: np.ndarray, v: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", u, v) - u.sum(axis=1) * v.sum(axis=1) / n

    with np.errstate(divide="ignore", invalid="ignore"):
        return n, sum_centered_products(x, y) / np.sqrt(
            sum_centered_products(x, x) * sum_centered_products(y, y)
        )
