"""Test the operators that must handle a heavily skewed key against brute-force reference implementations."""

import random
from collections import deque
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from barflow.operators import components, fills, holdings, symbol_correlation
from barflow.operators.joins import asof_join, join_salted, lookup
from barflow.operators.series import Series
from barflow.sources import schemas
from tests.builders import MONDAY, make_df
from tests.compare import collect_sorted_tuples


@pytest.fixture(params=["plain", "sliced"])
def either_path(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")


def test_running_aggregates_ignore_duplicates(spark, either_path):
    values = random.Random(1).choices(range(-9, 10), k=100)
    rows = [("hot", ts, value) for ts, value in enumerate(values)] * 2 + [
        ("cold", 0, None),
        ("cold", 5, 3),
    ]
    series = Series.of(
        make_df(spark, "key string, at int, value int", rows), ["key"], ["at"]
    )
    result = series.running(total=(F.sum, "value")).running(peak=(F.max, "total")).rows
    totals = list(accumulate(values))
    expected = [
        ("hot", n + 1, *pair)
        for n, pair in enumerate(zip(totals, accumulate(totals, max)))
    ]
    assert collect_sorted_tuples(result, "key", "row_no", "total", "peak") == [
        ("cold", 1, None, None),
        ("cold", 2, 3, 3),
        *expected,
    ]


def test_window_partitions_are_bounded_by_slice_size_plus_overlap(spark, as_if_large):
    def add_partition_size(df, keys, order):
        return df.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {', '.join(keys)}) AS size"
        )

    same_timestamp_df = spark.range(500).selectExpr("'hot' AS key", "0 AS at", "id")
    sizes = Series.of(same_timestamp_df, ["key"], ["at", "id"]).windowed(
        add_partition_size, preceding=3, following=1
    )
    assert tuple(sizes.agg(F.count("*"), F.max("size")).first()) == (500, 7 + 3 + 1)


def test_only_skewed_keys_are_sliced(spark, as_if_large):
    series = Series.of(
        spark.range(200).selectExpr("IF(id < 50, -1, id % 30) AS key", "id"),
        ["key"],
        ["id"],
    )
    assert (series.long.count(), series.short.count(), series.short.inputFiles()) == (
        50,
        150,
        [],
    )


def test_candidate_quotes_keep_only_last_trade_of_time_buckets_without_fills(spark):
    trades = [
        (n, "A", MONDAY + timedelta(seconds=10 * n), MONDAY, 1.0 + n, 1)
        for n in range(900)
    ]
    submit_times = [
        MONDAY + timedelta(seconds=seconds) for seconds in (-1, 1805, 1810, 99_000)
    ]
    fill = {"account_id": 1, "symbol": "A", "side": "buy", "filled_avg_price": "1"}
    rows = [
        {**fill, "order_id": n, "submitted_at": ts} for n, ts in enumerate(submit_times)
    ]
    orders_df = make_df(spark, schemas.BROKER_ORDERS, rows)
    trades_df = make_df(spark, schemas.MARKET_TRADES, trades * 2)
    assert fills._get_candidate_quotes(trades_df, orders_df).count() == 90 + 9
    assert collect_sorted_tuples(
        fills.compute_slippage(orders_df, trades_df), "order_id", "trade_id"
    ) == list(enumerate([None, 180, 181, 899]))


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark, either_path):
    rng = random.Random(2)
    right_rows = [(rng.choice("aab"), rng.randrange(5, 30), n) for n in range(60)]
    left_rows = [(n, rng.choice("abc"), rng.randrange(35)) for n in range(80)]
    joined_df = asof_join(
        make_df(spark, "probe int, key string, asked int", left_rows),
        make_df(spark, "key string, at int, mark int", right_rows * 2),
        ["key"],
        "asked",
        ["at", "mark"],
    )
    expected = [
        (
            n,
            *max(
                (row[1:] for row in right_rows if row[0] == key and row[1] <= as_of),
                default=(None, None),
            ),
        )
        for n, key, as_of in left_rows
    ]
    assert collect_sorted_tuples(joined_df, "probe", "at", "mark") == expected


def test_lookup_distributes_hot_key_without_changing_join_result(spark, as_if_large):
    df = spark.range(400).selectExpr("id", "IF(id = 0, 'other', 'hot') AS key")
    joined_df = lookup(
        df, make_df(spark, "key string, value int", [("hot", 1)]), ["key"], "id"
    )
    with_partition_id = joined_df.withColumn("task", F.spark_partition_id())
    assert tuple(
        with_partition_id.selectExpr(
            "count(*)", "sum(value)", "count(DISTINCT task)"
        ).first()
    ) == (400, 399, 4)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, monkeypatch
):
    # Pin the default parallelism because the join uses at least one task per core.
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    trades_df = spark.range(6).selectExpr("id % 2 AS key", "id AS trade")
    joined_df = join_salted(
        spark.range(400).selectExpr("id", "0L AS key"), trades_df, ["key"], "id"
    )
    with_partition_id = joined_df.withColumn("task", F.spark_partition_id())
    counts = with_partition_id.selectExpr(
        "count(*)", "count(DISTINCT id, trade)", "count(DISTINCT task)"
    )
    assert tuple(counts.first()) == (1200, 1200, 4)


def test_large_watchlist_yields_all_block_pairs_across_partitions(spark, as_if_large):
    watchlist_df = spark.range(200).selectExpr(
        "1L AS account_id", "string(id) AS symbol", "id % 100 AS block"
    )
    tiles_df = symbol_correlation.build_watchlist_tiles(watchlist_df).withColumn(
        "task", F.spark_partition_id()
    )
    counts = tiles_df.selectExpr(
        "count(*)", "count(DISTINCT block_a, block_b)", "count(DISTINCT task)"
    )
    assert tuple(counts.first()) == (5050, 5050, 4)


def test_huge_fills_are_retained_without_corrupting_small_fills(spark):
    huge_value = str(10**22)
    fill_history = [
        ("A", "buy", "10", "2"),
        ("A", "sell", huge_value, "3"),
        ("A", "buy", "0.5", "4"),
        ("A", "sell", "1", "6"),
        ("B", "buy", huge_value, huge_value),
        ("B", "sell", huge_value, f"2{huge_value[1:]}"),
    ]
    columns = ("symbol", "side", "filled_qty", "filled_avg_price")
    rows = [
        dict(zip(columns, fill), order_id=n, account_id=1, submitted_at=MONDAY)
        for n, fill in enumerate(fill_history)
    ]
    orders_df = make_df(spark, schemas.BROKER_ORDERS, rows)
    expected = [(1, 10, 1e22, 10), (3, 0.5, 0.5, 1), (5, 1e22, 0, 1e44)]
    sales = collect_sorted_tuples(
        fills.compute_fifo_realized_profit(orders_df),
        "order_id",
        "matched_qty",
        "unmatched_qty",
        "profit",
    )
    assert sales == [pytest.approx(sale) for sale in expected]
    mismatches_df = fills.find_position_mismatches(
        orders_df, make_df(spark, schemas.OPEN_POSITIONS, [])
    )
    assert collect_sorted_tuples(mismatches_df, "symbol", "filled_net") == [
        ("A", pytest.approx(-1e22))
    ]


def test_realized_profit_matches_reference_fifo_queue(spark, either_path):
    rng = random.Random(3)
    orders, expected, lots = [], [], deque()
    for order_id in range(150):
        side = rng.choice(["buy", "sell"])
        qty = rng.choice(["0.1", "0.2", "0.3", "2"])
        price = rng.randrange(1, 99)
        fill = {
            "order_id": order_id,
            "side": side,
            "filled_qty": qty,
            "filled_avg_price": str(price),
        }
        orders.append({**fill, "account_id": 1, "symbol": "A", "submitted_at": MONDAY})
        qty_tenths = int(Fraction(qty) * 10)
        if side == "buy":
            lots.extend([(order_id, price)] * qty_tenths)
        else:
            sold_lots = [lots.popleft() for _ in range(min(qty_tenths, len(lots)))]
            cost = pytest.approx(sum(lot[1] for lot in sold_lots) / 10)
            expected.append(
                (
                    order_id,
                    len(sold_lots) / 10,
                    cost,
                    sold_lots[0][0] if sold_lots else None,
                )
            )
    result = fills.compute_fifo_realized_profit(
        make_df(spark, schemas.BROKER_ORDERS, orders)
    )
    assert (
        collect_sorted_tuples(
            result, "order_id", "matched_qty", "cost", "first_buy_order_id"
        )
        == expected
    )


def test_multilevel_exit_trigger_search_matches_linear_scan(spark):
    rng = random.Random(4)
    prices = list(accumulate((rng.gauss(0, 0.4) for _ in range(300)), initial=100.0))
    trades = [
        (n, "A", MONDAY + timedelta(seconds=n // 3), MONDAY, price, 1)
        for n, price in enumerate(prices)
    ]
    positions, expected = [], []
    for account_id in range(120):
        entry_price, opened_at = round(rng.choice(prices), 2), MONDAY + timedelta(
            seconds=rng.randrange(-3, 103)
        )
        positions.append(
            (account_id, "A", "1", str(entry_price), None, None, None, opened_at)
        )
        trigger_ids = [
            trade[0]
            for trade in trades
            if trade[2] > opened_at and not -0.02 < trade[4] / entry_price - 1 < 0.05
        ]
        expected += [(account_id, trade_id) for trade_id in trigger_ids[:1]]
    alerts_df = holdings.find_first_exit_triggers(
        make_df(spark, schemas.OPEN_POSITIONS, positions),
        make_df(spark, schemas.MARKET_TRADES, trades),
        block_size=5,
    )
    assert 0 < len(expected) < len(positions)
    assert collect_sorted_tuples(alerts_df, "account_id", "trade_id") == expected


def test_connected_components_on_shuffled_chain_clique_and_star(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((a, b) for a in range(200, 206) for b in range(200, a)),
    ]
    edges += [(399, leaf) for leaf in range(300, 330)]
    edges_df = make_df(
        spark, "node int, peer int", [(max(edge), min(edge)) for edge in edges]
    )
    nodes = sorted({node for edge in edges for node in edge if node % 100})
    assert collect_sorted_tuples(components.connected_components(edges_df)) == [
        (node, node // 100 * 100) for node in nodes
    ]


def test_assign_batches_bounds_symbol_replication_and_batch_size(spark):
    pairs_df = spark.range(40_000).selectExpr(
        "string(id % 20) AS symbol_a", "string(20 + id DIV 20) AS symbol_b"
    )
    batch_symbols_df = symbol_correlation.assign_batches(pairs_df, 6).selectExpr(
        "batch", "explode(array(symbol_a, symbol_b)) AS symbol"
    )
    assert (
        batch_symbols_df.distinct()
        .groupBy("symbol")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 6
    )
    batch_sizes = [
        size
        for _, size in symbol_correlation.assign_batches(pairs_df, 6, 500)
        .groupBy("batch")
        .count()
        .collect()
    ]
    assert sum(batch_sizes) == 40_000 and max(batch_sizes) < 600
