"""Order fill analytics: slippage, realized profit, and reconciliation against the log and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.parsing import leading_date, plain_decimal, positive_decimal
from barflow.functions.times import seconds_between
from barflow.operators.joins import asof_join
from barflow.operators.series import Series
from barflow.operators.signals import ACCOUNT_SYMBOL_KEY
from barflow.operators.trades import TRADE_ORDER, filter_valid_trades
from barflow.operators.versions import get_latest_records
from barflow.scratch import materialize

# Sum quantities and costs as decimals so that any number of fractional lots net out exactly.
_DECIMAL_TYPE = "decimal(36, 15)"

# A position whose fills have more integer digits than this is scaled down by a power of ten, so that even ten
# billion fills can be summed without overflowing the decimal type.
_MAX_DIGITS = 11

# Width of the time buckets used to downsample trades before the as-of join with fills.
_QUOTE_BUCKET_MINUTES = 15

# Maximum difference, in shares, at which a position still reconciles with its fills.
QTY_TOLERANCE = 0.000001


def compute_slippage(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each fill's slippage against the last valid trade as of submission. Positive slippage is a cost."""
    fills = orders.where("side IN ('buy', 'sell')").select(
        "order_id",
        *ACCOUNT_SYMBOL_KEY,
        "side",
        positive_decimal("filled_avg_price").alias("fill_price"),
        "submitted_at",
    )
    fills = fills.where("fill_price IS NOT NULL")
    fills_with_quotes = asof_join(
        fills,
        _get_candidate_quotes(feed, fills),
        ["symbol"],
        "submitted_at",
        TRADE_ORDER,
    )
    return fills_with_quotes.withColumn(
        "age", seconds_between("traded_at", "submitted_at")
    ).selectExpr(
        "order_id",
        *ACCOUNT_SYMBOL_KEY,
        "side",
        "fill_price",
        "trade_id",
        "price AS market_price",
        "double(age) AS quote_age_seconds",
        "(fill_price / price - 1) * IF(side = 'sell', -10000, 10000) AS slippage_bps",
    )


def _get_candidate_quotes(feed: DataFrame, fills: DataFrame) -> DataFrame:
    """Downsample valid trades per symbol and time bucket: keep all if it has a fill, otherwise only the latest."""

    def bucket_sql(time_col: str) -> str:
        minutes = (
            f"timestampdiff(MINUTE, TIMESTAMP_NTZ '2000-01-01 00:00:00', {time_col})"
        )
        return f"{minutes} DIV {_QUOTE_BUCKET_MINUTES} AS bucket"

    fill_buckets = materialize(
        fills.selectExpr(
            "symbol", bucket_sql("submitted_at"), "true AS is_asked"
        ).distinct()
    )
    trades = filter_valid_trades(feed).selectExpr(
        "* EXCEPT (shares)", bucket_sql("traded_at")
    )
    trades = trades.join(fill_buckets, ["symbol", "bucket"], "left")
    with_dedup_key = trades.selectExpr(
        "* EXCEPT (is_asked)", "IF(is_asked, trade_id, NULL) AS apart"
    )
    return materialize(
        get_latest_records(
            with_dedup_key, ["symbol", "bucket", "apart"], TRADE_ORDER
        ).drop("bucket", "apart")
    )


def compute_fifo_realized_profit(orders: DataFrame) -> DataFrame:
    """Compute the realized profit of each sale by matching it to earlier buy lots in FIFO order.

    Each sale consumes a contiguous range of the position's cumulative bought quantity. Running sums give that
    range, and the cost basis is the difference in cumulative cost between its endpoints. Two as-of lookups
    per sale therefore replace the usual lot queue, regardless of how many lots the sale spans.

    Large fills cannot overflow: sums keep 26 digits relative to the position's largest fill, or 15 decimal places.
    """
    ledger = materialize(_build_share_ledger(orders))
    lots = ledger.where("side = 'buy'").selectExpr(
        *ACCOUNT_SYMBOL_KEY,
        "bought - qty AS lot_start",
        "order_id AS lot_order_id",
        "price AS lot_price",
        "spent - amount AS spent_before",
    )
    sale_endpoints = ledger.where("side = 'sell'").selectExpr(
        *ACCOUNT_SYMBOL_KEY,
        "order_id",
        "qty",
        "price",
        "matched",
        "qty_unit",
        "price_unit",
        "inline(array(struct(true AS is_start, used - matched AS place), struct(false AS is_start, used AS place)))",
    )
    endpoint_lots = asof_join(
        sale_endpoints, lots, ACCOUNT_SYMBOL_KEY, "place", ["lot_start"]
    )
    sales = endpoint_lots.groupBy(
        "order_id",
        *ACCOUNT_SYMBOL_KEY,
        "qty",
        "price",
        "matched",
        "qty_unit",
        "price_unit",
    ).agg(
        F.expr("double(sum(IF(is_start, -spent_before, spent_before))) AS whole_lots"),
        F.expr(
            "sum(IF(is_start, -1, 1) * double(place - lot_start) * lot_price) AS part_lots"
        ),
        F.expr("max(lot_order_id) FILTER (WHERE is_start) AS first_lot"),
    )
    return sales.selectExpr(
        "order_id",
        *ACCOUNT_SYMBOL_KEY,
        _unscale_sql("matched", "qty_unit") + " AS matched_qty",
        _unscale_sql("qty - matched", "qty_unit") + " AS unmatched_qty",
        _unscale_sql(
            "IF(matched > 0, whole_lots + part_lots, 0)", "qty_unit + price_unit"
        )
        + " AS cost",
        _unscale_sql("double(matched) * price", "qty_unit + price_unit")
        + " AS proceeds",
        "proceeds - cost AS profit",
        "IF(matched > 0, first_lot, NULL) AS first_buy_order_id",
    )


def _build_share_ledger(orders: DataFrame) -> DataFrame:
    """Return each fill with running totals of shares ``bought``, dollars ``spent`` and shares ``used`` by sales.

    Oversold shares are never matched to later buys. Their total is the largest deficit so far in the running
    balance of buys minus sales, so the quantity available to a sale is that balance minus its running minimum.
    """
    is_fill = (
        positive_decimal("filled_qty").isNotNull()
        & positive_decimal("filled_avg_price").isNotNull()
    )
    scaled_fills = _with_scale_exponents(
        orders.where("side IN ('buy', 'sell')").where(is_fill)
    ).selectExpr(
        *ACCOUNT_SYMBOL_KEY,
        "submitted_at",
        "order_id",
        "side",
        "qty_unit",
        "price_unit",
        "qty",
        "try_cast(filled_avg_price || 'E-' || price_unit AS double) AS price",
    )
    fills = scaled_fills.selectExpr(
        "*", f"CAST(qty * price AS {_DECIMAL_TYPE}) AS amount"
    )
    running_totals = Series.of(
        fills, ACCOUNT_SYMBOL_KEY, ["submitted_at", "order_id"]
    ).running(
        bought=(F.sum, F.expr("IF(side = 'buy', qty, 0)")),
        spent=(F.sum, F.expr("IF(side = 'buy', amount, 0)")),
        held=(F.sum, F.expr("IF(side = 'buy', qty, -qty)")),
    )
    prior_balance = f"CAST(held AS {_DECIMAL_TYPE}) - IF(side = 'buy', qty, -qty)"
    ledger = running_totals.running(lowest_before=(F.min, F.expr(prior_balance))).rows
    decimal_ledger = ledger.withColumns(
        {name: F.col(name).cast(_DECIMAL_TYPE) for name in ("bought", "spent", "held")}
    )
    return decimal_ledger.selectExpr(
        "*",
        f"CAST({prior_balance} - lowest_before AS {_DECIMAL_TYPE}) AS available",
        "least(qty, available) AS matched",
        f"CAST(bought - available + matched AS {_DECIMAL_TYPE}) AS used",
    ).drop("submitted_at", "row_no", "held", "lowest_before", "available")


def _with_scale_exponents(orders: DataFrame) -> DataFrame:
    """Add each position's base-10 scale exponents and replace ``qty`` with the scaled decimal filled quantity.

    Both exponents are 0 unless the position has an oversized fill, so only those fills are aggregated.
    """

    def count_integer_digits(column: str) -> Column:
        return F.length(F.regexp_extract(column, "^-?0*([0-9]*)", 1))

    excess_qty_digits = count_integer_digits("filled_qty") - _MAX_DIGITS
    excess_amount_digits = excess_qty_digits + F.coalesce(
        count_integer_digits("filled_avg_price"), F.lit(0)
    )
    qty_exponent = F.greatest(F.max(excess_qty_digits), F.lit(0))
    exponents = (
        orders.where(excess_amount_digits > 0)
        .groupBy(*ACCOUNT_SYMBOL_KEY)
        .agg(
            qty_exponent.alias("qty_unit"),
            (F.max(excess_amount_digits) - qty_exponent).alias("price_unit"),
        )
    )
    joined = orders.join(materialize(exponents), ACCOUNT_SYMBOL_KEY, "left").fillna(
        0, ["qty_unit", "price_unit"]
    )
    return joined.selectExpr(
        "* EXCEPT (qty)",
        f"try_cast(filled_qty || 'E-' || qty_unit AS {_DECIMAL_TYPE}) AS qty",
    )


def _unscale_sql(amount: str, exponent: str) -> str:
    return f"IF({amount} = 0, 0D, double({amount}) * pow(10, {exponent}))"


def find_position_mismatches(orders: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the positions whose quantity does not match the account's net filled quantity."""
    fills = _with_scale_exponents(
        orders.where("side IN ('buy', 'sell')").where(
            plain_decimal("filled_qty").isNotNull()
        )
    )
    net_qty_sql = _unscale_sql("sum(IF(side = 'buy', qty, -qty))", "max(qty_unit)")
    net_fills = fills.groupBy(*ACCOUNT_SYMBOL_KEY).agg(F.expr(net_qty_sql).alias("net"))
    holdings = positions.select(
        *ACCOUNT_SYMBOL_KEY,
        plain_decimal("qty").alias("qty"),
        F.lit(True).alias("is_held"),
    )
    comparison = net_fills.join(holdings, ACCOUNT_SYMBOL_KEY, "full").selectExpr(
        *ACCOUNT_SYMBOL_KEY,
        "coalesce(net, 0) AS filled_net",
        "IF(is_held, qty, 0) AS held_qty",
        "held_qty - filled_net AS difference",
        """CASE WHEN held_qty IS NULL THEN 'unreadable' WHEN is_held THEN 'qty_differs'
                ELSE 'no_position' END AS finding""",
    )
    return comparison.where(f"difference IS NULL OR abs(difference) > {QTY_TOLERANCE}D")


def find_order_count_mismatches(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Return mismatches between logged and broker order counts by account, date, symbol and side."""
    group_keys = ["account_id", "trade_date", "symbol", "side"]
    log_entries = log.select(
        "run_id",
        "account_id",
        leading_date("run_time").alias("trade_date"),
        F.expr(
            """transform(trades, it -> struct(it.ticker AS symbol,
                      CASE WHEN startswith(it.action_text, 'BUY') THEN 'buy'
                           WHEN startswith(it.action_text, 'SELL') THEN 'sell' END AS side)) AS sides"""
        ),
    ).selectExpr("* EXCEPT (sides)", "posexplode(sides) AS (place, entry)")
    logged_orders = (
        log_entries.selectExpr("* EXCEPT (entry)", "entry.*").dropna().distinct()
    )
    broker_orders = orders.withColumn("trade_date", F.col("submitted_at").cast("date"))
    combined = logged_orders.selectExpr(*group_keys, "true AS is_logged").union(
        broker_orders.selectExpr(*group_keys, "false AS is_logged")
    )
    counts = combined.groupBy(*group_keys).agg(
        F.expr("count_if(is_logged) AS n_logged"),
        F.expr("count_if(NOT is_logged) AS n_broker"),
    )
    return counts.where("n_logged != n_broker").selectExpr(
        "*", "IF(n_logged > n_broker, 'missing_at_broker', 'not_logged') AS finding"
    )
