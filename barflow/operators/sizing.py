"""Position sizing: compute the dollar amount and whole-share quantity of each buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.arithmetic import whole_shares
from barflow.functions.parsing import plain_decimal
from barflow.functions.trading import size_pct
from barflow.operators.joins import lookup
from barflow.operators.signals import ACCOUNT_SYMBOL_KEY

# Default quantity to buy, at price 0, when a symbol has no valid quote. Pass 0 to skip these buys.
FALLBACK_SHARES = 1

# Appending to an array copies it, so long arrays of buys are folded in blocks of this size.
_BUYS_PER_BLOCK = 128


def get_accounts_with_valid_cash(accounts: DataFrame) -> DataFrame:
    """Parse each account's cash as a number, dropping accounts where it is unparseable."""
    return accounts.select("account_id", plain_decimal("cash").alias("cash")).where(
        "cash IS NOT NULL"
    )


def with_quotes(signals: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``size_pct`` and the symbol's ``price`` to each signal. Missing, null or NaN prices default to 0."""
    quoted = lookup(signals, prices.select("symbol", "price"), ["symbol"], "account_id")
    price = F.expr("IF(price != 0 AND NOT isnan(price), price, 0)")
    return quoted.withColumns({"price": price, "size_pct": size_pct("confidence")})


def size_buys_independently(
    signals: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    fallback_shares: int = FALLBACK_SHARES,
) -> DataFrame:
    """Size each BUY signal against the account's full cash balance, ignoring its other buys."""
    buys = with_quotes(signals.where("trade_signal = 'BUY'"), prices).join(
        get_accounts_with_valid_cash(accounts), "account_id"
    )
    budgeted = buys.selectExpr(
        "*", "cash * (size_pct / 100) AS dollars", "price = 0 AS quote_missing"
    )
    qty = F.when(F.col("quote_missing"), fallback_shares).otherwise(
        whole_shares("dollars", "price")
    )
    return budgeted.select(
        *ACCOUNT_SYMBOL_KEY,
        "confidence",
        "size_pct",
        "dollars",
        "price",
        qty.alias("qty"),
        "quote_missing",
    )


def size_buys_sequentially(
    df: DataFrame, fallback_shares: int = FALLBACK_SHARES
) -> DataFrame:
    """Add ``dollars`` and ``shares`` to rows flagged ``is_sized``, sizing each against the remaining cash.

    Rounding to whole shares makes each buy depend on the previous one, which a window function cannot express.
    Instead, collect each account's rows (at most one per symbol) and fold over its buys in ``list_rank`` order.
    """

    def compute_budget(buy: Column, cash: Column) -> Column:
        return cash * (buy["size_pct"] / 100)

    def compute_shares(buy: Column, cash: Column) -> Column:
        return F.when(buy["price"] == 0, fallback_shares).otherwise(
            whole_shares(compute_budget(buy, cash), buy["price"])
        )

    def apply_buy(balances: Column, buy: Column) -> Column:
        cash = F.element_at(balances, -1)
        qty = compute_shares(buy, cash)
        return F.array_append(
            balances, F.when(qty > 0, cash - qty * buy["price"]).otherwise(cash)
        )

    def apply_block(blocks: Column, start: Column) -> Column:
        opening_balance = F.slice(F.element_at(blocks, -1), -1, 1)
        return F.array_append(
            blocks,
            F.aggregate(
                F.slice("buys", start, _BUYS_PER_BLOCK), opening_balance, apply_buy
            ),
        )

    row_struct = F.struct(
        "list_rank", *(name for name in df.columns if name != "list_rank")
    )
    accounts = df.groupBy("account_id").agg(
        F.first("cash").alias("cash"),
        F.sort_array(F.collect_list(F.when(F.col("is_sized"), row_struct))).alias(
            "buys"
        ),
        F.collect_list(F.when(~F.col("is_sized"), row_struct)).alias("others"),
    )
    block_starts = F.sequence(F.lit(1), F.size("buys") + 1, F.lit(_BUYS_PER_BLOCK))
    blocks = F.aggregate(block_starts, F.array(F.array("cash")), apply_block)
    cash_before = F.flatten(
        F.transform(blocks, lambda balances: F.slice(balances, 1, F.size(balances) - 1))
    )
    exploded = accounts.select(
        F.inline(F.arrays_zip(F.concat("buys", "others"), cash_before)).alias(
            "row", "cash_left"
        )
    )
    buy, cash = F.col("row"), F.col("cash_left")
    return exploded.select(
        "row.*",
        compute_budget(buy, cash).alias("dollars"),
        F.when(buy["is_sized"], compute_shares(buy, cash)).alias("shares"),
    )
