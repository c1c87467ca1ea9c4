"""Exponentially weighted moving averages (EWMA) computed with window sums.

With decay ``d``, the weighted sum at row ``i`` is ``d^i * sum(x_k * d^-k)``. This is a running sum, but
``d^-k`` overflows after a few thousand rows, so the series is split into blocks. Each block resets the
exponent and carries over the final sum of the previous block. Blocks are long enough that the weight of any
older row is below double precision.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

_NEGLIGIBLE_WEIGHT = 1e-24
_LARGEST_POWER = 1e200


def _decay_factor(span: int) -> float:
    return 1 - 2 / (span + 1)


def lookback_rows(span: int) -> int:
    """Return the number of rows after which a value's weight is negligible in an EWMA with this span."""
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(_decay_factor(span)))


def with_blocks(df: DataFrame, row_no_col: str, block_size: int) -> DataFrame:
    """Add the block columns required by `with_ewma`. `row_no_col` is the 1-based row number in each series."""
    return df.selectExpr(
        "*",
        f"({row_no_col} - 1) div {block_size} AS ewma_block",
        f"({row_no_col} - 1) % {block_size} + 1 AS ewma_step",
    )


def with_ewma(
    df: DataFrame,
    keys: Sequence[str],
    block_size: int,
    ewma_specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add EWMA columns specified as ``{name: (column, span)}``. The value ``k`` rows back has weight ``d^k``.

    Input columns must not contain nulls. All calls on the same blocks share one sort and need no shuffle if
    `df` is already partitioned by `keys`.
    """
    for _, span in ewma_specs.values():
        if (
            not lookback_rows(span)
            <= block_size
            <= math.log(_LARGEST_POWER, 1 / _decay_factor(span))
        ):
            raise ValueError(
                f"blocks of {block_size} rows do not suit span {span}; see memory_rows"
            )

    partition_cols = ", ".join(keys)
    block_window = f"OVER (PARTITION BY {partition_cols}, ewma_block ORDER BY ewma_step ROWS UNBOUNDED PRECEDING)"
    preceding_window = f"""OVER (PARTITION BY {partition_cols} ORDER BY ewma_block, ewma_step
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    sum_exprs, carry_exprs, mean_exprs = [], [], []
    for name, (column, span) in ewma_specs.items():
        decay = f"{_decay_factor(span)!r}D"
        power = f"pow({decay}, ewma_step)"
        sum_exprs.append(f"sum({column} / {power}) {block_window} AS {name}_sum")
        block_final_sum = f"IF(ewma_step = {block_size}, {name}_sum * pow({decay}, {block_size}), NULL)"
        carry_exprs.append(
            f"last({block_final_sum}, true) {preceding_window} AS {name}_carry"
        )
        total_weight = f"(1 - IF(ewma_block = 0, {power}, 0)) / (1 - {decay})"
        mean_exprs.append(
            f"({name}_sum + coalesce({name}_carry, 0)) * {power} / ({total_weight}) AS {name}"
        )
    temp_cols = ", ".join(f"{name}_sum, {name}_carry" for name in ewma_specs)
    return (
        df.selectExpr("*", *sum_exprs)
        .selectExpr("*", *carry_exprs)
        .selectExpr(f"* EXCEPT ({temp_cols})", *mean_exprs)
    )
