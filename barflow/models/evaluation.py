"""Evaluate model scores against realised price moves.

The functions take rows with ``algo``, ``prediction``, ``p_up`` and ``target``, so they work on both holdout scores
from new models and published scores from deployed ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.trading import size_pct
from barflow.operators.indicators import with_returns
from barflow.operators.series import Series
from barflow.scratch import materialize


def with_next_bar_returns(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each score to its symbol's next-bar return, dropping scores that have no next bar yet."""
    labels = with_returns(bars).select("symbol", "bar_date", "next_return", "target")
    joined = scores.join(
        labels.where("next_return IS NOT NULL"), ["symbol", "bar_date"]
    )
    return joined.selectExpr("*", "prediction = target AS is_correct")


def compare_algorithms(scores: DataFrame) -> DataFrame:
    """Compare ``rf`` and ``gb`` accuracy per symbol on the days that both scored. Ties go to ``rf``."""
    daily_results = scores.groupBy("symbol", "bar_date").agg(
        F.expr("max(prediction = target) FILTER (WHERE algo = 'rf') AS rf_right"),
        F.expr("max(prediction = target) FILTER (WHERE algo = 'gb') AS gb_right"),
    )
    by_symbol = daily_results.dropna().groupBy("symbol")
    accuracies = by_symbol.agg(
        F.expr("count(*) AS n_days"),
        F.expr("count_if(rf_right) / count(*) AS rf_accuracy"),
        F.expr("count_if(gb_right) / count(*) AS gb_accuracy"),
    )
    return accuracies.selectExpr(
        "*",
        "IF(gb_accuracy > rf_accuracy, 'gb', 'rf') AS best_algo",
        "greatest(rf_accuracy, gb_accuracy) AS best_accuracy",
    )


def class_report(scores: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 (0 if undefined) per symbol, algorithm and class, plus macro and weighted averages."""
    classes = {"DOWN": 0, "UP": 1}
    metrics = ("precision_score", "recall_score", "f1_score")

    def build_class_sql(name: str, label: int) -> str:
        true_positives = f"count_if(target = {label} AND prediction = {label})"
        predicted = f"count_if(prediction = {label})"
        support = f"count_if(target = {label})"
        return f"""struct('{name}' AS report_line,
            zeroifnull(try_divide({true_positives}, {predicted})) AS precision_score,
            zeroifnull(try_divide({true_positives}, {support})) AS recall_score,
            zeroifnull(try_divide(2 * {true_positives}, {predicted} + {support})) AS f1_score,
            {support} AS support) AS {name}"""

    def build_average_sql(name: str, weight_template: str) -> str:
        down_weight, up_weight = (
            weight_template.format(class_name) for class_name in classes
        )
        means = (
            f"(DOWN.{metric} * {down_weight} + UP.{metric} * {up_weight}) / ({down_weight} + {up_weight}) AS {metric}"
            for metric in metrics
        )
        return f"struct('{name}' AS report_line, {', '.join(means)}, DOWN.support + UP.support AS support)"

    class_metrics = scores.groupBy("symbol", "algo").agg(
        *(F.expr(build_class_sql(name, label)) for name, label in classes.items()),
        F.expr("count_if(prediction = target) / count(*) AS accuracy"),
    )
    report_lines = [
        *classes,
        build_average_sql("macro avg", "1"),
        build_average_sql("weighted avg", "{}.support"),
    ]
    return class_metrics.selectExpr(
        "symbol", "algo", f"inline(array({', '.join(report_lines)}))", "accuracy"
    )


def score_quality(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, positive rate, accuracy, Brier score and exact ROC AUC per group.

    AUC is the fraction of (up, down) pairs that ``p_up`` ranks correctly. It is computed from a cumulative count
    of the negatives below each distinct probability, which avoids generating the pairs.
    """
    counts_by_score = scores.groupBy(*group_cols, "p_up").agg(
        F.expr("count_if(target = 1) AS ups"),
        F.expr("count_if(target = 0) AS downs"),
        F.expr("count_if(prediction = target) AS n_right"),
    )
    cumulative_counts = (
        Series.of(materialize(counts_by_score), group_cols, ["p_up"])
        .running(downs_so_far=(F.sum, "downs"))
        .rows
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.expr("sum(ups + downs) AS n_scores"),
        F.expr("sum(ups) / sum(ups + downs) AS up_rate"),
        F.expr("sum(n_right) / sum(ups + downs) AS accuracy"),
        F.expr(
            "sum(ups * (1 - p_up) * (1 - p_up) + downs * p_up * p_up) / sum(ups + downs) AS brier"
        ),
        F.expr(
            "try_divide(sum(ups * (downs_so_far - downs / 2)), double(sum(ups)) * sum(downs)) AS auc"
        ),
    )


def tier_outcomes(scores: DataFrame) -> DataFrame:
    """Compute the hit rate and mean next-bar return per algorithm and position size."""
    return scores.groupBy("algo", size_pct("p_up").alias("size_pct")).agg(
        F.expr("count(*) AS n_scores"),
        F.expr("count(DISTINCT symbol) AS n_symbols"),
        F.expr("avg(p_up) AS mean_p_up"),
        F.expr("avg(target) AS hit_rate"),
        F.expr("avg(next_return) AS mean_next_return"),
    )


def threshold_sweep(
    scores: DataFrame, min_pct: int = 50, max_pct: int = 90
) -> DataFrame:
    """Compute buy counts and outcomes at each whole-percent confidence threshold.

    Scores are pre-aggregated by the highest threshold they meet, so only the aggregates are exploded.
    """
    max_threshold_sql = "rint(p_up * 100) - IF(p_up >= rint(p_up * 100) / 100, 0, 1)"
    buckets = scores.groupBy(
        "algo", F.expr(f"IF(prediction = 1, {max_threshold_sql}, -1) AS passed_pct")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(target) AS ups"),
        F.expr("sum(next_return) AS returns"),
    )
    exploded = buckets.selectExpr(
        "*", f"explode(sequence({min_pct}, {max_pct})) AS threshold_pct"
    )
    totals = exploded.groupBy("algo", "threshold_pct").agg(
        F.expr("sum(IF(passed_pct >= threshold_pct, n, 0)) AS n_buys"),
        F.expr("sum(IF(passed_pct >= threshold_pct, ups, 0)) AS n_hits"),
        F.expr("sum(IF(passed_pct >= threshold_pct, returns, 0)) AS returns"),
        F.expr("sum(ups) AS ups"),
    )
    return totals.selectExpr(
        "* EXCEPT (returns, ups)",
        "try_divide(n_hits, n_buys) AS hit_rate",
        "try_divide(n_hits, ups) AS recall_score",
        "try_divide(returns, n_buys) AS mean_next_return",
    )
