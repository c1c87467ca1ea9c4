"""Pooled model studies: walk-forward validation, hyperparameter tuning, loss curves and a logistic baseline.

A study returns no rows for a training set that is missing either class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.columns import MODEL_FEATURES
from barflow.models.evaluation import score_quality
from barflow.models.pooled import (
    EXAMPLE_COLUMNS,
    Model,
    TrainingSet,
    cached_examples,
    class_counts,
    feature_matrix,
    score,
)
from barflow.models.settings import DEFAULT_SETTINGS, ModelSettings
from barflow.operators.features import (
    drop_incomplete_rows,
    compute_daily_indicators,
    temporal_split,
)
from barflow.scratch import cached, materialize, scope
from barflow.session import create_empty_df, run_concurrently

_WALK_SCHEMA = "symbol string, bar_date date, n_train bigint, target int, prediction int, p_up double"
_TUNING_SCHEMA = """max_depth int, min_leaf int, n_fit bigint, n_validate bigint, accuracy double, auc double,
    is_best boolean"""
_CURVE_SCHEMA = """round_no int, n_train bigint, n_test bigint, train_loss double, test_loss double,
    test_accuracy double, is_best boolean"""
_BASELINE_SCHEMA = "term string, coefficient double, n_train bigint"

# Each running fit keeps its training set and one level's histograms on disk. A second fit uses the first's idle time.
_MAX_CONCURRENT_FORESTS = 2


def walk_forward(
    bars: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each year's bars with a random forest trained only on labels known before that year."""
    label_year = "year(lead(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date)) AS label_year"
    examples = drop_incomplete_rows(
        compute_daily_indicators(bars).selectExpr(*EXAMPLE_COLUMNS, label_year)
    )
    spark = bars.sparkSession
    empty_df = create_empty_df(bars.sparkSession, _WALK_SCHEMA)

    def fit_and_score(year: int) -> DataFrame:
        with scope(spark):
            training_set = TrainingSet.of(
                examples.where(f"label_year < {year}"), settings
            )
            if training_set is None:
                return empty_df
            forest = training_set.fit_forest(settings)
        scored_df = score(examples.where(f"year(bar_date) = {year}"), forest)
        # Materialize the scores immediately so that this year's forest can be released.
        return materialize(
            scored_df.selectExpr(
                "* EXCEPT (label_year)", f"{training_set.size}L AS n_train"
            )
        )

    with cached(examples):
        years = [
            row[0] for row in examples.select(F.year("bar_date")).distinct().collect()
        ]
        jobs_largest_first = (
            partial(fit_and_score, year) for year in sorted(years, reverse=True)
        )
        return reduce(
            DataFrame.unionByName,
            run_concurrently(
                spark, *jobs_largest_first, at_once=_MAX_CONCURRENT_FORESTS
            ),
            empty_df,
        )


def tune_forest(
    features: DataFrame,
    depths: Sequence[int] = (5, 10),
    leaf_sizes: Sequence[int] = (20, 100),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid-search forest hyperparameters, validating on the most recent training rows. The test set is held out."""
    train_df = temporal_split(features).where("is_train").selectExpr(*EXAMPLE_COLUMNS)

    def fit_and_score(
        training_set: TrainingSet, validation_df: DataFrame, depth: int, leaf_size: int
    ) -> DataFrame:
        scored_df = score(
            validation_df,
            training_set.fit_forest(
                replace(settings, forest_depth=depth, min_leaf=leaf_size)
            ),
        )
        return materialize(
            scored_df.withColumns(
                {"max_depth": F.lit(depth), "min_leaf": F.lit(leaf_size)}
            )
        )

    with cached_examples(train_df) as (fit_df, validation_df):
        training_set = TrainingSet.of(fit_df, settings)
        if training_set is None:
            return create_empty_df(features.sparkSession, _TUNING_SCHEMA)
        trials = (
            partial(fit_and_score, training_set, validation_df, *params)
            for params in product(depths, leaf_sizes)
        )
        scored_df = reduce(
            DataFrame.union, run_concurrently(features.sparkSession, *trials)
        )
    metrics_df = score_quality(scored_df, ["max_depth", "min_leaf"]).selectExpr(
        "max_depth",
        "min_leaf",
        f"{training_set.size}L AS n_fit",
        "n_scores AS n_validate",
        "accuracy",
        "auc",
    )
    return _mark_best(metrics_df, least="(-accuracy, max_depth, -min_leaf)")


def loss_curve(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the training log loss, test log loss and test accuracy after each boosting round."""
    with cached_examples(features) as (train_df, test_df):
        with scope(features.sparkSession):
            training_set = TrainingSet.of(train_df, settings)
            if training_set is None:
                return create_empty_df(features.sparkSession, _CURVE_SCHEMA)
            model = training_set.fit_boosting(settings)
        return _losses_by_round(train_df, test_df, model)


def _losses_by_round(
    train_df: DataFrame, test_df: DataFrame, model: Model
) -> DataFrame:
    examples = train_df.withColumn("is_train", F.lit(True)).union(
        test_df.withColumn("is_train", F.lit(False))
    )
    totals_by_round = _staged_totals(examples, model).groupBy("round_no")
    curve_df = totals_by_round.agg(
        F.expr("sum(n) FILTER (WHERE is_train) AS n_train"),
        F.expr("sum(n) FILTER (WHERE NOT is_train) AS n_test"),
        F.expr("sum(loss) FILTER (WHERE is_train) / n_train AS train_loss"),
        F.expr("sum(loss) FILTER (WHERE NOT is_train) / n_test AS test_loss"),
        F.expr("sum(n_right) FILTER (WHERE NOT is_train) / n_test AS test_accuracy"),
    )
    return _mark_best(curve_df, least="(test_loss, round_no)")


def logistic_baseline(features: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression on the training set and return its standardized coefficients.

    The objective is the mean log loss plus `penalty` times their squared L2 norm. The intercept is not regularized.
    """
    train_df = materialize(
        temporal_split(features).where("is_train").select("target", *MODEL_FEATURES)
    )
    counts = class_counts(train_df)
    if len(counts) < 2:
        return create_empty_df(features.sparkSession, _BASELINE_SCHEMA)
    assembled_df = VectorAssembler(
        inputCols=list(MODEL_FEATURES), outputCol="features"
    ).transform(train_df)
    # MLlib penalizes standardized coefficients by regParam / 2, but reports them on the original feature scale.
    model = LogisticRegression(
        labelCol="target", regParam=2 * penalty, tol=1e-7, maxIter=500
    ).fit(assembled_df)
    moments = assembled_df.agg(
        Summarizer.metrics("mean", "std").summary(F.col("features"))
    ).first()[0]
    raw_coefs = model.coefficients.toArray()
    coefficients = [
        *(raw_coefs * moments["std"].toArray()),
        model.intercept + raw_coefs @ moments["mean"].toArray(),
    ]
    terms = pa.table(
        {"term": [*MODEL_FEATURES, "intercept"], "coefficient": coefficients}
    )
    return features.sparkSession.createDataFrame(terms).selectExpr(
        "*", f"{sum(counts.values())}L AS n_train"
    )


def _mark_best(df: DataFrame, least: str) -> DataFrame:
    """Add an ``is_best`` column flagging the row that minimizes the SQL expression `least`."""
    # Materialize first, because floating-point sums can differ when recomputed.
    df = materialize(df)
    return df.withColumn(
        "is_best", F.expr(least) == df.agg(F.expr(f"min({least})")).scalar()
    )


def _staged_totals(examples: DataFrame, model: Model) -> DataFrame:
    """Compute partial sums of loss and correct predictions by train/test split and boosting round, in one pass."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_trees = len(model.trees.roots)
        for batch in batches:
            x = feature_matrix(batch)
            is_up = np.asarray(batch["target"]) == 1
            train_mask = np.asarray(batch["is_train"])
            for is_train in np.unique(train_mask):
                margins = model.trees.leaf_values(
                    x[train_mask == is_train], model.depth
                )
                for prev_margin, margin in pairwise(margins):
                    margin += prev_margin
                labels = is_up[train_mask == is_train]
                neg_sign = np.where(labels, -1.0, 1.0)
                yield pa.record_batch(
                    {
                        "is_train": np.full(n_trees, is_train),
                        "round_no": np.arange(1, n_trees + 1, dtype=np.int32),
                        "n": np.full(n_trees, len(labels)),
                        "loss": [
                            np.log1p(np.exp(neg_sign * margin)).sum()
                            for margin in margins
                        ],
                        "n_right": [
                            np.count_nonzero((margin > 0) == labels)
                            for margin in margins
                        ],
                    }
                )

    input_df = examples.select("is_train", "target", *MODEL_FEATURES)
    return input_df.mapInArrow(
        aggregate_batches,
        "is_train boolean, round_no int, n bigint, loss double, n_right bigint",
    )
