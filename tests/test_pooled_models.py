from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.columns import MODEL_FEATURES
from barflow.jobs import scoring, training
from barflow.models import evaluation, pooled, studies
from barflow.operators.features import feature_table, temporal_split
from barflow.plans import models as queries
from barflow.scratch import ensure_checkpoint_dir, materialize
from barflow.session import run_concurrently
from barflow.sources.inputs import read_clean_bars
from tests.builders import (
    SMALL_MODEL_SETTINGS,
    make_bars_df,
    stop,
    make_trending_closes,
)
from tests.compare import (
    assert_same_rows,
    read_parquet_column_names,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def features(spark):
    return materialize(
        feature_table(
            make_bars_df(
                spark, a=make_trending_closes(700, 1), b=make_trending_closes(300, 2)
            )
        )
    )


def test_pooled_models_train_reload_and_match_final_loss_curve_metrics(
    features, warehouse
):
    scores = training.train_pooled(features, warehouse, SMALL_MODEL_SETTINGS)
    assert all(
        row["auc"] > 0.7 for row in evaluation.score_quality(scores, ["algo"]).collect()
    )
    assert scores.where("chosen").count() * 2 == scores.count()
    reloaded_models, _ = scoring.load_pooled(warehouse)
    assert_same_rows(
        pooled.score_both(pooled.split_examples(features)[1], reloaded_models),
        scores.drop("chosen"),
    )

    curve = (
        studies.loss_curve(features, SMALL_MODEL_SETTINGS)
        .orderBy("round_no")
        .toPandas()
    )
    boosting_scores = scores.where("algo = 'gb'")
    final_metrics = boosting_scores.selectExpr(
        "avg(-ln(IF(target = 1, p_up, 1 - p_up)))", "avg(int(prediction = target))"
    ).first()
    assert list(curve["round_no"]) == [1, 2, 3, 4, 5, 6]
    assert tuple(curve.iloc[-1][["test_loss", "test_accuracy"]]) == pytest.approx(
        tuple(final_metrics)
    )
    assert curve["train_loss"].is_monotonic_decreasing
    assert list(curve.index[curve["is_best"]]) == [curve["test_loss"].idxmin()]


def test_pooled_signals_use_last_successful_training_and_cover_new_symbols(
    spark, features, warehouse, monkeypatch
):
    holdout_scores = training.train_pooled(
        features, warehouse, SMALL_MODEL_SETTINGS
    ).where("chosen")
    training.train_pooled(features.where("target = 1"), warehouse, SMALL_MODEL_SETTINGS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(pooled, "score_both", stop)
        training.train_pooled(
            features.where("symbol = 'b'"), warehouse, SMALL_MODEL_SETTINGS
        )

    bars = make_bars_df(
        spark,
        a=make_trending_closes(700, 1),
        b=make_trending_closes(300, 2),
        new=make_trending_closes(60),
    )
    signals = scoring.generate_pooled_signals(bars, warehouse)
    assert collect_sorted_tuples(signals, "symbol") == [("a",), ("b",), ("new",)]
    latest_scores = holdout_scores.join(signals, ["symbol", "bar_date"], "left_semi")
    assert_same_rows(
        signals.where("symbol != 'new'").select("symbol", "p_up"),
        latest_scores.select("symbol", "p_up"),
    )


def test_walk_forward_excludes_scored_year_from_training(spark):
    closes = make_trending_closes(700)
    altered_closes = [*closes[:500], *closes[:200]]
    original_scores, altered_scores = (
        studies.walk_forward(make_bars_df(spark, a=prices), SMALL_MODEL_SETTINGS)
        for prices in (closes, altered_closes)
    )
    # 2020 has 366 bars; 54 are used for warm-up, and the last bar's label is not known until 2021.
    assert collect_sorted_tuples(
        original_scores.selectExpr("year(bar_date) AS year", "n_train").distinct()
    ) == [(2021, 311)]
    assert_same_rows(
        *(
            scores.where("bar_date < '2021-05-01'")
            for scores in (original_scores, altered_scores)
        )
    )


def test_tuning_flags_most_accurate_hyperparameters(features):
    trials = studies.tune_forest(
        features, depths=(1, 4), leaf_sizes=(20, 500), settings=SMALL_MODEL_SETTINGS
    ).collect()
    best_trial = max(
        trials, key=lambda row: (row["accuracy"], -row["max_depth"], row["min_leaf"])
    )
    assert len(trials) == 4 and [row for row in trials if row["is_best"]] == [
        best_trial
    ]
    assert (best_trial["min_leaf"], best_trial["n_fit"], best_trial["n_validate"]) == (
        20,
        412 + 156,
        104 + 40,
    )


def test_training_is_skipped_for_single_class_data(features, warehouse):
    single_class_df = features.where("target = 1")
    assert training.train_pooled(single_class_df, warehouse).isEmpty()
    assert all(
        query(single_class_df).isEmpty()
        for query in (
            studies.tune_forest,
            studies.loss_curve,
            studies.logistic_baseline,
        )
    )


def test_pooled_queries_beat_chance_on_realistic_data_with_default_settings(
    spark, data_dir
):
    pooled_queries = (
        queries.pooled_model_scores,
        queries.walk_forward_scores,
        queries.tune_forest_settings,
        queries.boosting_loss_curve,
    )
    scores, yearly_scores, trials, curve = run_concurrently(
        spark, *(partial(query, spark, data_dir) for query in pooled_queries)
    )
    metric_dfs = (
        evaluation.score_quality(df, ["algo"])
        for df in (scores, yearly_scores.withColumn("algo", F.lit("rf")))
    )
    assert all(df.agg(F.min("auc")).first()[0] > 0.55 for df in (*metric_dfs, trials))
    assert (
        scores.dropna().count() == scores.count()
        and trials.where("is_best").count() == 1
    )
    losses = [
        loss for _, loss in collect_sorted_tuples(curve, "round_no", "train_loss")
    ]
    assert len(losses) == 200 and 0 < losses[-1] <= losses[0]


def test_logistic_baseline_converges_to_optimum(spark, data_dir):
    train_pdf = (
        temporal_split(feature_table(read_clean_bars(spark, data_dir)))
        .where("is_train")
        .toPandas()
    )
    raw_features = train_pdf[list(MODEL_FEATURES)]
    x = ((raw_features - raw_features.mean()) / raw_features.std()).assign(
        intercept=1.0
    )
    l2_penalty = np.diag([0.01] * 26 + [0.0])
    expected_coefs = np.zeros(27)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ expected_coefs))
        gradient = (
            x.T @ (p - train_pdf["target"]) / len(x) + l2_penalty @ expected_coefs
        )
        expected_coefs -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(x) + l2_penalty, gradient
        )
    fitted_coefs = dict(
        collect_sorted_tuples(
            queries.logistic_baseline(spark, data_dir), "term", "coefficient"
        )
    )
    assert fitted_coefs == pytest.approx(dict(zip(x.columns, expected_coefs)), abs=1e-4)


def test_training_set_uses_one_byte_per_feature_and_retains_all_rows(features):
    examples = features.where("year(bar_date) = 2020")
    blocks = pooled.TrainingSet.of(examples).blocks.collect()
    assert sum(
        array.nbytes for block in blocks for array in block
    ) == examples.count() * (len(MODEL_FEATURES) + 5)
    assert (
        sum(block.target.sum() for block in blocks)
        == examples.where("target = 1").count()
    )


def test_pooled_training_writes_no_checkpoints(spark, features, warehouse, tmp_path):
    original_checkpoint_dir = ensure_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        assert (
            training.train_pooled(
                features, warehouse, replace(SMALL_MODEL_SETTINGS, boosting_trees=12)
            ).count()
            == 2 * 180
        )
    finally:
        spark.sparkContext.setCheckpointDir(original_checkpoint_dir)
    assert not list(tmp_path.glob("*/rdd-*"))
    assert {
        path.parent.name
        for path in tmp_path.glob("warehouse/pooled_models/**/*.parquet")
    } == {"rf", "gb"}


def test_logistic_baseline_fits_on_materialized_data_without_shuffle(
    features, monkeypatch, capsys
):
    original_fit = studies.LogisticRegression.fit
    monkeypatch.setattr(
        studies.LogisticRegression,
        "fit",
        lambda self, df: df.explain() or original_fit(self, df),
    )
    assert studies.logistic_baseline(features).count() == 27
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_walk_forward_stores_at_most_two_training_sets_at_once_and_retains_only_scores(
    spark, scratch_dir, monkeypatch
):
    original_fit = pooled.TrainingSet.fit_forest
    materialized_counts = []

    def spy_fit_forest(training_set, settings):
        materialized_counts.append(len(list(scratch_dir.glob("barflow-*/barflow-*"))))
        return original_fit(training_set, settings)

    monkeypatch.setattr(pooled.TrainingSet, "fit_forest", spy_fit_forest)
    scores = studies.walk_forward(
        make_bars_df(spark, a=make_trending_closes(1500)),
        replace(SMALL_MODEL_SETTINGS, forest_depth=2),
    )
    assert len(materialized_counts) == 4 and set(materialized_counts) <= {1, 2}
    assert read_parquet_column_names(scratch_dir) == set(scores.columns)
    assert scores.count() == 1500 - 366


def test_pooled_training_cleans_up_materialized_and_cached_features(
    spark, features, warehouse, scratch_dir
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    scores = training.train_pooled(
        features,
        warehouse,
        replace(SMALL_MODEL_SETTINGS, forest_depth=2, boosting_trees=2),
    )
    assert read_parquet_column_names(scratch_dir) == set(scores.columns) - {"chosen"}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert scores.count() == 2 * 180
