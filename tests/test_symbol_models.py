import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barflow.jobs import bars as bar_jobs
from barflow.jobs import scoring, training
from barflow.models import evaluation, per_symbol
from barflow.operators.features import feature_table, live_features
from barflow.plans import models as queries
from barflow.plans.sql import build_expected_sql
from barflow.plans.streams import stream_model_signals
from barflow.plans.trading import daily_run_from_models
from barflow.scratch import materialize
from barflow.session import default_settings
from barflow.sources import schemas
from barflow.sources.warehouse import Warehouse
from tests.builders import (
    FETCHED_AT,
    SMALL_MODEL_SETTINGS,
    make_bar_rows,
    make_bars_df,
    make_csv_file,
    make_df,
    stop,
    make_trending_closes,
)
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def bars(spark):
    """Return bars for four symbols: trending, mean-reverting, strictly rising and one with insufficient history."""
    rising = [100 * 1.01**n + n % 2 / 10 for n in range(90)]
    trending = make_trending_closes(600, 1)
    mean_reverting = make_trending_closes(600, 2, persistence=-0.7)
    return make_bars_df(
        spark,
        trends=trending,
        reverts=mean_reverting,
        rising=rising,
        young=trending[:30],
    )


@pytest.fixture(scope="module")
def trained(spark, bars, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    training.train_per_symbol(feature_table(bars), bars, warehouse)
    return warehouse


def test_training_learns_per_symbol_patterns_and_writes_reports(spark, trained):
    assert collect_sorted_tuples(
        trained.models.read().where("accuracy > 0.65"), "symbol"
    ) == [("reverts",), ("trends",)]
    reports_dir = trained.path("reports/training")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{reports_dir}/untrained_symbols")
    ) == [("rising",), ("young",)]
    assert spark.read.parquet(f"{reports_dir}/class_scores").count() == 8
    assert spark.read.parquet(f"{reports_dir}/top_features").count() == 20


def test_reloaded_model_reproduces_holdout_scores(bars, trained):
    models_df = trained.models.read()
    holdout_df = per_symbol.holdout_scores(
        per_symbol.fit_candidates(feature_table(bars))
    )
    expected_df = materialize(
        holdout_df.join(models_df, ["symbol", "algo"], "left_semi")
    )
    features_df = feature_table(bars).join(
        expected_df, ["symbol", "bar_date"], "left_semi"
    )
    columns = ["symbol", "bar_date", "prediction", "p_up"]
    assert_same_rows(
        per_symbol.score(features_df[features_df.columns[::-1]], models_df)[columns],
        expected_df[columns],
    )


def test_holdout_rows_and_other_symbols_do_not_leak_into_training(spark):
    closes = make_trending_closes(300)
    altered_closes = [*closes[:260], *closes[:40]]
    candidate_dfs = (
        per_symbol.fit_candidates(feature_table(bars), SMALL_MODEL_SETTINGS).where(
            "symbol = 'a'"
        )
        for bars in (
            make_bars_df(spark, a=closes),
            make_bars_df(spark, a=altered_closes, b=closes[::-1]),
        )
    )
    assert_same_rows(
        *(df.select("algo", "threshold", "node_value") for df in candidate_dfs)
    )


def test_scoring_reports_reasons_for_unscored_symbols(spark, bars, trained, warehouse):
    assert collect_sorted_tuples(scoring.generate_signals(bars, trained), "symbol") == [
        ("reverts",),
        ("trends",),
    ]
    report_df = spark.read.parquet(trained.path("reports/scoring")).where(
        "p_up IS NULL"
    )
    assert collect_sorted_tuples(report_df, "symbol", "unscored_reason") == [
        ("rising", "no_model"),
        ("young", "no_complete_bar"),
    ]
    missing_feature_df = per_symbol.score(
        live_features(bars).drop("rsi"), trained.models.read()
    )
    assert collect_sorted_tuples(
        missing_feature_df.where("symbol = 'trends'"), "p_up", "unscored_reason"
    ) == [(None, "feature_mismatch")]
    with pytest.raises(FileNotFoundError):
        scoring.generate_signals(bars, warehouse)


def test_scoring_does_not_shuffle_or_broadcast_models(
    bars, trained, as_if_large, capsys
):
    per_symbol.score(live_features(bars), trained.models.read()).explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) \w*Exchange\n(Input.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert exchange_inputs and not any(
        "node_value" in columns for columns in exchange_inputs
    )


def test_live_scores_match_with_and_without_broadcast(
    bars, trained, as_if_large, monkeypatch
):
    live_df = live_features(bars)
    live_df = live_df.union(live_df).union(
        live_df.where("symbol = 'trends'").withColumn("symbol", F.lit(None))
    )
    broadcast_scores = per_symbol.score(live_df, trained.models.read()).collect()
    assert Counter((row.symbol, row.unscored_reason) for row in broadcast_scores) == {
        ("trends", None): 2,
        ("reverts", None): 2,
        ("rising", "no_model"): 2,
        (None, "no_model"): 1,
    }
    monkeypatch.setattr(per_symbol, "MAX_BROADCAST_ROWS", 0)
    assert Counter(
        per_symbol.score(live_df, trained.models.read()).collect()
    ) == Counter(broadcast_scores)


def test_scoring_leaves_no_scratch_files(bars, trained, scratch_dir):
    assert scoring.generate_signals(bars, trained).count() == 2
    assert not list(scratch_dir.rglob("*.parquet"))


def test_scoring_scans_bar_history_once(spark, bars, trained):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scoring.generate_signals(bars.mapInArrow(count_rows, bars.schema), trained)
    assert rows_read.value == bars.count()


def test_failed_retraining_keeps_existing_models_and_resumes_at_failed_stage(
    spark, warehouse, monkeypatch
):
    def make_bar_files_df(symbol):
        csv_file = make_csv_file(
            1,
            make_bar_rows(symbol, make_trending_closes(120)),
            FETCHED_AT + timedelta(1),
        )
        return make_df(spark, schemas.BAR_FILES, [csv_file])

    training.retrain(make_bar_files_df("OLD"), warehouse, "june", SMALL_MODEL_SETTINGS)
    with monkeypatch.context() as patch, pytest.raises(
        training.StageFailed, match="'features'"
    ):
        patch.setattr("barflow.jobs.features.rebuild", stop)
        training.retrain(
            make_bar_files_df("NEW"), warehouse, "july", SMALL_MODEL_SETTINGS
        )
    assert collect_sorted_tuples(warehouse.models.read(), "symbol") == [("OLD",)]

    monkeypatch.setattr(bar_jobs, "upsert_files", stop)
    status_df = training.retrain(
        make_bar_files_df("NEW"), warehouse, "july", SMALL_MODEL_SETTINGS
    )
    status_rows = collect_sorted_tuples(
        status_df, "symbol", "n_bars", "n_feature_rows", "n_train", "n_test", "trained"
    )
    assert status_rows == [
        ("NEW", 120, 66, 52, 14, True),
        ("OLD", 120, 66, 52, 14, True),
    ]


class TestOnRealisticTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def summary(spark, data_dir):
        return queries.train_symbol_models(spark, data_dir)

    def test_holdout_scores_match_reported_accuracy_and_beat_baseline(
        self, spark, data_dir, summary
    ):
        scores_df = materialize(queries.holdout_scores(spark, data_dir))
        recomputed_df = evaluation.compare_algorithms(scores_df).withColumnRenamed(
            "n_days", "n_test"
        )
        assert_same_rows(summary.drop("n_train"), recomputed_df)
        for row in evaluation.score_quality(scores_df, ["algo"]).collect():
            assert row["auc"] > 0.55 and row["accuracy"] > 1 - row["up_rate"]
        trainable_sql = f"""SELECT symbol, count(*) AS n_train FROM ({build_expected_sql("temporal_split")})
                        WHERE split_name = 'train' GROUP BY symbol HAVING count(DISTINCT target) = 2"""
        assert_same_rows(
            summary.select("symbol", "n_train"), run_sql(trainable_sql, data_dir)
        )

    def test_importances_and_class_report_match_best_model(
        self, spark, data_dir, summary
    ):
        grouped_importances = queries.top_feature_importances(spark, data_dir).groupBy(
            "symbol", "algo"
        )
        valid_df = grouped_importances.agg(
            F.expr("count(DISTINCT feature) = 10 AND sum(importance) < 1.000001 AS ok")
        ).where("ok")
        assert collect_sorted_tuples(
            valid_df, "symbol", "algo"
        ) == collect_sorted_tuples(summary, "symbol", "best_algo")
        report_df = queries.holdout_class_report(spark, data_dir).where(
            "report_line = 'weighted avg'"
        )
        best_models_df = summary.select("symbol", "best_algo", "best_accuracy")
        assert_same_rows(
            report_df.select("symbol", "algo", "recall_score").toDF(
                *best_models_df.columns
            ),
            best_models_df,
        )

    def test_daily_run_trades_on_model_signals(self, spark, data_dir):
        signals = queries.generate_signals(spark, data_dir).collect()
        assert all(
            (row["trade_signal"] == "BUY") == (row["p_up"] >= 0.6) for row in signals
        )
        values = ", ".join(
            f"('{row['symbol']}', {row['prediction']}, '{row['p_up']}'::DOUBLE)"
            for row in signals
        )
        expected_sql = f"""WITH model_scores AS (SELECT *, NULL AS bar_date, NULL AS scored_at, NULL AS score_id
                                             FROM (VALUES {values}) AS scored(symbol, prediction, p_up))
                       SELECT * FROM ({build_expected_sql("execute_trades")})"""
        assert_same_rows(
            daily_run_from_models(spark, data_dir), run_sql(expected_sql, data_dir)
        )

    def test_streamed_signals_cover_every_downloaded_symbol(
        self, spark, data_dir, summary
    ):
        signals_df = stream_model_signals(spark, data_dir)
        downloaded_symbols = run_sql(
            f"SELECT DISTINCT symbol FROM ({build_expected_sql('ingest_bar_files')})",
            data_dir,
        )
        assert_same_rows(signals_df.select("symbol"), downloaded_symbols)
        invalid_condition = """scored != (bar_date IS NOT NULL AND best_algo IS NOT NULL) OR (NOT scored AND confidence != 0.5)
                   OR (trade_signal = 'BUY') != (confidence >= 0.6)"""
        assert (
            signals_df.join(summary, "symbol", "left")
            .where(invalid_condition)
            .isEmpty()
        )


def test_symbol_spanning_arrow_batches_is_fitted_once_on_all_rows(spark):
    features_df = feature_table(
        make_bars_df(spark, **{f"s{n}": make_trending_closes(200, n) for n in range(6)})
    )
    expected_scores = collect_sorted_tuples(
        per_symbol.holdout_scores(
            per_symbol.fit_candidates(features_df, SMALL_MODEL_SETTINGS)
        )
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "73"}
    ):
        assert (
            collect_sorted_tuples(
                per_symbol.holdout_scores(
                    per_symbol.fit_candidates(features_df, SMALL_MODEL_SETTINGS)
                )
            )
            == expected_scores
        )
    assert len(expected_scores) == 6 * 30 * 2


def test_saving_models_leaves_no_scratch_files(bars, warehouse, scratch_dir):
    saved_df = training.save_symbol_models(
        feature_table(bars), warehouse, SMALL_MODEL_SETTINGS
    )
    assert collect_sorted_tuples(saved_df, "symbol") == [("reverts",), ("trends",)]
    assert not list(scratch_dir.rglob("*.parquet"))


def test_retraining_uses_multiple_partitions_even_for_small_feature_table(
    spark, warehouse, monkeypatch
):
    fit_best = per_symbol.fit_best
    partition_counts = []

    def spy_fit_best(features, settings):
        models_df = fit_best(features, settings)
        partition_counts.append(models_df.rdd.getNumPartitions())
        return models_df

    monkeypatch.setattr(per_symbol, "fit_best", spy_fit_best)
    files = [
        make_csv_file(
            n,
            make_bar_rows(symbol, make_trending_closes(120)),
            FETCHED_AT + timedelta(1),
        )
        for n, symbol in enumerate("AB")
    ]
    status_df = training.retrain(
        make_df(spark, schemas.BAR_FILES, files),
        warehouse,
        settings=SMALL_MODEL_SETTINGS,
    )
    assert collect_sorted_tuples(status_df, "symbol", "trained") == [
        ("A", True),
        ("B", True),
    ]
    assert partition_counts[0] > spark.sparkContext.defaultParallelism
