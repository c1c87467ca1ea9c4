import re
from datetime import date
from pathlib import Path

import pytest

from barflow.cli import main
from barflow.plans.catalog import QUERIES


def test_pipeline_runs_end_to_end(spark, data_dir, warehouse, tmp_path):
    input_args = ["--inputs", str(Path(data_dir).with_name("sf0.001"))]
    time_args = ["--at", "2024-07-15T09:00-04:00"]
    for command in (
        ["load-bars", *input_args],
        ["retrain", *input_args, *time_args],
        ["load-logs", *input_args],
        ["trade", *input_args, *time_args],
        ["deliver", "--address", (tmp_path / "gateway").as_uri(), *time_args],
        ["stream", "latest-prices", *input_args],
        ["report", *input_args, *time_args],
    ):
        main([*command, "--warehouse", warehouse.root])

    run_date = date(2024, 7, 15)
    message_count = (
        warehouse.order_intents.read(run_date).count()
        + warehouse.cancel_intents.read(run_date).count()
    )
    assert 0 < message_count == len(list(tmp_path.glob("gateway/*/*.json")))
    assert (
        not warehouse.run_log.read().where("run_time = '2024-07-15T13:00:00'").isEmpty()
    )
    assert not warehouse.latest_prices.read().isEmpty()
    summary = spark.read.parquet(
        warehouse.path(f"reports/performance/{run_date}/summary")
    )
    assert summary.selectExpr("max(latest_run_date)").first()[0] == run_date


def test_named_query_writes_to_output_path(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "account_summary",
            "--inputs",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert "total_return_pct" in spark.read.parquet(str(tmp_path / "result")).columns


def test_train_raises_when_features_are_missing(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        main(["train", "--warehouse", warehouse.root])


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)
