import json

import pytest

from barflow.jobs import logs, orders
from barflow.operators.runs import summarize_uploads
from barflow.plans.logs import export_run_logs
from barflow.plans.reports import performance_report
from barflow.sources import run_json, schemas
from barflow.sources.inputs import read_input
from tests.builders import MONDAY, make_df
from tests.compare import assert_same_rows, collect_sorted_tuples


def create_log_files_df(spark, *file_contents):
    return make_df(
        spark,
        schemas.LOG_FILES,
        [(file_id, 1, MONDAY, text) for file_id, text in enumerate(file_contents)],
    )


def test_append_uploads_is_idempotent_and_quarantines_invalid_records(spark, warehouse):
    # The truncated file is synthetic test data.
    files_df = create_log_files_df(
        spark,
        '[{"run_time": "a"}, {"run_time": "b"}, {}]',
        '[{"run_time": "b"}]',
        '[{"run_time": "c"},',
    )
    existing_log_df = make_df(spark, schemas.RUN_LOG, [(7, 1, "a")])
    for _ in range(2):
        log_df = logs.append_uploads(files_df, warehouse, existing_log_df)
        assert collect_sorted_tuples(log_df, "run_time", "file_id") == [
            ("a", None),
            ("b", 0),
        ]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("quarantine/log_files")), "file_id"
    ) == [(2,)]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("quarantine/log_entries")),
        "file_id",
        "entry_no",
    ) == [(0, 3)]


def test_parse_entries_tolerates_duplicate_keys_and_unquoted_nan(spark):
    # Both non-standard JSON files are synthetic test data.
    files_df = create_log_files_df(
        spark,
        '[{"run_time": "a", "run_time": "b"}]',
        '[{"trades": [{"confidence": NaN}]}]',
    )
    assert collect_sorted_tuples(
        run_json.parse_entries(files_df), "file_id", "entry_no", "run_time"
    ) == [(0, 1, "b"), (1, 1, None)]


# All of these files are synthetic test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('[{"run_time":"a"}],[]]} junk', []),
        ('[{"run_time":"a"}],[{"run_time":"b"}]] junk', []),
        ('[{1: "a"}]', []),
        ('[{"cash": 01}]', []),
        (
            '[{"run_time":5}, {"run_time":{"a":"b"}}, {"run_time":"5"}]',
            [(None, None, None)] * 2 + [("5", None, None)],
        ),
        ('[{"cash":1e3, "portfolio_value":12345678.5}]', [(None, None, 12345678.5)]),
        (
            '[{"cash":"-2", "portfolio_value":12345678.5, "trades":7, "signals":[]}]',
            [(None, -2, 12345678.5)],
        ),
        (
            r'[{"x":1, "x":2, "run_\u0074ime":"\"1\": 2", "trades":[{"confidence":"high"}]}]',
            [('"1": 2', None, None)],
        ),
    ],
)
def test_field_type_rules_are_independent_of_other_file_content(spark, text, expected):
    entries_df = run_json.parse_entries(create_log_files_df(spark, text)).where(
        "entry_no IS NOT NULL"
    )
    assert (
        collect_sorted_tuples(
            summarize_uploads(entries_df), "run_time", "cash", "portfolio_value"
        )
        == expected
    )


def test_non_string_run_time_is_quarantined_and_malformed_decisions_keep_array_position(
    spark, warehouse
):
    # This file is synthetic test data.
    text = '[{"run_time": 5}, {"run_time": "a", "trades": [3, {"action": "BUY", "confidence": 5e-1}, {"action": []}]}]'
    [run] = logs.append_uploads(create_log_files_df(spark, text), warehouse).collect()
    assert [tuple(decision)[3:] for decision in run["trades"]] == [
        (None, None),
        ("BUY", 0.5),
        (None, None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("quarantine/log_entries")), "entry_no"
    ) == [(1,)]


def test_run_log_export_round_trips(spark, data_dir, warehouse, monkeypatch):
    monkeypatch.setattr(run_json, "RUNS_PER_FILE", 10)
    ingested_df = logs.ingest_uploads(export_run_logs(spark, data_dir), warehouse)
    log_df = read_input(spark, data_dir, "run_log").dropDuplicates(["run_id"])
    columns = ("account_id", "run_time", "cash", "portfolio_value", "trades")
    assert collect_sorted_tuples(ingested_df, *columns) == collect_sorted_tuples(
        log_df, *columns
    )
    assert ingested_df.selectExpr("max(entry_no)").first()[0] == 10


def test_serialization_drops_signals_with_null_or_duplicate_keys(spark):
    signals = [("A", "BUY"), (None, "BUY"), ("A", "HOLD"), None, ("B", None)]
    run_df = make_df(spark, schemas.RUN_LOG, [(1, 1, "t", None, None, signals)])
    assert json.loads(run_json.serialize_per_run(run_df, MONDAY).first()["json_text"])[
        0
    ]["signals"] == {"A": "BUY", "B": None}


def test_read_upload_folder_handles_plain_json_and_missing_directory(spark, tmp_path):
    assert run_json.read_upload_folder(spark, str(tmp_path / "none")).isEmpty()
    (tmp_path / "42").mkdir()
    (tmp_path / "42" / "log.json").write_text('[\n  {"run_time": "a"}\n]\n')
    entries_df = run_json.parse_entries(
        run_json.read_upload_folder(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(entries_df, "account_id", "run_time") == [(42, "a")]


def test_performance_report_handles_missing_run_log(spark, data_dir, tmp_path):
    for table in set(schemas.INPUTS) - {"run_log"}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir}/{table}.parquet")
    report_df = performance_report(spark, str(tmp_path))
    assert collect_sorted_tuples(
        report_df.select("n_runs", "n_buys", "peak_value", "verdict").distinct()
    ) == [(0, 0, None, None)]


def test_merging_order_updates_is_idempotent(spark, awkward_dir, warehouse):
    orders.load_snapshot(read_input(spark, awkward_dir, "broker_orders"), warehouse)
    first_df, second_df = (
        orders.merge_updates(read_input(spark, awkward_dir, "order_updates"), warehouse)
        for _ in "12"
    )
    assert_same_rows(first_df.drop("outcome"), second_df.drop("outcome"))
    assert collect_sorted_tuples(second_df.select("outcome").distinct()) == [
        ("unchanged",)
    ]
