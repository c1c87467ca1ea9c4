"""Test bar downloads and order delivery. All URLs, responses and credentials are synthetic test data."""

import io
import json
from datetime import date
from http.client import IncompleteRead
from pathlib import Path
from urllib.error import HTTPError

import pytest

from barflow.jobs import delivery, download, training
from barflow.plans.sql import build_expected_sql
from barflow.plans.trading import submit_broker_orders
from barflow.sources import bar_csv, schemas, services
from barflow.sources.inputs import read_input
from tests.builders import SMALL_MODEL_SETTINGS, MONDAY, make_df, stop
from tests.compare import run_sql, collect_sorted_tuples

TODAY = MONDAY.date()
NO_DELAY_RETRY = services.RetryPolicy(attempts=2, pause=0)


def test_download_reports_status_per_symbol_and_writes_valid_bars(
    spark, warehouse, tmp_path
):
    lines = [f"{day},4,3,2,1,5" for day in ("2017-12-29", "2024-06-28", "2024-07-01")]
    (tmp_path / "A%2FB.csv").write_text(
        "\n".join(["Date,Close,High,Low,Open,Volume", *lines])
    )
    (tmp_path / "PAGE.csv").write_text("<html>")
    (tmp_path / "DOWN.csv").mkdir()
    symbols = ["A/B", "A/B", "PAGE", "DOWN", "GONE"]
    watchlists_df = make_df(
        spark, schemas.WATCHLISTS, [(1, *entry) for entry in enumerate(symbols)]
    )
    client = services.FolderMarketData(tmp_path.as_uri())
    result = download.download_bars(
        watchlists_df, client, MONDAY, warehouse, retry=NO_DELAY_RETRY
    )
    assert collect_sorted_tuples(result, "symbol", "status", "n_bars") == [
        ("A/B", "ok", 1),
        ("DOWN", "failed", 0),
        ("GONE", "unknown_symbol", 0),
        ("PAGE", "bad_header", 0),
    ]
    written_df = bar_csv.read_export(spark, warehouse.path("downloads/csv"))
    assert collect_sorted_tuples(written_df) == [
        ("A/B", date(2024, 6, 28), 1, 3, 2, 4, 5)
    ]
    assert read_input(spark, warehouse.path("downloads"), "bar_files").count() == 4


def test_failed_download_keeps_previous_file_readable_and_aborts_retraining(
    spark, warehouse, tmp_path
):
    csv_text = "Date,Close,High,Low,Open,Volume\n2024-06-28,0.0005,12345678901.5,0.00000001234,1,5"
    for folder in ("up", "down"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "A%2F%2B%20%25.csv").write_text(csv_text)
    (tmp_path / "up" / "B.csv").write_text(csv_text)
    (tmp_path / "down" / "B.csv").mkdir()
    watchlists_df = make_df(spark, schemas.WATCHLISTS, [(1, 0, "A/+ %"), (1, 1, "B")])

    def retrain(folder):
        client = services.create_market_data_client((tmp_path / folder).as_uri())
        return training.download_and_retrain(
            watchlists_df,
            client,
            MONDAY,
            warehouse,
            settings=SMALL_MODEL_SETTINGS,
            retry=NO_DELAY_RETRY,
        )

    assert collect_sorted_tuples(retrain("up"), "symbol", "n_bars") == [
        ("A/+ %", 1),
        ("B", 1),
    ]
    with pytest.raises(training.StageFailed, match="download"):
        retrain("down")
    lines_df = bar_csv.parse_lines(
        bar_csv.read_download_folder(spark, warehouse.path("downloads/csv"))
    )
    loaded_bars = collect_sorted_tuples(
        bar_csv.get_latest_valid_bars(lines_df),
        "symbol",
        "close_price",
        "high_price",
        "low_price",
    )
    assert loaded_bars == [
        (symbol, 0.0005, 12345678901.5, 1.234e-8) for symbol in ("A/+ %", "B")
    ]


@pytest.fixture
def intents(spark, warehouse):
    orders = [
        (1, "C", 1, "buy", 5),
        (1, "A", 2, "sell", 5),
        (1, "B", 3, "buy", 5),
        (2, "B", 1, "buy", 5),
    ]
    warehouse.order_intents.append(TODAY, make_df(spark, schemas.ORDER_INTENTS, orders))
    warehouse.cancel_intents.append(
        TODAY, make_df(spark, schemas.CANCEL_INTENTS, [(9, 1, "Z")])
    )


def test_delivery_preserves_message_order_across_outage_without_duplicates(
    warehouse, intents, tmp_path
):
    class RecordingBroker:
        def __init__(self, failing_symbol):
            self.failing_symbol = failing_symbol

        def send(self, message):
            if message["symbol"] == self.failing_symbol:
                raise TimeoutError
            with open(tmp_path / f"{message['account_id']}.txt", "a") as log_file:
                log_file.write(message["symbol"])
            return (
                ("rejected", "unknown order")
                if message["kind"] == "cancel"
                else ("accepted", None)
            )

    def deliver_and_get_statuses(failing_symbol):
        receipts_df = delivery.deliver(
            warehouse, TODAY, RecordingBroker(failing_symbol), NO_DELAY_RETRY
        )
        return [
            row[-1]
            for row in collect_sorted_tuples(
                receipts_df, "account_id", "sequence_no", "status"
            )
        ]

    assert deliver_and_get_statuses("Z") == [
        "failed",
        "held_back",
        "held_back",
        "held_back",
        "accepted",
    ]
    assert deliver_and_get_statuses("A") == [
        "rejected",
        "accepted",
        "failed",
        "held_back",
        "accepted",
    ]
    assert (
        deliver_and_get_statuses(None)
        == deliver_and_get_statuses(None)
        == ["rejected", *["accepted"] * 4]
    )
    assert [(tmp_path / name).read_text() for name in ("1.txt", "2.txt")] == [
        "ZCAB",
        "B",
    ]


def test_gateway_deduplicates_messages_when_receipts_are_lost(
    warehouse, intents, tmp_path
):
    broker = services.FolderBroker((tmp_path / "gateway").as_uri())
    for message in delivery.build_outbox(warehouse, TODAY).take(2):
        broker.send(message.asDict())
    receipts_df = delivery.deliver(warehouse, TODAY, broker)
    received_ids = sorted(
        (json.loads(file.read_text())["message_id"],)
        for file in Path(tmp_path / "gateway").glob("*/*")
    )
    assert len(received_ids) == 5 and received_ids == collect_sorted_tuples(
        receipts_df, "message_id"
    )


def test_delivery_routes_by_account_and_filenames_sort_in_send_order(
    spark, warehouse, intents, tmp_path
):
    routes_df = make_df(
        spark, schemas.BROKER_ROUTES, [(1, (tmp_path / "own").as_uri(), None)]
    )
    unrouted_df = delivery.deliver(
        warehouse, TODAY, None, NO_DELAY_RETRY, routes_df
    ).where("status != 'accepted'")
    assert collect_sorted_tuples(unrouted_df, "account_id", "status") == [(2, "failed")]
    delivery.deliver(
        warehouse,
        TODAY,
        services.create_broker_client((tmp_path / "house").as_uri()),
        NO_DELAY_RETRY,
        routes_df,
    )
    listings = (
        sorted((tmp_path / folder).glob("*/*.json")) for folder in ("own", "house")
    )
    assert [
        "".join(json.loads(file.read_text())["symbol"] for file in files)
        for files in listings
    ] == ["ZCAB", "B"]


def test_interrupted_delivery_does_not_resend_completed_cancellations(
    warehouse, intents, tmp_path, monkeypatch
):
    side_effects = iter([delivery._send, stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(delivery, "_send", lambda *args: next(side_effects)(*args))
        delivery.deliver(
            warehouse, TODAY, services.FolderBroker((tmp_path / "first").as_uri())
        )
    delivery.deliver(
        warehouse, TODAY, services.FolderBroker((tmp_path / "second").as_uri())
    )
    assert [
        json.loads(file.read_text())["kind"]
        for file in tmp_path.glob("second/*/*.json")
    ] == ["order"] * 4


def test_submit_broker_orders_returns_receipt_for_every_cancellation_and_order(
    spark, data_dir
):
    query_names = ("stale_order_cancels", "order_intents")
    n_cancels, n_orders = (
        run_sql(build_expected_sql(name), data_dir).num_rows for name in query_names
    )
    receipt_counts = (
        submit_broker_orders(spark, data_dir).groupBy("kind", "status").count()
    )
    assert collect_sorted_tuples(receipt_counts) == [
        ("cancel", "accepted", n_cancels),
        ("order", "accepted", n_orders),
    ]


def mock_http_responses(monkeypatch, *responses):
    """Mock urlopen with a sequence of bodies, HTTP error codes or exceptions; return the list of captured requests."""
    requests, response_iter = [], iter(responses)

    def mock_urlopen(request, timeout):
        requests.append(request)
        response = next(response_iter)
        if isinstance(response, int):
            raise HTTPError("", response, "no", None, None)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response)

    monkeypatch.setattr(services.request, "urlopen", mock_urlopen)
    return requests


def test_http_market_data(monkeypatch):
    requests = mock_http_responses(
        monkeypatch, 429, b"Date", IncompleteRead(b"Da"), 404
    )
    fetch = services.HttpMarketData(
        "https://bars.invalid/{symbol}?from={start}&to={end}"
    ).daily_bars_csv
    assert [
        NO_DELAY_RETRY.call(fetch, "A/B", date(2018, 1, 1), TODAY) for _ in range(2)
    ] == ["Date", None]
    assert requests[0] == "https://bars.invalid/A%2FB?from=2018-01-01&to=2024-07-01"


def test_http_broker(monkeypatch):
    requests = mock_http_responses(monkeypatch, 503, b"done", 422, 409, 500, 500)
    send = services.HttpBroker(
        "https://broker.invalid", {"Authorization": "made-up"}
    ).send
    assert NO_DELAY_RETRY.call(send, {"message_id": "m1"}) == ("accepted", "done")
    assert [request.get_header("Idempotency-key") for request in requests] == [
        "m1",
        "m1",
    ]
    assert NO_DELAY_RETRY.call(send, {"message_id": "m2"}) == ("rejected", "422 no")
    assert NO_DELAY_RETRY.call(send, {"message_id": "m1"}) == (
        "accepted",
        "already known",
    )
    with pytest.raises(HTTPError):
        NO_DELAY_RETRY.call(send, {"message_id": "m3"})
