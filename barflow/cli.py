"""Run barflow's jobs, streams and named queries from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import (
    bars,
    delivery,
    download,
    features,
    logs,
    orders,
    report,
    scoring,
    trading,
    training,
)
from barflow.operators.signals import get_latest_scores
from barflow.operators.sizing import FALLBACK_SHARES
from barflow.plans.catalog import QUERIES
from barflow.session import build_session
from barflow.sources import bar_csv, inputs, run_json, schemas, services
from barflow.sources.warehouse import Warehouse
from barflow.streaming import accounts as account_streams
from barflow.streaming import bars as bar_streams
from barflow.streaming import trades as trade_streams

# The environment variable whose value, if set, is sent to an HTTP broker as the Authorization header.
AUTHORIZATION_VARIABLE = "BARFLOW_BROKER_AUTHORIZATION"

# Stream name -> (builder function, streaming source table, *static tables).
STREAMS = {
    "bar-files": (bar_streams.file_ingest, "bar_files"),
    "live-features": (bar_streams.live_features, "daily_bars"),
    "model-signals": (bar_streams.model_signals, "bar_files"),
    "minute-bars": (trade_streams.minute_bars, "market_trades"),
    "latest-prices": (trade_streams.latest_prices, "market_trades"),
    "exit-alerts": (trade_streams.exit_alerts, "market_trades", "open_positions"),
    "pending-symbols": (
        account_streams.pending_symbols,
        "order_updates",
        "broker_orders",
    ),
    "account-figures": (account_streams.account_figures, "run_log"),
}


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


_OPTIONS = {
    "--inputs": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--warehouse": {
        "required": True,
        "help": "folder in which tables, models and reports are kept",
    },
    "--at": {
        "type": _parse_utc_time,
        "help": "the time of the run in ISO format, UTC (default: now)",
    },
    "--address": {
        "required": True,
        "help": "an http(s) URL, or the URI of a folder for exchanging files",
    },
    "--download-from": {
        "help": "first download the watched symbols from this address, and stop if that fails"
    },
    "--routes": {
        "help": "CSV of account_id, address and credential_variable for accounts with a broker of their own"
    },
    "--plain-files": {
        "action": "store_true",
        "help": "--inputs holds CSV or JSON files instead of tables",
    },
    "--incremental": {
        "action": "store_true",
        "help": "recompute only the symbols whose bars changed",
    },
    "--pooled": {
        "action": "store_true",
        "help": "use one pair of models for all symbols",
    },
    "--published-scores": {
        "action": "store_true",
        "help": "trade on model_scores instead of saved models",
    },
    "--skip-unquoted": {
        "action": "store_true",
        "help": "without a price, buy nothing instead of one share",
    },
    "--every": {
        "help": "keep running with this interval, such as '30 seconds' (default: stop when caught up)"
    },
    "--files-per-batch": {"type": int, "help": "most input files in one batch"},
    "--output": {
        "help": "new Parquet folder for the result (default: show the first rows)"
    },
    "stream": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
}


def _command(*options: str) -> Callable[[Callable], Callable]:
    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


class Commands:
    """CLI subcommands, one per method. If a method returns a DataFrame, its first rows are printed."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.now = getattr(args, "at", None) or datetime.now(UTC).replace(tzinfo=None)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def _input(self, table: str) -> DataFrame:
        return inputs.read_input(self.spark, self.args.inputs, table)

    def _bar_files(self) -> DataFrame:
        if self.args.plain_files:
            return bar_csv.read_download_folder(self.spark, self.args.inputs)
        return self._input("bar_files")

    @_command("--inputs", "--warehouse", "--address", "--at")
    def download(self) -> DataFrame:
        """Download the price history of every watchlist symbol; fail if any download fails."""
        client = services.create_market_data_client(self.args.address)
        statuses = download.download_bars(
            self._input("watchlists"), client, self.now, self.warehouse
        )
        download.require_complete(statuses)
        return statuses.groupBy("status").count()

    @_command("--inputs", "--warehouse")
    def load_bars(self) -> None:
        """Overwrite the bar table with the cleaned daily_bars table."""
        bars.clean_history(self._input("daily_bars"), self.warehouse)

    @_command("--inputs", "--warehouse", "--plain-files")
    def ingest_bars(self) -> None:
        """Overwrite the bar table from downloaded CSV files."""
        bars.ingest_files(self._bar_files(), self.warehouse)

    @_command("--inputs", "--warehouse", "--plain-files")
    def refresh_bars(self) -> DataFrame:
        """Upsert downloaded CSV files into the bar table."""
        return (
            bars.refresh_history(self._bar_files(), self.warehouse)
            .groupBy("outcome")
            .count()
        )

    @_command("--warehouse", "--at")
    def export_bars(self) -> None:
        """Export the bar table as one CSV file per symbol."""
        bars.export_files(
            self.warehouse.bars.require(), self.warehouse, self.now.date()
        )

    @_command("--inputs", "--warehouse")
    def build_features(self) -> None:
        """Rebuild the feature table directly from the raw daily_bars table."""
        features.build_from_downloads(self._input("daily_bars"), self.warehouse)

    @_command("--warehouse", "--incremental")
    def update_features(self) -> None:
        """Update the feature table from the bar table."""
        if self.args.incremental:
            features.refresh(self.warehouse)
        else:
            features.rebuild(self.warehouse.bars.require(), self.warehouse)

    @_command("--warehouse", "--pooled")
    def train(self) -> None:
        """Train and save models on the stored feature table."""
        feature_table = self.warehouse.features.require()
        if self.args.pooled:
            training.train_pooled(feature_table, self.warehouse)
        else:
            training.train_per_symbol(
                feature_table, self.warehouse.feature_audit.read(), self.warehouse
            )

    @_command("--inputs", "--warehouse", "--plain-files", "--download-from", "--at")
    def retrain(self) -> DataFrame:
        """Refresh the bars, rebuild the features and retrain. A same-day restart resumes the previous run."""
        run_label = str(self.now.date())
        if self.args.download_from:
            client = services.create_market_data_client(self.args.download_from)
            return training.download_and_retrain(
                self._input("watchlists"), client, self.now, self.warehouse, run_label
            )
        return training.retrain(self._bar_files(), self.warehouse, run_label)

    @_command("--warehouse", "--pooled")
    def signals(self) -> DataFrame:
        """Score the latest stored bars with the saved models."""
        generate = (
            scoring.generate_pooled_signals
            if self.args.pooled
            else scoring.generate_signals
        )
        return generate(self.warehouse.bars.require(), self.warehouse)

    @_command(
        "--inputs",
        "--warehouse",
        "--at",
        "--pooled",
        "--published-scores",
        "--skip-unquoted",
    )
    def trade(self) -> DataFrame:
        """Run the daily trading job: write cancellations, orders and one log record per account."""

        def get_scores() -> DataFrame:
            return (
                get_latest_scores(self._input("model_scores"))
                if self.args.published_scores
                else self.signals()
            )

        book = inputs.read_book(self.spark, self.args.inputs)
        unquoted_shares = 0 if self.args.skip_unquoted else FALLBACK_SHARES
        return trading.run_day(
            book,
            get_scores,
            self.now,
            self.warehouse,
            self._input("run_log"),
            unquoted_shares,
        )

    @_command("--warehouse", "--address", "--routes", "--at")
    def deliver(self) -> DataFrame:
        """Send the day's cancellations and orders to the broker; fail if any remain undelivered."""
        broker = services.create_broker_client(
            self.args.address, AUTHORIZATION_VARIABLE
        )
        routes = None
        if self.args.routes:
            routes = self.spark.read.csv(
                self.args.routes, schemas.BROKER_ROUTES, header=True, mode="FAILFAST"
            )
        messages = delivery.deliver(
            self.warehouse, self.now.date(), broker, routes=routes
        )
        if undelivered_count := messages.where(
            "status IN ('failed', 'held_back')"
        ).count():
            raise SystemExit(
                f"{undelivered_count} messages were not delivered; run the command again"
            )
        return messages.groupBy("status").count()

    @_command("--inputs", "--warehouse")
    def merge_orders(self) -> DataFrame:
        """Merge the order change feed into the order table."""
        orders.load_snapshot(self._input("broker_orders"), self.warehouse)
        return (
            orders.merge_updates(self._input("order_updates"), self.warehouse)
            .groupBy("outcome")
            .count()
        )

    @_command("--inputs", "--warehouse", "--plain-files")
    def load_logs(self) -> None:
        """Append uploaded JSON run logs to the stored log."""
        is_plain = self.args.plain_files
        files = (
            run_json.read_upload_folder(self.spark, self.args.inputs)
            if is_plain
            else self._input("log_files")
        )
        logs.append_uploads(files, self.warehouse, self._input("run_log"))

    @_command("--inputs", "--warehouse", "--at")
    def export_logs(self) -> None:
        """Export the full run log as JSON."""
        logs.export_json(
            logs.read_combined_log(self.warehouse, self._input("run_log")),
            self.warehouse,
            self.now,
        )

    @_command("--inputs", "--warehouse", "--at")
    def report(self) -> DataFrame:
        """Write every account's performance report."""
        book_tables = map(
            self._input, ("accounts", "open_positions", "watchlists", "broker_orders")
        )
        log = logs.read_combined_log(self.warehouse, self._input("run_log"))
        sections = report.write_report(
            *book_tables,
            log,
            self._input("index_bars"),
            self.now.date(),
            self.warehouse,
        )
        return sections["summary"]

    @_command("stream", "--inputs", "--warehouse", "--every", "--files-per-batch")
    def stream(self) -> None:
        """Start or resume a stream."""
        builder, source_table, *static_tables = STREAMS[self.args.stream]
        source = inputs.stream_input(
            self.spark, self.args.inputs, source_table, self.args.files_per_batch
        )
        builder(source, *map(self._input, static_tables), self.warehouse).start(
            self.args.every
        ).awaitTermination()

    @_command("query", "--inputs", "--at", "--output")
    def query(self) -> DataFrame | None:
        """Run a named query."""
        query_fn = QUERIES[self.args.query]
        kwargs = {"as_of": self.now} if _accepts_parameter(query_fn, "as_of") else {}
        result = query_fn(self.spark, self.args.inputs, **kwargs)
        return result.write.parquet(self.args.output) if self.args.output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barflow", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(run=method)
            for option in method.options:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the active Spark session, creating a session if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    result = args.run(
        Commands(
            SparkSession.getActiveSession() or build_session(settings=settings), args
        )
    )
    if result is not None:
        result.show(truncate=False)
