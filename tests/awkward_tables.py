"""Generate small input tables covering edge cases and malformed values.

All data is synthetic, including the deliberately corrupted CSV and JSON payloads.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from pyspark.sql import SparkSession

from barflow.sources.schemas import INPUTS

SYMBOLS = ["HOT", "A.B", "C-D", "hot", "HOT ", "007", "Ünï/%", "FLAT", "NEW", "X.csv"]
ACCOUNTS = list(range(1, 25))
BAD_PRICES = [None, nan, inf, -inf, 0.0, -1.0]
BAD_NUMBERS = [
    None,
    "",
    "N/A",
    "$1,234.50",
    "1e3",
    " 5",
    "5\n",
    "+5",
    ".5",
    "5.",
    "NaN",
    "٣",
]
STATUSES = [
    "filled",
    "filled",
    "canceled",
    "expired",
    "rejected",
    "new",
    "partially_filled",
    "FILLED",
]
ACTIONS = [
    "BUY 12 shares @ ~$1234.50 (~$15,000, 72% confidence)",
    "SELL 3 shares (stop-loss hit: -2.35%)",
    "SELL 7 shares (take-profit: 5.10%)",
    "SELL 1.5 shares (signal)",
    "HOLD (keeping 12 shares, P/L: 0.42%)",
    "SKIP (order already pending)",
    "SKIP (not enough cash for 1 share, need ~$-3.10)",
    "SKIP (no position, no buy signal)",
    "BUYOUT ~$x\n~$5 1.2.3%) 99999999999999999999 shares",
    " BUY 1 shares",
    "sell 2 shares",
    "NONE é",
    None,
]
# Daylight saving time starts on this night in the test session's time zone.
DST_NIGHT = datetime(2024, 3, 10, 1, 30)


class _TableGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def symbol(self):
        return self.mostly("HOT", SYMBOLS, 0.65)

    def account(self):
        return self.mostly(1, [*ACCOUNTS, 99], 0.65)

    def amount(self, low, high):
        return self.mostly(
            f"{self.uniform(low, high):.2f}",
            [*BAD_NUMBERS, "0", "-0.0", "-7", "100"],
            0.2,
        )

    def moment(self):
        return DST_NIGHT + timedelta(
            seconds=self.randrange(0, 6000, 10),
            microseconds=self.choice([0, 0, 999999]),
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8) + rows[:1] * 30
        self.shuffle(rows)
        return rows

    def bars(self, n_days, drift, last_day=date(2024, 7, 2), flat=False):
        close = 50.0
        for days_back in range(n_days, 0, -1):
            day = last_day - timedelta(days_back - 1)
            halted = flat or 70 < days_back < 90
            close = (
                close
                if halted
                else round(close * (1 + drift[days_back] + self.gauss(0, 0.01)), 4)
            )
            for version in range(self.mostly(1, [0, 2, 3], 0.06)):
                spread = [0 if halted else self.uniform(-0.2, 1) for _ in range(3)]
                prices = [
                    close + spread[0],
                    close + spread[1],
                    close - spread[2],
                    close,
                ]
                yield (
                    day,
                    *(self.mostly(price, BAD_PRICES, 0.005) for price in prices),
                    self.mostly(
                        0 if halted else self.randrange(10**6), [None, -1], 0.01
                    ),
                    datetime(2024, 7, 3) + timedelta(version),
                )

    def daily_bars(self):
        market_returns = [self.gauss(0, 0.01) for _ in range(1600)]
        history_lengths = zip(SYMBOLS, [1599, 200, 130, 58, 30, 150, 90, 100])
        rows = [
            (symbol, *bar)
            for symbol, n in history_lengths
            for bar in self.bars(n, market_returns, flat=symbol == "FLAT")
        ]
        return self.with_copies(rows)

    def index_bars(self):
        bars = self.bars(30, [0.0] * 31, last_day=date(2024, 6, 27))
        return self.with_copies([bar for bar in bars if bar[0].weekday() < 5])

    def csv_text(self):
        header = self.choice(
            [
                "Date,Close,High,Low,Open,Volume",
                "﻿date,open,high,low,close,adj close,volume",
                "Price,Close,High,Low,Open,Volume\nTicker,X,X,X,X,X\nDate,,,,,",
                "close,VOLUME,Close,close,High,Low,Open",
                "Close,High,Low,Open,Volume",
            ]
        )
        lines = [header]
        for _ in range(self.choice([0, 15, 15, 15])):
            day = str(date(2024, 7, 6) - timedelta(self.randrange(20)))
            edge_case_dates = [
                f"{day} 00:00:00",
                "2024-02-30",
                "2017-12-29",
                "2024-6-3",
                "",
                "date",
                f" {day}",
            ]
            n_values = self.mostly(header.split("\n")[0].count(","), [0, 2, 8], 0.05)
            edge_case_values = [
                "",
                "12.0",
                "12.5",
                "0",
                "-0",
                "-3",
                "1e3",
                '"1,200"',
                " 4",
            ]
            values = [
                self.mostly(str(self.randrange(40, 60)), edge_case_values, 0.06)
                for _ in range(n_values)
            ]
            lines.append(",".join([self.mostly(day, edge_case_dates), *values]))
        text = "\n".join(lines) + self.choice(["", "\n", "\n\n"])
        return self.mostly(
            text,
            [text.replace("\n", "\r\n"), None, "", "\n", "<html>", text[:-4]],
            0.35,
        )

    def bar_files(self):
        return [
            (
                file_id,
                f"{self.symbol()}.csv",
                datetime(2024, 7, self.randrange(2, 6)),
                self.csv_text(),
            )
            for file_id in self.sample(range(60), 60)
        ]

    def market_trades(self):
        rows = []
        for trade_id in range(1200):
            traded_at = self.moment()
            price = self.mostly(round(100 + self.gauss(0, 0.9), 1), BAD_PRICES)
            reported_at = traded_at + timedelta(
                seconds=self.choice([-1.5, 0.25, 60, 60.000001, 9000])
            )
            shares = self.mostly(self.randrange(1, 500), [None, 0, -5], 0.05)
            rows.append(
                (
                    trade_id,
                    self.symbol(),
                    traded_at,
                    reported_at,
                    price,
                    shares,
                    self.choice(["V", "unknown", None]),
                )
            )
        end = DST_NIGHT + timedelta(1)
        latest_prices = zip(SYMBOLS[1:], BAD_PRICES)
        return self.with_copies(
            rows
            + [
                (-n - 1, pair[0], end, end, pair[1], 1, "V")
                for n, pair in enumerate(latest_prices)
            ]
        )

    def model_scores(self):
        rows = []
        for score_id in range(700):
            day = date(2024, 7, 3) - timedelta(self.randrange(70))
            p_up = self.mostly(
                self.choice([0.57, 0.58, 0.6, 0.65, 0.7, self.random()]),
                [None, nan, 1.5, 0.0, 1.0],
            )
            prediction = self.mostly(self.choice([0, 1, 1]), [None, 2])
            scored_at = datetime(2024, 7, self.randrange(1, 3))
            rows.append(
                (
                    score_id,
                    self.symbol(),
                    day,
                    self.choice(["rf", "gb", "RF"]),
                    prediction,
                    p_up,
                    scored_at,
                )
            )
        confidences = [0.7, 0.65, 0.6, 0.625, 0.70005, 0.875, 0.61235, nan]
        latest_scores = [
            (symbol, date(2024, 7, 4), "rf", 1, p_up, DST_NIGHT)
            for symbol, p_up in zip(SYMBOLS, confidences)
        ]
        return self.with_copies(
            rows + [(-n - 1, *score) for n, score in enumerate(latest_scores)]
        )

    def accounts(self):
        statuses = ["ACTIVE", None]
        return [
            (
                n,
                self.choice(statuses),
                self.amount(-9e3, 9e4),
                self.amount(9e4, 11e4),
                None,
            )
            for n in ACCOUNTS
        ]

    def watchlists(self):
        return [
            (n, rank * 2, self.symbol())
            for n in [*ACCOUNTS[:-1], 99]
            for rank in range(self.randrange(1, 12))
        ]

    def open_positions(self):
        return [
            (
                account_id,
                symbol,
                self.mostly(
                    str(self.randrange(1, 50)),
                    [*BAD_NUMBERS, "3.0", "2.5", "-4", "0"],
                    0.3,
                ),
                self.amount(96, 101),
                self.amount(90, 110),
                self.amount(-50, 50),
                self.mostly(
                    self.choice(["-0.02", "0.05", "0.02675", "-0.00001", "0.00125"]),
                    BAD_NUMBERS,
                ),
                self.moment(),
            )
            for account_id in ACCOUNTS
            for symbol in sorted({self.symbol() for _ in range(self.randrange(5))})
        ]

    def order(self, order_id):
        return (
            order_id,
            self.account(),
            self.symbol(),
            self.mostly(self.choice(["buy", "sell"]), ["BUY", "short"], 0.05),
            self.mostly("filled", STATUSES, 0.4),
            self.amount(1, 9),
            self.mostly(
                self.choice(["0.1", "0.2", "0.3", "1", "5"]), [*BAD_NUMBERS, "0", "-2"]
            ),
            self.amount(90, 110),
            self.mostly(
                self.moment(), [datetime(2024, month, 20) for month in (1, 5, 6)], 0.3
            ),
            datetime(2024, 7, self.randrange(1, 4)),
        )

    def broker_orders(self):
        return [self.order(order_id) for order_id in range(400)]

    def order_updates(self):
        return self.with_copies(
            [
                (update_id, *self.order(self.randrange(300, 450)))
                for update_id in range(-50, 150)
            ]
        )

    def run_time(self):
        day = date(2024, 7, 2) - timedelta(self.randrange(45))
        return self.mostly(
            f"{day}T1{self.randrange(2)}:00:00",
            ["06/14/2024 09:35", "2024-02-30T10", "", str(day)],
        )

    def run_log(self):
        rows = []
        for run_id in range(260):
            trades = [
                self.mostly(
                    (
                        "t",
                        self.mostly(self.symbol(), [None]),
                        "BUY",
                        self.choice(ACTIONS),
                        confidence,
                    ),
                    [None],
                )
                for confidence in self.sample(
                    [0.59, 0.6, 0.9, None, nan], self.randrange(4)
                )
            ]
            portfolio_value = self.mostly(
                str(self.randrange(95, 105)), [*BAD_NUMBERS, "0", "-5"], 0.2
            )
            nested_fields = (None, self.mostly(trades, [None]))
            rows.append(
                (
                    run_id,
                    self.account(),
                    self.run_time(),
                    self.amount(-10, 90),
                    portfolio_value,
                    *nested_fields,
                )
            )
        return self.with_copies(rows)

    def json_text(self):
        runs = []
        for _ in range(self.randrange(4)):
            trades = [
                {
                    "action": self.choice(ACTIONS),
                    "confidence": self.choice([0.5, "high", None]),
                },
                {},
            ]
            run = {
                "run_time": self.mostly(self.run_time(), [None]),
                "cash": self.amount(0, 10),
                "portfolio_value": self.amount(0, 10),
                "signals": self.mostly(
                    {
                        self.symbol(): self.choice(["BUY", "buy", None])
                        for _ in range(3)
                    },
                    [None],
                ),
                "trades": self.mostly(trades, [None, [], [None], "none"], 0.3),
                "Cash": "1",
            }
            runs.append(
                {key: value for key, value in run.items() if self.random() > 0.1}
            )
        text = json.dumps(
            runs, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            None,
            "",
            text[:-1],
            text + "x",
            text + text,
            f"{text},{text}",
            "{}",
            "[{}, 1]",
            "[null]",
            "[[]]",
        ]
        return self.mostly(
            text.replace("\n", self.choice(["\n", "\r\n"])), malformed, 0.35
        )

    def log_files(self):
        return [
            (file_id, self.account(), DST_NIGHT, self.json_text())
            for file_id in self.sample(range(90), 90)
        ]


def write_tables(spark: SparkSession, output_dir: Path, seed: int = 7) -> None:
    """Write each input table as a directory of three Parquet files."""
    generator = _TableGenerator(seed)
    for table, schema in INPUTS.items():
        df = spark.createDataFrame(getattr(generator, table)(), schema)
        df.repartition(3).write.parquet(str(output_dir / f"{table}.parquet"))
