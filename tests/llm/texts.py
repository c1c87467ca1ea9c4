"""Helpers for building small test corpora. All text, languages and insults here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.corpus import DOCUMENTS
from barflow.llm.stored import BROADCAST_ROWS_SETTING
from tests.builders import make_df

# Disable broadcasts so that small tables exercise the shuffle joins used for large ones.
NO_BROADCASTS = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SYLLABLES = {
    "ka": "ka ki ko ta to na ni mu ru sa".split(),
    "bl": "bler dwen gry phä öst ech vel zwü".split(),
    "ru": "да не мо ли ко ст пр ве".split(),
}

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "key row score kept sketch verdict length offset bytes spans term node words rank toxic trusted".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Twice THE same",
    "twice the\nsame",
    "ÉÀ İstanbul ΟΔΟΣ é no\xa0break\N{EM SPACE}space \x85 \x1c\x00",
    "日本語のテキスト 😀 𝒜𝒷 1234567 ½",
    "it's  we'll 'RE !'s a×b \n\n<|endoftext|> x<|endoftext|><|startoftext|> <s> <|end  ",
    "#$% 12 ... |",
]


def make_text(seed: object, n_words: int, language: str = "ka") -> str:
    """Generate deterministic text of `n_words` words, each with one to five syllables."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def with_edge_case_rows(
    texts: Sequence[str | None], long_words: int = 30_000
) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0 to `texts`, then append edge-case and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, make_text("long", long_words), "x" * 5000])
    )
    return [
        *rows,
        *[(-1, make_text("twice", 90))] * 2,
        (-1, make_text("other", 90)),
        (None, make_text("no id", 90)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text, ...) rows, adding columns with conflicting names."""
    return (
        make_df(spark, DOCUMENTS, rows)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        .repartition(3)
    )


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.compare.collect_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def words_of(text: str | None) -> list[bytes]:
    """Encode `text` as UTF-8, lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()
