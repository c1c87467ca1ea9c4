"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns. Inputs may be empty, contain duplicate rows, or have nulls in any column.

When run as a script, it writes each stage's output table and the final sequences, and resumes interrupted runs.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.corpus import read_labels
from barflow.llm.language_id import fit_languages
from barflow.llm.near_duplicates import drop_near_duplicates
from barflow.llm.queries import (
    TOXICITY_THRESHOLD,
    packing_manifest,
    fit_and_score_toxicity,
    training_sequences,
)
from barflow.llm.repeats import RepeatSettings, strip_repeats
from barflow.llm.stages import StageTable, run_stages, write_stages
from barflow.session import build_session

# The threshold is low enough to detect passages of over fifty words, even when the words are short.
REPEATED_PASSAGES = RepeatSettings(min_bytes=256)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labeled in the corpus."""
    return docs.where(~fit_languages(docs).verdict()["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.5 or higher. Null and empty texts are retained."""
    return docs.where(
        fit_and_score_toxicity(docs, read_labels(spark, sf_dir)) < TOXICITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row (lowest ID) per cluster. Texts without words are retained."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages from each text and recompute ``n_chars``. No rows are dropped."""
    return strip_repeats(docs, REPEATED_PASSAGES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence. A null or empty text yields a single separator token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output to shared storage for the next stage."""
    return run_stages(spark, STAGES, sf_dir)


def write_training_data(
    spark: SparkSession, data_dir: str, out_dir: str
) -> list[StageTable]:
    """Write the output of each cleaning stage, followed by the packed sequences with their token IDs."""
    sequences_stage = (
        "sequences",
        lambda _spark, docs, _data_dir: training_sequences(docs),
    )
    return write_stages(spark, [*STAGES[:-1], sequences_stage], data_dir, out_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run `write_training_data` on the active Spark session, or a new one, and list the output tables."""
    parser = argparse.ArgumentParser(description=write_training_data.__doc__)
    parser.add_argument(
        "--inputs",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for the results; give it again to resume",
    )
    args = parser.parse_args(argv)
    for table in write_training_data(
        SparkSession.getActiveSession() or build_session(), args.inputs, args.out
    ):
        print(
            f"{table.stage:<20} {table.rows:>14,} rows  {'reused' if table.reused else 'written':<8} {table.path}"
        )


if __name__ == "__main__":
    main()
