"""Corpus readers and column expressions shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.sources import storage

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"

_SMALL_TABLE_BYTES = 64 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it only if it is small and has fewer files than cores."""
    path = f"{data_dir}/documents.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    docs_df = spark.read.schema(DOCUMENTS).parquet(path)
    if (
        len(docs_df.inputFiles()) < parallelism
        and storage.size_in_bytes(spark, path) < _SMALL_TABLE_BYTES
    ):
        return docs_df.repartition(parallelism, "doc_id")
    return docs_df


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which holds binary quality and toxicity labels for a subset of documents."""
    return spark.read.schema(LABELS).parquet(f"{data_dir}/labels.parquet")


def normalized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a non-null key for joining results back to documents. Only duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo `n_folds` equals `fold`. False for null IDs."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by lowest hash of the unique `key_col`. The result is independent of partitioning."""
    scaled_hash = F.xxhash64(key_col) / 2.0**64 + 0.5
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(scaled_hash <= fraction).orderBy(scaled_hash, key_col).limit(max_rows)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once per row even if `body` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda x: body(x))[0]
