"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.byte_pairs import BytePairTokenizer, read_definition
from barflow.llm.corpus import normalized_text
from barflow.llm.kernels import from_bytes, map_texts, sizes_to_offsets, concat_ranges
from barflow.llm.packing_plan import Pattern, plan_sequences
from barflow.llm.stored import ScratchTable
from barflow.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `separator_id` and split the result into pieces if it exceeds `capacity`.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian unsigned 32-bit
    integers. A null or empty text yields one piece containing only the separator; long texts are never truncated.
    Duplicate rows and rows with a null id each produce their own pieces. Empty input gives an empty result.
    """
    definition = read_definition(tokenizer_path)

    def tokenize_and_split(batches):
        tokenizer = BytePairTokenizer(definition)
        for batch in batches:
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4", copy=False)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(sizes)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(sizes), n_pieces)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": from_bytes(
                        ids.view(np.uint8), 4 * sizes_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), normalized_text())
    return map_texts(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, replacing existing columns with those names.

    Only the ``length`` histogram is collected to the driver. The resulting plan maps the n-th piece of each length
    to a position. Pieces of equal length are ordered by their other columns, so the result is independent of
    partitioning. Raises ValueError if any length is not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    pieces = ScratchTable(pieces.drop("sequence_id", "offset")).rows
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")

    slots = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(counts)))
    )
    assignments = (
        _rank_within_length(pieces)
        .join(slots, "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    return assignments.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign a zero-based rank within each length, salting the window key so skewed lengths are ranked in parallel."""
    n_salts = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.select("length", F.struct("*").alias("row")).withColumn(
        "lane", F.pmod(F.xxhash64("row"), n_salts)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("lane_start"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("row")) - 1
    )
    return salted.join(salt_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("lane_start") + local_rank
    )


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Map each length in each pattern to a rank range and its positions. The capacity bounds the table size."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pieces, repeats in patterns:
        offset = 0
        for length, copies in sorted(pieces.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * repeats,
                    sequence_id,
                    offset,
                    copies,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
