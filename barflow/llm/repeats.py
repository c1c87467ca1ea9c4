"""Exact substring deduplication: remove every long passage that repeats in a corpus (Lee et al., 2022).

Suffixes starting at seeds (see `suffix_arrays`) are added in batches to a `SuffixIndex`, which finds those that
share a seed. Only their excerpts are shuffled. Excerpts are partitioned by seed, and each task extends the
matches in both directions. Skewed seeds with too many distinct excerpts are first split using longer seeds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.corpus import document_key, let
from barflow.llm.kernels import SLICE_BYTES, map_texts, substrings, rebatch_by_key
from barflow.llm.stored import ScratchTable, materialize_result
from barflow.llm.suffix_arrays import extract_excerpts, repeated_spans
from barflow.llm.suffix_index import SuffixIndex
from barflow.operators.partitioning import repartition_by_keys


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for removing repeats of at least `min_bytes`. All other fields affect only performance.

    `batches` is the number of indexing batches. `crowd` is the maximum number of excerpts compared per seed.
    """

    min_bytes: int = 400
    seed_bytes: int = 48
    batches: int = 4
    crowd: int = 256

    def seed_lengths(self) -> list[int]:
        """Return the seed length used to group excerpts, followed by the longer ones used to split skewed groups."""
        initial = min(self.seed_bytes, self.min_bytes)
        return sorted(
            {initial, self.min_bytes - (self.min_bytes - initial) // 11, self.min_bytes}
        )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` (``start``, ``end``) and ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a window of ``min_bytes`` that also occurs elsewhere, in the same text
    or another, overlapping or not. All occurrences are removed, and matches never cross document boundaries.

    Returns one row per input row, including null ids. Null texts are treated as empty, texts shorter than a window
    are unchanged, and long texts are searched in full. Duplicate rows count as repeats. Empty input yields no rows.
    """
    spans_df = _with_spans(docs.select("doc_id", "text"), settings)
    kept = _concat_kept_bytes(whole_characters=False).cast("binary")
    return spans_df.select(
        "row.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        kept.alias("kept"),
    )


def strip_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the passages found by `remove_repeats` from ``text``, preserving all rows and columns of `docs`.

    Partially matched characters are removed entirely. Null texts stay null, and a text may become empty.
    """
    text = F.when(
        F.size("spans") > 0, _concat_kept_bytes(whole_characters=True)
    ).otherwise(F.col("row.text"))
    return (
        _with_spans(docs, settings)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each input ``row`` as a struct, with its text's ``bytes`` and their sorted repeated ``spans``."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed_df = docs.select(
        document_key(), text_bytes.alias("bytes"), F.struct("*").alias("row")
    )
    spans = materialize_result(
        docs.sparkSession,
        lambda: _find_spans(keyed_df.select("key", "bytes"), settings),
    )
    spans_by_key = spans.rows.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    return keyed_df.join(spans.lookup(spans_by_key), "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _find_spans(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the maximal repeated spans of ``bytes`` as rows of ``key``, ``start`` and ``end``."""
    spark = texts.sparkSession
    seed_lengths = settings.seed_lengths()
    candidates = materialize_result(
        spark, lambda: _find_candidate_positions(texts, settings)
    ).rows

    def extract(data: Column) -> Column:
        return F.transform(
            "places",
            lambda x: x.withField(
                "bytes", F.substring(data, x["start"] + 1, x["length"])
            ),
        )

    excerpts = texts.join(candidates.hint("shuffle_hash"), "key").select(
        "key", F.inline(let(F.col("bytes"), extract))
    )
    return _find_excerpt_spans(excerpts, seed_lengths, settings)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("long")
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.sum("opens").over(window_spec)
    )
    return (
        runs.groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_candidate_positions(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return, per ``key``, the positions (``places``) of excerpts whose seed occurs more than once in the corpus."""
    excerpts = _build_excerpts(
        texts, settings.min_bytes, settings.seed_lengths()[0], with_bytes=False
    )
    suffixes = ScratchTable(
        excerpts.selectExpr(
            "seed", "struct(key, start, length, seed_at) AS place", "uses"
        )
    ).rows
    batch_id = F.pmod(F.xxhash64("place.key"), settings.batches)
    with SuffixIndex(texts.sparkSession) as index:
        matches = [
            index.add(suffixes.where(batch_id == i)) for i in range(settings.batches)
        ]
    positions = reduce(DataFrame.union, matches).select("place.*")
    return positions.groupBy("key").agg(
        F.expr("collect_set(struct(start, length, seed_at)) AS places")
    )


def _find_excerpt_spans(
    excerpts: DataFrame, seed_lengths: list[int], settings: RepeatSettings
) -> DataFrame:
    """Return the maximal repeated spans in excerpts, each given as ``bytes`` at offset ``start`` of text ``key``.

    Duplicate excerpts count as repeats in full and are deduplicated before comparison. Once the seed length equals
    the window size, each excerpt is a single window and needs no further comparison.
    """
    seed_bytes, *longer_seeds = seed_lengths
    hashed = excerpts.selectExpr(
        "*", "substring(unhex(sha2(bytes, 256)), 1, 16) AS digest"
    )
    occurrences = ScratchTable(hashed if longer_seeds else hashed.drop("bytes")).rows
    aggs = [
        F.first(name).alias(name)
        for name in ("length", "seed_at", "bytes")
        if name in occurrences.columns
    ]
    distinct = ScratchTable(
        occurrences.groupBy("digest").agg(F.count("*").alias("copies"), *aggs)
    ).rows
    spans = distinct.where("copies > 1").selectExpr(
        "digest", "0 AS first", "length AS last"
    )

    if longer_seeds:
        seed_expr = f"substring(bytes, seed_at + 1, {seed_bytes}) AS seed"
        seeded = distinct.selectExpr("digest", "copies", "bytes", seed_expr)
        skewed_seeds = ScratchTable(
            seeded.groupBy("seed").count().where(F.col("count") > settings.crowd)
        )
        unskewed_df = seeded.join(skewed_seeds.lookup(), "seed", "left_anti")
        spans = spans.union(_compare_excerpts(unskewed_df, settings.min_bytes))
        if skewed_seeds.count:
            skewed_df = seeded.join(
                skewed_seeds.lookup(), "seed", "left_semi"
            ).selectExpr("digest AS key", "bytes")
            sub_excerpts = _build_excerpts(
                skewed_df, settings.min_bytes, longer_seeds[0], with_bytes=True
            )
            spans = spans.union(
                _find_excerpt_spans(sub_excerpts.drop("uses"), longer_seeds, settings)
            )

    joined_df = occurrences.select("key", "start", "digest").join(
        ScratchTable(spans).lookup(), "digest"
    )
    return _merge_spans(
        joined_df.selectExpr("key", "start + first AS start", "start + last AS end")
    )


def _build_excerpts(
    texts: DataFrame, window: int, seed_bytes: int, with_bytes: bool
) -> DataFrame:
    """Split each text into excerpts, including their ``bytes`` if `with_bytes` is set and their ``seed`` otherwise."""
    content_col = "bytes" if with_bytes else "seed"
    # Longer seeds put each byte in more excerpts, so reduce the batch size accordingly.
    batch_bytes = max(SLICE_BYTES * (window - seed_bytes + 1) // window, 1)

    def extract(batches):
        for batch in batches:
            result = extract_excerpts(batch["bytes"], window, seed_bytes)
            start, size = (
                (result.start, result.length)
                if with_bytes
                else (result.start + result.seed_at, seed_bytes)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(result.text),
                    "start": result.start.astype(np.int32),
                    "length": result.length.astype(np.int32),
                    "seed_at": result.seed_at.astype(np.int32),
                    "uses": 1 + result.recurs.astype(np.int64),
                    content_col: substrings(
                        batch["bytes"],
                        result.text,
                        start,
                        np.broadcast_to(size, start.shape),
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, length int, seed_at int, uses long, {content_col} binary"
    return map_texts(texts, extract, schema, "bytes", batch_bytes)


def _compare_excerpts(excerpts: DataFrame, window: int) -> DataFrame:
    """Return the repeated spans of excerpts that occur only once. Each task reads batches in seed order."""

    def compare(batches):
        for batch in rebatch_by_key(batches, "seed"):
            row_indices, starts, ends = repeated_spans(
                batch["bytes"], batch["seed"], window
            )
            spans = pa.record_batch(
                {
                    "digest": batch["digest"].take(row_indices),
                    "first": starts,
                    "last": ends,
                }
            )
            yield spans.filter(batch["copies"].to_numpy()[row_indices] == 1)

    # Partition by the seed's hash, or Spark could reuse an earlier join's shuffle and split its skewed partitions.
    partitioned = repartition_by_keys(
        excerpts.withColumn("lane", F.xxhash64("seed")), "lane"
    ).drop("lane")
    return map_texts(
        partitioned.sortWithinPartitions("seed"),
        compare,
        "digest binary, first long, last long",
        "bytes",
    )


def _concat_kept_bytes(whole_characters: bool) -> Column:
    """Concatenate the ``bytes`` outside the ``spans``."""
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))

    def extract_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _character_boundary(data, start, 1)
                end = _character_boundary(data, end, -1)
            return F.substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        return F.zip_with(
            starts,
            F.concat(F.col("spans.start"), F.array(F.length(data))),
            extract_segment,
        )

    return F.array_join(let(F.col("bytes"), extract_segments), "")


def _character_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to `offset` in the given `direction`."""
    candidates = [offset + direction * step for step in range(4)]
    mid_char = [
        F.substring(data, (i + 1).cast("int"), 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        for i in candidates
    ]
    return F.coalesce(
        *(
            F.when(~is_continuation, i)
            for is_continuation, i in zip(mid_char, candidates)
        ),
        offset,
    )
