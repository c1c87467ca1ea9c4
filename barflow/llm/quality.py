"""Quality filtering by a text's log-likelihood ratio under a trusted-text model and a raw-corpus model.

Both models are multinomials over hashed unigrams and bigrams, as in importance resampling for data selection (Xie
et al., 2023). Only built-in Spark expressions are used, and scoring does not shuffle text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.corpus import let
from barflow.llm.stored import ScratchTable

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Reject texts whose n-grams are on average about 25% or more less likely in trusted text than in the corpus.
MIN_LOG_RATIO = -0.3

# In Java regexes, whitespace is the space plus the ASCII control characters from tab to carriage return.
_WORD = r"\S+"

# Matches a run of ASCII punctuation or a run of other non-whitespace characters.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 16_384, prior: float = 4.0
) -> list[float]:
    """Estimate ln(P(bucket | `trusted`) / P(bucket | `docs`)) for each hash bucket from all texts in both inputs.

    `prior` is a pseudocount added to both a bucket's trusted count and its expected count under the corpus model.
    This keeps sparse buckets near 0, and all log ratios are 0 if `trusted` is empty.
    """
    labelled_texts = docs.select("text", F.lit(False).alias("trusted")).union(
        trusted.select("text", F.lit(True))
    )
    pairs = labelled_texts.select(
        "trusted", _tokenize(_text_or_empty()).alias("tokens")
    ).select("trusted", F.explode(_token_pairs(F.col("tokens"))).alias("pair"))
    ngrams = pairs.select(
        "trusted", F.stack(F.lit(2), *_ngram_hashes(F.col("pair"))).alias("gram")
    )
    counts = ScratchTable(
        ngrams.groupBy(F.pmod("gram", buckets).alias("bucket")).agg(
            F.count_if("trusted").alias("target"),
            F.count_if(~F.col("trusted")).alias("raw"),
        )
    ).rows
    scale = counts.agg(
        F.coalesce(F.try_divide(F.sum("target"), F.sum("raw")), F.lit(0.0))
    ).first()[0]
    log_ratios = dict(
        counts.select(
            "bucket", F.ln((F.col("target") + prior) / (F.col("raw") * scale + prior))
        ).collect()
    )
    return [log_ratios.get(bucket, 0.0) for bucket in range(buckets)]


def score_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute quality metrics over each document's full text and flag whether it is ``kept``.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_symbols`` counts the characters
    ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by a repeated trigram. ``base_failed`` flags short or repetitive texts. Other texts are kept if
    their mean ``log_ratio`` per n-gram is at least `min_log_ratio`.

    Rows are scored independently, so duplicate rows and null ids need no special handling, and empty input gives
    an empty result. Null or empty texts score 0 on every metric and are not kept.
    """
    text = _text_or_empty()
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    metrics = docs.select(
        "doc_id",
        let(F.regexp_extract_all(text, F.lit(_WORD), 0), _word_stats).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ).alias("n_dup_lines"),
        let(_tokenize(text), lambda tokens: _mean_log_ratio(tokens, log_ratios)).alias(
            "log_ratio"
        ),
    ).select("*", "words.*")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100L * n_repeat_words > {MAX_REPEAT_PERCENT}L * n_words"
    )
    return metrics.select(
        "doc_id",
        *(F.col(name).cast("long") for name in count_columns),
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("log_ratio") >= min_log_ratio)).alias("kept"),
        "log_ratio",
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _drop_first(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, F.size(items))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _token_pairs(tokens: Column) -> Column:
    """Pair each token with the next one; the last token is paired with null."""
    return F.arrays_zip(_drop_first(tokens, 0), _drop_first(tokens, 1))


def _ngram_hashes(pair: Column) -> list[Column]:
    """Return the unigram hash of the pair's first token and the bigram hash of the pair."""
    return [F.xxhash64(pair["0"]), F.xxhash64(pair, F.lit(2))]


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[float]) -> Column:
    lookup_table = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<double>")

    def add_log_ratios(acc: Column, pair: Column) -> Column:
        return sum(
            (
                lookup_table[F.pmod(ngram_hash, len(log_ratios))]
                for ngram_hash in _ngram_hashes(pair)
            ),
            acc,
        )

    return F.aggregate(_token_pairs(tokens), F.lit(0.0), add_log_ratios) / F.greatest(
        2 * F.size(tokens), F.lit(1)
    )


def _word_stats(words: Column) -> Column:
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.when(F.size(words) > 3, let(_trigram_hashes(words), _count_words_in_repeats))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _trigram_hashes(words: Column) -> Column:
    """Return the 64-bit hash of each word trigram."""
    shifted = (F.slice(words, start, F.size(words) - 2) for start in (1, 2, 3))
    return F.transform(F.arrays_zip(*shifted), lambda trigram: F.xxhash64(trigram))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words covered by a repeated trigram. Sorting makes duplicates adjacent, so the cost is O(n log n)."""

    def starts_if_equal(left: Column, right: Column) -> Column:
        return F.when(
            left["hash"] == right["hash"], F.array(left["start"], right["start"])
        ).otherwise(F.array())

    def count_covered_words(sorted_windows: Column) -> Column:
        starts = F.flatten(
            F.zip_with(sorted_windows, _drop_first(sorted_windows, 1), starts_if_equal)
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda start: F.sequence(start, start + 2))
                )
            )
        )

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(indexed_windows), count_covered_words)
    )
