"""Document fingerprinting with closed syncmers (Edgar, 2021), using built-in Spark expressions.

A word k-mer is an anchor if its first or last s-mer has the minimum hash among its s-mers. Selection depends only
on the k-mer itself, so a shared passage yields the same anchors regardless of position, and consecutive anchors
are at most k - s words apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.llm.corpus import let

KMER = 8
SMER = 2

# Texts below this many code points have too few words to fingerprint reliably, so they also get character anchors.
SHORT_TEXT = 256

# Match a word, or a single character in scripts written without spaces: Thai to Khmer, Chinese and Japanese.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}"
_WORD = rf"[^\x00-\x20{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"

_HASH_DIGITS = 6


def extract_anchors(text: Column, k: int = KMER, s: int = SMER) -> Column:
    """Return the full text's word-level closed syncmers, in order, as structs of 0-based ``position`` and ``hash``.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. Null text has no anchors.
    """
    return _closed_syncmers(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0), k, s
    )


def fingerprint(text: Column, k: int = KMER, s: int = SMER) -> Column:
    """Build a fingerprint string that encodes, in order, each anchor's hash and distance from the previous anchor.

    The string starts with a hash of the full text, is never empty, and is identical for identical texts. Null text
    is treated as empty. Rows are processed independently, and a long text's fingerprint is about a third its size.
    """
    text = F.coalesce(text, F.lit(""))
    chars = F.when(F.length(text) < SHORT_TEXT, F.split(text, "")).otherwise(F.array())
    encoded = (
        let(found, _encode_anchors)
        for found in (extract_anchors(text, k, s), _closed_syncmers(chars, k, s))
    )
    return F.concat_ws(" ", F.hex(F.xxhash64(text)), *encoded)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient (0 to 1) of two fingerprints.

    Anchors match when both their hash and their distance from the previous anchor are equal. The score is 1 for
    identical texts and approximates the fraction of text the two documents share.
    """

    def dice(left_set: Column, right_set: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(left_set, right_set))
            / (F.size(left_set) + F.size(right_set))
        )

    left, right = (F.array_distinct(F.split(side, " ")) for side in (left, right))
    return let(
        left, lambda left_set: let(right, lambda right_set: dice(left_set, right_set))
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return (``first``, ``second``) position structs for the anchors shared by two `extract_anchors` arrays.

    A copied passage appears as a run with a constant offset. A repeated anchor matches only once, pairing its
    last occurrence in `left` with its first occurrence in `right`.
    """

    def tag_side(found: Column, side: int) -> Column:
        return F.transform(
            found,
            lambda x: F.struct(
                x["hash"].alias("hash"),
                F.lit(side).alias("side"),
                x["position"].alias("at"),
            ),
        )

    def match_adjacent(sorted_anchors: Column) -> Column:
        def match_next(anchor: Column, index: Column) -> Column:
            next_anchor = F.get(sorted_anchors, index + 1)
            is_match = (anchor["hash"] == next_anchor["hash"]) & (
                anchor["side"] < next_anchor["side"]
            )
            return F.when(
                is_match,
                F.struct(
                    anchor["at"].alias("first"), next_anchor["at"].alias("second")
                ),
            )

        return F.sort_array(F.array_compact(F.transform(sorted_anchors, match_next)))

    return let(
        F.sort_array(F.concat(tag_side(left, 0), tag_side(right, 1))), match_adjacent
    )


def _closed_syncmers(tokens: Column, k: int, s: int) -> Column:
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    span = k - s + 1

    def hash_smers(arr: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(arr) - s)
        return F.transform(
            starts,
            lambda start: F.xxhash64(*(arr[start + offset] for offset in range(s))),
        )

    def select_anchors(smers: Column) -> Column:
        def is_closed(start: Column) -> Column:
            return F.least(smers[start], smers[start + (span - 1)]) == F.array_min(
                F.slice(smers, start + 1, span)
            )

        def build_anchor(start: Column) -> Column:
            return F.struct(
                start.alias("position"),
                F.xxhash64(F.slice(smers, start + 1, span)).alias("hash"),
            )

        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size(smers) - span), is_closed),
            build_anchor,
        )

    return let(
        tokens,
        lambda arr: F.when(
            F.size(arr) >= k, let(hash_smers(arr), select_anchors)
        ).otherwise(F.array()),
    )


def _encode_anchors(found: Column) -> Column:
    """Encode each anchor as a hex string: its distance from the previous anchor followed by its truncated hash."""

    def encode_anchor(anchor: Column, index: Column) -> Column:
        distance = anchor["position"] - F.coalesce(
            F.get(found, index - 1)["position"], F.lit(-1)
        )
        return F.hex(
            distance.cast("long") * 16**_HASH_DIGITS
            + F.pmod(anchor["hash"], 16**_HASH_DIGITS)
        )

    return F.transform(found, encode_anchor)
