"""Near-duplicate document detection using MinHash with LSH banding.

One duplicate cluster may cover much of the corpus, so the search avoids enumerating all pairs in an LSH bucket:

1. Identical shingle sets are deduplicated into one node.
2. Each bucket member is compared with the bucket's hub (its most central node), which connects most duplicates.
3. Only buckets that still span multiple components are processed further. Small buckets compare their remaining
   pairs. Members of large buckets are rebucketed by their rarest shingles (prefix filtering), which loses no matches.

Candidate pairs are filtered by signature agreement, then verified against the full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.components import component_roots
from barflow.llm.corpus import document_key, normalized_text
from barflow.llm.kernels import sizes_to_offsets, make_text_udf, words
from barflow.llm.shingles import minhash_signatures, shingle_sets
from barflow.llm.stored import ScratchTable, materialize_result


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. Two shingle sets match if their Jaccard similarity is at least `percent` / 100.

    With the defaults, a pair exactly at the threshold shares no band with probability about 2e-6. Buckets with
    more than `crowd` members use prefix filtering.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    crowd: int = 16

    @property
    def n_hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching hashes: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return math.floor(
            self.n_hashes * threshold
            - 5 * math.sqrt(self.n_hashes * threshold * (1 - threshold))
        )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with `overlap` shingles in common meet the Jaccard threshold."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept``.

    The full text is split on ASCII whitespace, with only A to Z lowercased. A text shorter than one shingle
    yields a single shingle; a text that is null or has no words yields none and never matches.

    Returns one row per input row. Different texts with the same id are assigned independently, and duplicate rows
    get identical results. Rows with null ids match normally but never supply the ``component_id``, which is null
    only if all ids in the component are. A row is kept if its id equals its ``component_id``. Empty input gives an
    empty result.
    """
    components = materialize_result(
        docs.sparkSession, lambda: _assign_components(docs, settings)
    ).rows
    return components.selectExpr(
        "key.doc_id",
        "n_shingles",
        "component_id",
        "key.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate `docs` to one row per component, keeping the lowest id (nulls last) and all columns.

    Texts without words are deduplicated only on id and text. If rows with the same id and text differ in other
    columns, the one whose JSON serialization sorts first is kept, so the result is independent of partitioning.
    """

    def find_duplicate_keys() -> DataFrame:
        keys = (
            _assign_components(docs, settings)
            .groupBy("key")
            .agg(F.count("*").alias("copies"), F.max("leads").alias("leads"))
        )
        return keys.where("NOT leads OR copies > 1").select("key", "leads")

    duplicate_keys = materialize_result(docs.sparkSession, find_duplicate_keys)
    keyed_rows = docs.select(document_key(), F.struct("*").alias("row"))
    deduplicated = keyed_rows.join(duplicate_keys.lookup(), "key", "left_anti")
    repeated_canonical_keys = duplicate_keys.rows.where("leads")
    if not repeated_canonical_keys.isEmpty():
        tied_rows = keyed_rows.join(
            duplicate_keys.lookup(repeated_canonical_keys), "key", "left_semi"
        )
        tiebreaker = F.to_json(F.col("row").dropFields("text"))
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key").agg(F.min_by("row", tiebreaker).alias("row"))
        )
    return deduplicated.select("row.*")


def _assign_components(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id``; ``leads`` flags a component's canonical key."""
    texts = docs.select(document_key(), normalized_text())
    sketches = ScratchTable(
        texts.select("key", _minhash_sketch(settings).alias("sketch")).select(
            "key", "sketch.*"
        )
    ).rows
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("anonymous"), "key")
    distinct_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("senior"),
            F.first("n_shingles").alias("size"),
            F.first("signature").alias("signature"),
        )
    )
    nodes = ScratchTable(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    ).rows

    roots = _SimilaritySearch(texts, nodes, settings).roots()
    node_roots = nodes.join(roots.lookup(), "node", "left").selectExpr(
        "digest", "senior", "coalesce(root, node) AS root"
    )
    canonical_keys = ScratchTable(
        node_roots.groupBy("root").agg(F.min("senior")["key"].alias("leader"))
    )
    by_digest = ScratchTable(
        node_roots.join(canonical_keys.lookup(), "root").select("digest", "leader")
    )
    assignments = sketches.join(by_digest.lookup(), "digest", "left").withColumn(
        "leader", F.coalesce("leader", "key")
    )
    return assignments.selectExpr(
        "key", "n_shingles", "leader.doc_id AS component_id", "key = leader AS leads"
    )


class _SimilaritySearch:
    """Similarity self-join over distinct shingle sets. Shingles are materialized only for nodes that share a bucket."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, settings: MinHashSettings):
        self._settings = settings
        band_bytes = 2 * settings.band_rows
        banded = nodes.selectExpr(
            "*", f"explode(sequence(0, {settings.bands - 1})) AS band"
        ).selectExpr(
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
            "node",
            "size",
        )
        shared_buckets = ScratchTable(
            banded.groupBy("bucket")
            .agg(F.count("*").alias("members"))
            .where("members > 1")
        )
        self._entries = ScratchTable(
            banded.join(shared_buckets.lookup(), "bucket")
        ).rows
        candidates = nodes.join(
            self._entries.select("node").distinct(), "node", "left_semi"
        )
        self._suspects = ScratchTable(
            candidates.select("node", "senior.key", "signature")
        )
        candidate_texts = texts.join(
            self._suspects.lookup(self._suspects.rows.drop("signature")), "key"
        )
        self._sets = ScratchTable(
            candidate_texts.dropDuplicates(["node"]).select(
                "node", _shingles(settings).alias("set")
            )
        ).rows

    def roots(self) -> ScratchTable:
        """Return the connected component ``root`` of each matched ``node``, excluding the roots themselves."""
        initial_roots = component_roots(self._confirmed(self._hub_pairs()))
        entries = self._entries.join(initial_roots.lookup(), "node", "left")
        entries = entries.withColumn("root", F.coalesce("root", "node"))
        unresolved_buckets = ScratchTable(
            entries.groupBy("bucket")
            .agg(F.expr("min(root) < max(root) AS divided"))
            .where("divided")
        )
        if not unresolved_buckets.count:
            return initial_roots
        entries = ScratchTable(
            entries.join(unresolved_buckets.lookup(), "bucket", "left_semi")
        ).rows
        is_small = F.col("members") <= self._settings.crowd
        small_buckets = entries.where(is_small).selectExpr(
            "bucket", "node", "root", "size", "size AS reach"
        )
        prefix_buckets = self._by_rare_shingles(
            entries.where(~is_small).select("node", "root", "size").distinct()
        )
        new_edges = self._confirmed(
            self._pairs_across_components(
                ScratchTable(small_buckets.unionByName(prefix_buckets)).rows
            )
        )
        if not new_edges.count:
            return initial_roots
        return component_roots(
            ScratchTable(initial_roots.rows.toDF("node", "peer").union(new_edges.rows))
        )

    def _hub_pairs(self) -> DataFrame:
        """Pair each bucket's members with its hub: the member whose buckets have the largest total size."""
        entries = self._entries
        centrality = F.sum("members").over(Window.partitionBy("node"))
        ranked = entries.withColumn(
            "hub", F.struct(centrality.alias("centrality"), "node", "size")
        )
        hubs = ScratchTable(ranked.groupBy("bucket").agg(F.max("hub").alias("hub")))
        size, hub_size = F.col("size"), F.col("hub.size")
        size_filter = self._settings.suffices(F.least(size, hub_size), size, hub_size)
        candidates = entries.join(hubs.lookup(), "bucket").where(size_filter)
        return candidates.where("node != hub.node").selectExpr(
            "node", "hub.node AS peer"
        )

    def _by_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Apply prefix filtering: bucket each node by every shingle that could be the rarest it shares with a match.

        A shingle's ``reach`` counts the node's shingles that are at least as frequent, which is an upper bound on
        the overlap. Shingles unique to one node create no bucket and only lower that bound.
        """
        postings = self._sets.join(nodes, "node").select(
            "node", "root", "size", F.explode("set").alias("bucket")
        )
        frequencies = ScratchTable(
            postings.groupBy("bucket")
            .agg(F.count("*").alias("holders"))
            .where("holders > 1")
        )
        by_frequency = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
        ranked = postings.join(frequencies.lookup(), "bucket").withColumn(
            "reach", F.row_number().over(by_frequency)
        )
        return ranked.where(f"100L * reach >= {self._settings.percent} * size").drop(
            "holders"
        )

    def _pairs_across_components(self, entries: DataFrame) -> DataFrame:
        """Return same-bucket pairs from different components whose sizes and overlap bounds allow a match.

        Every such pair has a node outside the bucket's main component, so that component is never self-joined.
        """
        size = F.col("size")
        max_overlap = F.col("reach")
        meets_threshold = self._settings.suffices
        bucket_stats = entries.groupBy("bucket").agg(
            F.expr("max(struct(reach - size, root)).root AS main_root"),
            F.min("size").alias("least_size"),
            F.expr("min(root) < max(root) AS divided"),
        )
        candidates = entries.join(
            ScratchTable(bucket_stats.where("divided")).lookup(), "bucket"
        )
        candidates = candidates.where(
            meets_threshold(max_overlap, size, F.col("least_size"))
        )
        peers = candidates.select(
            "bucket", F.struct("node", "root", "size", "reach").alias("peer")
        )
        non_main_candidates = candidates.where("root != main_root")
        pairs = non_main_candidates.join(peers, "bucket").where(
            "peer.root = main_root OR peer.root < root"
        )
        pairs = pairs.where(
            meets_threshold(
                F.least(max_overlap, F.col("peer.reach")), size, F.col("peer.size")
            )
        )
        return pairs.selectExpr("node", "peer.node AS peer")

    def _confirmed(self, pairs: DataFrame) -> ScratchTable:
        """Filter (``node``, ``peer``) pairs by signature agreement, then by exact Jaccard similarity."""
        settings = self._settings
        signature_pairs = _join_pair_values(
            pairs.distinct(), self._suspects.rows.select("node", "signature")
        )
        hashes_match = "at -> substring(ours, at, 2) = substring(theirs, at, 2)"
        agreement = F.expr(
            f"size(filter(sequence(1, {2 * settings.n_hashes}, 2), {hashes_match}))"
        )
        candidates = _join_pair_values(
            signature_pairs.where(agreement >= settings.min_agreement).select(
                "node", "peer"
            ),
            self._sets,
        )
        sizes = (
            F.size(shingles).cast("long")
            for shingles in (F.array_intersect("ours", "theirs"), "ours", "theirs")
        )
        return ScratchTable(
            candidates.where(settings.suffices(*sizes)).select("node", "peer")
        )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the node's value as ``ours`` and the peer's as ``theirs``.

    Hubs skew the ``peer`` join key. Joining on it last lets AQE see the true size of those partitions and split them.
    """
    return pairs.join(values.toDF("node", "ours"), "node").join(
        values.toDF("peer", "theirs"), "peer"
    )


def _minhash_sketch(settings: MinHashSettings) -> Column:
    """Return each text's shingle count, 128-bit shingle set digest and MinHash signature (low 16 bits per hash)."""

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(words(texts), settings.shingle_words)
        signatures = minhash_signatures(sets, settings.n_hashes).astype(np.uint16)
        columns = [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            pa.array([signature.tobytes() for signature in signatures], pa.binary()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    return make_text_udf(
        lambda: compute_sketches, "n_shingles long, digest binary, signature binary"
    )(F.col("text"))


def _shingles(settings: MinHashSettings) -> Column:
    def extract_shingles(texts: pa.Array) -> pa.ListArray:
        sets = shingle_sets(words(texts), settings.shingle_words)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    return make_text_udf(lambda: extract_shingles, "array<long>")(F.col("text"))
