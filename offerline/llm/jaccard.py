"""Exact n-gram Jaccard similarity join and near-duplicate clustering using parity sketches.

1. Sketch every text (see ``parity``). Texts with identical shingle sets are treated as one set from then on.
2. Count block frequencies across all sketches. A set with more unique blocks than its maximum allowed distance
   cannot have a match, which prunes most of a corpus.
3. Join the remaining sets on their rarest blocks, using just enough that similar sets must share one
   (prefix filtering).
4. Compare candidate pairs by their compact sketches, then verify the close ones on their actual shingles.

Clustering does not need every edge. The sets in a block are first verified against one pivot each, so a million
near-duplicates cost about a million checks. After that, only sets still in different groups are compared,
in tiles of bounded size that emit no rows for pairs that are too far apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from offerline.llm.batches import (
    keeping_only_its_result,
    map_batches,
    map_rows,
    materialize_low_resource,
)
from offerline.llm.documents import (
    KEY_FIELD,
    document_key,
    with_document_key,
    prefilter_by_keys,
    sanitize_text,
)
from offerline.llm.parity import (
    SimilarityConfig,
    find_similar_sketches,
    build_compact_sketch,
)
from offerline.operators.components import connected_components
from offerline.operators.joins import lookup_join
from offerline.session import shuffle_partitions

# Retry with new pivots while a block has more than this many sets outside its largest group.
_MANY_OUTSIDERS = 1024
# Counting blocks is the largest shuffle, so the bands are split across this many sequential passes.
_COUNTING_PARTS = 2
# Approximate total number of shingles on each side of a tile.
_TILE_SHINGLES = 2**20


@dataclass(frozen=True)
class _Corpus:
    """Materialized tables used by the join. A ``node`` is a distinct shingle set that may have a match."""

    likeness: SimilarityConfig
    # One row per input row: key, n_shingles and the set's digest, which is null for an empty set.
    documents: DataFrame
    # One row per node: digest, plus the key and text of its first document.
    nodes: DataFrame
    # One row per node and band: n_shingles and the compact sketch in ``bits``.
    sketches: DataFrame
    # For each node and band: the blocks used as join keys, and the number of blocks unique to it.
    members: DataFrame


@keeping_only_its_result
def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace. A text that is null or has no words matches nothing.
    The similarity threshold is inclusive. ``is_first`` marks the representative document of each
    group, and ``key`` is the join key for :func:`deduplicate_by_group`.

    Rows are matched on text only, so rows that share an id may be in different groups, and duplicate
    rows get identical results. Null ids sort last; a group with only null ids has a null
    ``component_id``. Other columns are ignored.
    """
    corpus = _sketch_corpus(docs, likeness)
    digest_groups = corpus.nodes.join(_cluster_nodes(corpus), "node").select(
        "digest", "group_id"
    )
    assignments = lookup_join(
        corpus.documents, materialize_low_resource(digest_groups), ["digest"], "left"
    )

    # Without a group_id, fall back to grouping by digest, or by document key if the shingle set is empty.
    fallback_digest = F.when(F.isnull("group_id"), F.col("digest"))
    fallback_key = F.when(F.isnull("digest"), F.col("key"))
    assignments = materialize_low_resource(
        assignments.select(
            "key",
            "n_shingles",
            F.struct("group_id", fallback_digest, fallback_key).alias("group"),
        )
    )
    representatives = materialize_low_resource(
        assignments.groupBy("group").agg(_min_key().alias("first"))
    )
    return lookup_join(assignments, representatives, ["group"]).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("is_first"),
        "key",
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, preserving all columns."""
    representative_keys = groups.filter("is_first").select("key")
    return (
        with_document_key(docs)
        .dropDuplicates(["key"])
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    A set is identified by its smallest document id. Each pair has ``doc_a``, ``doc_b`` and ``similarity``. The
    mapping has each row's ``doc_id`` and ``set_id``, which is null for a text without words. Near-duplicates produce
    a quadratic number of pairs, so prefer :func:`near_duplicate_groups` unless you need the pairs themselves.
    """
    corpus = _sketch_corpus(docs, likeness)
    edges = _verified(
        _find_candidate_pairs(
            corpus.members.withColumn("group_id", F.col("node")), corpus
        ),
        corpus,
    )
    for side in "ab":
        edges = lookup_join(
            edges,
            corpus.nodes.select("node", "key.doc_id").toDF(side, f"id_{side}"),
            [side],
        )
    pair_cols = F.least("id_a", "id_b").alias("doc_a"), F.greatest(
        "id_a", "id_b"
    ).alias("doc_b")
    set_ids = (
        corpus.documents.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("key.doc_id").alias("set_id"))
    )
    membership = lookup_join(
        corpus.documents, materialize_low_resource(set_ids), ["digest"], "left"
    ).select("key.doc_id", "set_id")
    return edges.select(*pair_cols, "similarity"), membership


def _min_key() -> Column:
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]


def _sketch_corpus(docs: DataFrame, likeness: SimilarityConfig) -> _Corpus:
    texts = docs.select(document_key(), sanitize_text())
    doc_sketches = materialize_low_resource(
        _sketch_texts(texts, KEY_FIELD, likeness, compact=False)
    )
    by_band = doc_sketches.select("key", "digest", F.inline("bands")).withColumn(
        "owner", F.xxhash64("digest", "band")
    )
    unique_block_counts, shared_blocks = _count_blocks(by_band)

    shingle_sets = by_band.groupBy("owner", "digest", "distance").agg(
        _min_key().alias("key")
    )
    candidates = shingle_sets.join(unique_block_counts, "owner", "left").filter(
        F.coalesce("own_blocks", F.lit(0)) <= F.col("distance")
    )
    # A node is shuffled once per block, so give it a compact numeric id. Materializing the table
    # before assigning ids keeps them stable across task retries.
    nodes = materialize_low_resource(candidates.select("key", "digest").distinct())
    nodes = materialize_low_resource(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize_low_resource(
        prefilter_by_keys(texts, nodes, "key")
        .join(nodes, "key")
        .dropDuplicates(["key"])
    )

    sketches = materialize_low_resource(
        _sketch_texts(
            nodes.select("node", "text"), "node bigint", likeness, compact=True
        )
    )
    sketches = sketches.select("node", "n_shingles", F.inline("bands"))
    return _Corpus(
        likeness,
        documents=doc_sketches.select("key", "n_shingles", "digest"),
        nodes=nodes,
        sketches=sketches.select("node", "band", "n_shingles", "bits"),
        members=_select_rarest_blocks(sketches, shared_blocks),
    )


def _sketch_texts(
    texts: DataFrame, id_field: str, likeness: SimilarityConfig, compact: bool
) -> DataFrame:
    """Return each text's id (the first column), the size and digest of its shingle set, and one sketch per band."""
    id_col = texts.columns[0]

    def build_band_sketches(hashes: np.ndarray) -> Iterator[tuple]:
        for band, max_distance in likeness.bands(len(hashes)):
            bits = build_compact_sketch(hashes, band) if compact else None
            yield band, max_distance, likeness.blocks(hashes, band, max_distance), bits

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shingle_sets = list(likeness.hashed_shingles(batch["text"]))
            yield {
                id_col: batch[id_col],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in shingle_sets
                ],
                "bands": [list(build_band_sketches(hashes)) for hashes in shingle_sets],
            }

    bands_type = "array<struct<band: int, distance: int, blocks: array<bigint>, bits: array<bigint>>>"
    return map_batches(
        texts,
        transform,
        f"{id_field}, n_shingles bigint, digest binary, bands {bands_type}",
    )


def _count_blocks(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the number of blocks unique to each ``owner``, and the document frequency of each shared block."""
    block_aggs = (
        F.min("owner").alias("owner"),
        F.max("owner").alias("last_owner"),
        F.count("*").alias("holders"),
    )
    # Compute both results in one aggregation to avoid materializing a row per block.
    is_unique = F.col("owner") == F.col("last_owner")
    group_cols = F.when(is_unique, F.col("owner")).alias("owner"), F.when(
        ~is_unique, F.col("block")
    ).alias("block")

    def count_part(part: int) -> DataFrame:
        exploded = sketches.filter(f"band % {_COUNTING_PARTS} = {part}").select(
            "owner", F.explode("blocks").alias("block")
        )
        block_stats = exploded.groupBy("block").agg(*block_aggs)
        return materialize_low_resource(
            block_stats.groupBy(*group_cols).agg(
                F.sum(F.when(is_unique, 1).otherwise(F.col("holders"))).alias("n")
            )
        )

    counts = reduce(DataFrame.union, map(count_part, range(_COUNTING_PARTS)))
    return (
        counts.filter("owner IS NOT NULL").select(
            "owner", F.col("n").alias("own_blocks")
        ),
        counts.filter("block IS NOT NULL").select("block", F.col("n").alias("holders")),
    )


def _select_rarest_blocks(sketches: DataFrame, shared_blocks: DataFrame) -> DataFrame:
    """Select the shared blocks among each sketch's ``distance + 1`` rarest blocks (prefix filtering).

    This is lossless: the rarest block two similar sets share is preceded only by blocks on which they differ.
    """
    blocks = sketches.select(
        "node", "band", "distance", F.explode("blocks").alias("block")
    )
    sketch_window = Window.partitionBy("node", "band")
    ranked = lookup_join(blocks, shared_blocks, ["block"], "left").withColumns(
        {
            "place": F.row_number().over(
                sketch_window.orderBy(F.asc_nulls_first("holders"), "block")
            ),
            "own_blocks": F.count_if(F.isnull("holders")).over(sketch_window),
        }
    )
    rarest_blocks = ranked.filter("place <= distance + 1 AND holders IS NOT NULL")
    return materialize_low_resource(
        rarest_blocks.select("node", "band", "block", "own_blocks")
    )


def _cluster_nodes(corpus: _Corpus) -> DataFrame:
    """Return each ``node`` that has an edge, with a ``group_id`` identifying its connected component."""
    members = corpus.members.withColumn("group_id", F.col("node"))
    groups = members.select("node", "group_id").limit(0)
    # The text that the others were derived from has the fewest unique blocks, making it the best pivot.
    pivot_order = F.col("own_blocks")
    n_unmerged = math.inf
    for attempt in count():
        edges = _verified(_pair_with_pivots(members, pivot_order), corpus)
        groups = _merge_groups(groups, edges)
        members = _filter_multi_group_blocks(members, groups)
        if members.isEmpty():
            return groups
        # Sets just below the threshold will not merge with any pivot, so stop once the worst block barely improves.
        prev_unmerged = n_unmerged
        n_unmerged = _max_nodes_outside_largest_group(members)
        if not _MANY_OUTSIDERS < n_unmerged < 0.9 * prev_unmerged:
            break
        pivot_order = F.xxhash64(F.lit(attempt), "node")
    return _merge_groups(
        groups, _verified(_find_candidate_pairs(members, corpus), corpus)
    )


def _with_pivots(members: DataFrame, pivot_order: Column) -> DataFrame:
    pivots = members.groupBy("block").agg(
        F.min(F.struct(pivot_order, "node", "group_id")).alias("pivot")
    )
    return lookup_join(members, pivots, ["block"])


def _pair_with_pivots(members: DataFrame, pivot_order: Column) -> DataFrame:
    """Pair each node with the most frequent pivot across its blocks, excluding pivots in its own group."""
    candidates = _with_pivots(members, pivot_order).filter("group_id != pivot.group_id")
    pair_counts = candidates.groupBy(
        F.col("node").alias("a"), F.col("pivot.node").alias("b")
    ).count()
    return pair_counts.groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b"))


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    if edges.isEmpty():
        return groups
    return materialize_low_resource(
        connected_components(
            edges.select("a", "b").union(groups.select("node", "group_id"))
        )
    )


def _filter_multi_group_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Update each member's ``group_id`` and keep only the blocks that still span multiple groups."""
    assignments = members.drop("group_id").join(groups, "node", "left")
    assignments = materialize_low_resource(
        assignments.withColumn("group_id", F.coalesce("group_id", "node"))
    )
    multi_group_blocks = (
        assignments.groupBy("block")
        .agg((F.min("group_id") != F.max("group_id")).alias("mixed"))
        .filter("mixed")
    )
    return materialize_low_resource(
        lookup_join(assignments, multi_group_blocks.select("block"), ["block"])
    )


def _max_nodes_outside_largest_group(members: DataFrame) -> int:
    group_sizes = members.groupBy("block", "group_id").count()
    return (
        group_sizes.groupBy("block")
        .agg((F.sum("count") - F.max("count")).alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )


def _find_candidate_pairs(members: DataFrame, corpus: _Corpus) -> DataFrame:
    """Find node pairs (``a``, ``b``) from different groups whose compact sketches are close.

    Every such pair that shares a block is included. Blocks with the same pivot contain mostly the same nodes, so
    they are merged into one bucket (``circle``), to which each sketch is sent once. Within a bucket, nodes outside
    the pivot's group are compared with all nodes.
    """
    bucket_keys = ["circle", "band"]
    likeness = corpus.likeness
    outside_pivot_group = (F.col("group_id") != F.col("pivot.group_id")).alias(
        "outside"
    )
    bucket_nodes = _with_pivots(members, F.col("own_blocks"))
    bucket_nodes = bucket_nodes.select(
        F.col("pivot.node").alias("circle"),
        "band",
        "node",
        "group_id",
        outside_pivot_group,
    ).distinct()
    bucket_nodes = materialize_low_resource(
        bucket_nodes.join(corpus.sketches, ["node", "band"])
    )

    shingles_by_axis = {
        "row": F.when(F.col("outside"), F.col("n_shingles")),
        "column": F.col("n_shingles"),
    }
    tile_counts = (
        F.ceil(F.sum(n_shingles) / _TILE_SHINGLES).alias(f"{axis}s")
        for axis, n_shingles in shingles_by_axis.items()
    )
    bucket_nodes = lookup_join(
        bucket_nodes,
        materialize_low_resource(
            bucket_nodes.groupBy(*bucket_keys).agg(*tile_counts).filter("rows > 0")
        ),
        bucket_keys,
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        # Re-alias the columns so that Spark can distinguish the two sides of the self-cogroup.
        assigned = df.toDF(*df.columns).withColumn(
            hash_axis, F.pmod(F.xxhash64("node"), f"{hash_axis}s")
        )
        replicated = assigned.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)),
        )
        tile_keys = [*bucket_keys, "row", "column"]
        return replicated.repartition(
            shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    tiles = group_by_tile(bucket_nodes.filter("outside"), "row", "column").cogroup(
        group_by_tile(bucket_nodes, "column", "row")
    )
    candidates = tiles.applyInArrow(
        lambda left, right: find_similar_sketches(left, right, likeness),
        "a bigint, b bigint",
    )
    return candidates.distinct()


def _verified(pairs: DataFrame, corpus: _Corpus) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each pair and keep those that meet the threshold."""
    likeness = corpus.likeness

    def verify(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            left = likeness.shingles(row["text_a"])
            right = likeness.shingles(row["text_b"])
            intersection_size = len(left & right)
            union_size = len(left) + len(right) - intersection_size
            if intersection_size >= likeness.threshold * union_size:
                yield {
                    "a": row["a"],
                    "b": row["b"],
                    "similarity": intersection_size / union_size,
                }

    pairs = pairs_with_text = materialize_low_resource(pairs)
    for side in "ab":
        texts = prefilter_by_keys(
            corpus.nodes.select("node", "text").toDF(side, f"text_{side}"), pairs, side
        )
        pairs_with_text = lookup_join(pairs_with_text, texts, [side], origin=pairs)
    return materialize_low_resource(
        map_rows(pairs_with_text, verify, "a bigint, b bigint, similarity double")
    )
