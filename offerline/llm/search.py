"""Exact top-k inner product search using no-random-access (NRA) aggregation (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, and each shard-block pair (a tile) is searched
in a task of bounded size. Within a tile, each dimension has a list of the candidates sorted by that component. The
lists are scanned from both ends, since query weights can be positive or negative. Unread values lie between a
list's two cursors, which gives a lower and an upper bound on every score. A query terminates early once no upper
bound outside its top k reaches its k-th lower bound, and exact scores are then computed only for the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.operators.merging import top_per_key
from offerline.session import shuffle_partitions

_MAX_BOUNDS_PER_BATCH = 2**19
_INT64_INFO = np.iinfo(np.int64)
_MATCH_COLUMNS = ("query_id", "query_code", "vec_id", "score")


def quantize(embeddings_df: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and the ``embedding`` quantised to an integer ``vector`` using ``floor(scale * x)``.

    Null embeddings and those with a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda value: F.abs(value) < float("inf"))
    vector = F.transform(components, lambda value: F.floor(value * scale))
    return embeddings_df.filter(is_finite).select("vec_id", vector.alias("vector"))


def search_top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 20,
    shard_rows: int = 4096,
    block_rows: int = 1024,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``, and are scanned twice. A task holds about
    ``shard_rows`` candidates and ``block_rows`` queries; larger tiles mean fewer replicated rows to shuffle.

    Candidates with the query's own id are excluded, and ties go to the smaller id. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded. Duplicate candidates are ranked
    separately, while queries are deduplicated by id and vector. Scores are exact, but clipped to the
    int64 range. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for.")
    queries_df = _filter_valid_vectors(queries_df).distinct()
    candidates_df = _filter_valid_vectors(candidates_df)
    n_shards = max(math.ceil(candidates_df.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries_df.count() / block_rows), 1)
    n_partitions = shuffle_partitions(queries_df.sparkSession)

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        row_hash = F.xxhash64("vec_id", "vector")
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        tiled_df = df.withColumns(
            {"code": row_hash, bucket_col: F.pmod(row_hash, n_buckets).cast("int")}
        ).withColumn(replica_col, replica_id)
        # Tiles are compute-heavy for their size, so fix the partition count to stop AQE from coalescing them.
        return tiled_df.repartition(n_partitions, "shard", "block")

    query_groups = assign_tiles(
        queries_df, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    candidate_groups = assign_tiles(
        candidates_df, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    matches_df = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda block, shard: _search_tile(block, shard, k), schema
    )
    top_k_df = top_per_key(
        matches_df,
        ["query_id", "query_code"],
        [F.desc("score"), F.asc("vec_id")],
        k,
        "rank",
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


class SortedListIndex:
    """Index over one shard's candidates, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.holders = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.holders, axis=0)
        # Number of entries scanned from each end of every list.
        self.depth = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the positions of its top-k candidates as soon as that set is final."""
        pending = np.arange(len(queries))
        effective_k = min(k, len(self.ids))
        for lower, upper in self._read():
            unresolved = []
            for batch in np.array_split(
                pending, math.ceil(len(pending) * len(self.ids) / _MAX_BOUNDS_PER_BATCH)
            ):
                # Use twice the midpoint and the full width of each score interval so that both stay integers.
                twice_mid = queries[batch] @ (upper + lower).T
                width = abs(queries[batch]) @ (upper - lower).T
                is_self_match = query_ids[batch, None] == self.ids
                twice_mid[is_self_match] = -np.inf
                threshold = np.partition(twice_mid - width, -effective_k, axis=1)[
                    :, -effective_k, None
                ]
                is_viable = (twice_mid + width >= threshold) & ~is_self_match
                is_resolved = (
                    np.count_nonzero(is_viable, axis=1) <= k
                ) | self._exhausted()
                unresolved.append(batch[~is_resolved])
                for row in np.flatnonzero(is_resolved):
                    # More than k candidates remain only when the lists are exhausted and exact scores tie.
                    positions = np.flatnonzero(is_viable[row])
                    positions = positions[
                        np.argsort(self.ids[positions], kind="stable")
                    ]
                    yield batch[row], positions[
                        np.argsort(-twice_mid[row, positions], kind="stable")[:k]
                    ]
            pending = np.concatenate(unresolved)
            if not len(pending):
                return

    def _exhausted(self) -> bool:
        return 2 * self.depth >= len(self.ids)

    def _read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan the lists incrementally, yielding lower and upper bounds on every component after each step."""
        size = len(self.ids)
        seen = np.zeros(self.values.shape, bool)
        seen_values = np.zeros_like(self.values)
        self.depth = 0
        # Fraction of each list that is still unread at each bounds check.
        for unread_fraction in (3 / 4, 1 / 4, 1 / 16, 0):
            depth = math.ceil(size * (1 - unread_fraction) / 2)
            for scan_range in (
                slice(self.depth, depth),
                slice(size - depth, size - self.depth),
            ):
                np.put_along_axis(seen, self.holders[scan_range], True, axis=0)
                np.put_along_axis(
                    seen_values,
                    self.holders[scan_range],
                    self.values[scan_range],
                    axis=0,
                )
            self.depth = depth
            yield np.where(seen, seen_values, self.values[depth - 1]), np.where(
                seen, seen_values, self.values[size - depth]
            )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in _MATCH_COLUMNS})
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    queries, vectors = _to_lossless_matrices(
        block["vector"].combine_chunks(), shard["vector"].combine_chunks()
    )
    query_indices, top_positions = zip(
        *SortedListIndex(ids, vectors).search(query_ids, queries, k), strict=True
    )
    query_rows = np.repeat(
        query_indices, [len(positions) for positions in top_positions]
    )
    candidate_rows = np.concatenate(top_positions)
    scores = np.concatenate(
        [
            vectors[positions] @ queries[i]
            for i, positions in zip(query_indices, top_positions, strict=True)
        ]
    )
    clipped_scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    return pa.table(
        [
            query_ids[query_rows],
            block["code"].to_numpy()[query_rows],
            ids[candidate_rows],
            clipped_scores,
        ],
        _MATCH_COLUMNS,
    )


def _to_lossless_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices of equal width, in the fastest dtype that keeps score bounds exact."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < row_lengths[:, None]] = column.flatten().to_numpy()
    max_magnitude = (
        4
        * width
        * math.prod(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    )
    dtype = (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]
