"""Join strategies for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.scratch import materialize
from offerline.session import shuffle_partitions

# Number of most frequent keys considered for salting. Any other key has under 1% of the rows,
# and adaptive query execution handles any remaining skew.
_MAX_SKEWED_KEYS = 100
# Salt buckets are this many times smaller than an average partition, so that they spread evenly across tasks.
_SALT_BUCKETS_PER_TASK = 16
# Approximate number of rows collected into each array.
_ROWS_PER_CHUNK = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner joins and all left join types."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`null_safe_join` to a possibly skewed DataFrame and a lookup table with few rows per key.

    If either side is within Spark's broadcast threshold, the other is not shuffled. Otherwise one
    scan detects the skewed keys, whose rows are salted and whose lookup rows are replicated for
    every salt. Pass ``origin`` to scan a cheaper upstream DataFrame with the same keys instead of ``df``.
    """
    origin = df if origin is None else origin
    if is_broadcastable(lookup_df):
        return null_safe_join(df, lookup_df, keys, how)
    if is_broadcastable(origin):
        return null_safe_join(
            df,
            null_safe_join(lookup_df, origin.select(*keys), keys, "left_semi"),
            keys,
            how,
        )

    key_hash = F.xxhash64(*keys)
    buckets_by_key = _get_salt_buckets_by_key(origin, key_hash)
    if not buckets_by_key:
        return null_safe_join(df, lookup_df, keys, how)
    bucket_map = F.map_from_arrays(
        F.lit(list(buckets_by_key)).cast("array<bigint>"),
        F.lit(list(buckets_by_key.values())),
    )
    num_buckets = F.when(
        key_hash.isin(list(buckets_by_key)), bucket_map[key_hash]
    ).otherwise(1)
    # Use a row hash rather than a random salt so that partitioning is deterministic across task retries.
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*origin.columns), num_buckets).cast("int")
    )
    replicated_lookup = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return null_safe_join(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = 256,
    sifted_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides.

    Spark splits joins by input size, so it misses skew that appears only in the output. This join
    hashes a skewed key's right rows into tiles of about ``tile_rows`` rows and replicates the key's
    left rows to every tile. ``right`` is read more than once.

    If a downstream filter drops nearly all pairs, list the few right columns it reads in ``sifted_by``.
    They are collected into arrays, which are much faster to scan than full rows.
    """
    keys, chunk_size = list(keys), (
        min(tile_rows, _ROWS_PER_CHUNK) if sifted_by else tile_rows
    )
    skewed_keys = (
        right.groupBy(*keys)
        .agg(F.count("*").alias("_count"))
        .filter(F.col("_count") > chunk_size)
    )
    if not sifted_by and skewed_keys.isEmpty():
        return left.join(right, keys)
    skewed_keys = materialize(skewed_keys)
    num_tiles, num_chunks = (
        F.ceil(F.coalesce("_count", F.lit(1)) / size)
        for size in (tile_rows, chunk_size)
    )

    def repartition_by_tile(df: DataFrame, **tile_columns: Column) -> DataFrame:
        tiled_df = (
            df.join(skewed_keys, keys, "left").withColumns(tile_columns).drop("_count")
        )
        return tiled_df.repartition(shuffle_partitions(df.sparkSession), *keys, "_tile")

    replicated_left = repartition_by_tile(
        left, _tile=F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    chunk_id = F.pmod(F.xxhash64(*right.columns), num_chunks)
    if not sifted_by:
        return replicated_left.join(
            repartition_by_tile(right, _tile=chunk_id), [*keys, "_tile"]
        ).drop("_tile")

    payload_columns = [
        name for name in right.columns if name not in {*keys, *sifted_by}
    ]
    right_chunks = (
        repartition_by_tile(right, _tile=chunk_id % num_tiles, _pack=chunk_id)
        .groupBy(*keys, "_tile", "_pack")
        .agg(
            F.collect_list(
                F.struct(F.struct(*sifted_by).alias("_sifted"), *payload_columns)
            ).alias("_rows")
        )
        .withColumn("_all_sifted", F.col("_rows._sifted"))
    )
    return (
        replicated_left.join(right_chunks.hint("merge"), [*keys, "_tile"])
        .select(
            *left.columns, "_rows", F.posexplode("_all_sifted").alias("_at", "_sifted")
        )
        .select(
            *left.columns,
            "_sifted.*",
            *(F.get("_rows", "_at")[name].alias(name) for name in payload_columns),
        )
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the size of ``df``, estimated from its source files, is within Spark's broadcast threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_salt_buckets_by_key(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salt buckets for each key hash with more than half an average partition's rows."""
    top_keys = F.call_function(
        "approx_top_k", key_hash, F.lit(_MAX_SKEWED_KEYS), F.lit(10 * _MAX_SKEWED_KEYS)
    )
    total_rows, key_counts = df.agg(F.count("*"), top_keys).first()
    rows_per_partition = total_rows / shuffle_partitions(df.sparkSession)
    return {
        key: math.ceil(count / rows_per_partition * _SALT_BUCKETS_PER_TASK)
        for key, count in key_counts
        if count > rows_per_partition / 2
    }
