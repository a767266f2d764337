"""Top-N selection, deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline.operators.joins import is_broadcastable

# Maximum number of duplicate key hashes to inline in a query plan.
_MAX_LISTED_KEYS = 20_000


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int, rank: str
) -> DataFrame:
    """Return the top ``count`` rows per key, with their 1-based row number in the column named by ``rank``.

    Spark rewrites the filter as a window group limit on both sides of the shuffle, for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Each task then shuffles at most ``count`` rows
    per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls sort lowest.

    Like ``max_by`` on a struct, this reduces skewed keys before the shuffle, but it also allows
    column pruning, so columns unused downstream are never read or computed.
    """
    return top_per_key(
        rows, keys, [F.desc(name) for name in order], 1, "_recency"
    ).drop("_recency")


def may_have_duplicate_key(stored: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row with a duplicate key. Only key hashes are shuffled.

    It matches all rows if the input is too small to justify the scan or has too many duplicate keys to inline.
    """
    if is_broadcastable(stored):
        return F.lit(True)
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    duplicates = (
        stored.groupBy(F.expr(hash_sql).alias("code")).count().filter("count > 1")
    )
    (duplicate_hashes,) = (
        duplicates.limit(_MAX_LISTED_KEYS + 1).agg(F.collect_list("code")).first()
    )
    if len(duplicate_hashes) > _MAX_LISTED_KEYS:
        return F.lit(True)
    return (
        F.expr(
            f"{hash_sql} IN ({', '.join(f'{value}L' for value in duplicate_hashes)})"
        )
        if duplicate_hashes
        else F.lit(False)
    )


def latest_stored_per_key(
    stored: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, letting rows with a unique key skip the shuffle.

    ``stored`` must be deterministic and cheap to re-read.
    """
    maybe_duplicate = may_have_duplicate_key(stored, keys)
    return stored.filter(~maybe_duplicate).unionByName(
        latest_per_key(stored.filter(maybe_duplicate), keys, order)
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Upsert ``updates`` into ``target`` in one shuffle: replace matched rows, insert new keys and keep the rest.

    If a key has several updates, the one with the highest ``order`` values is applied. Nulls in an
    update overwrite existing values. Set ``stored`` only if both inputs meet the requirements of
    :func:`latest_stored_per_key`.
    """
    flagged_updates = updates.withColumn("_update", F.lit(True))
    combined = target.withColumn("_update", F.lit(False)).unionByName(
        flagged_updates, allowMissingColumns=True
    )
    deduplicate = latest_stored_per_key if stored else latest_per_key
    return deduplicate(combined, keys, ["_update", *order]).select(*target.columns)
