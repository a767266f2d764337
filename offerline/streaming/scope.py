"""Prune reads to the stored rows that a micro-batch can affect.

Rows are stored sorted by bucket, a hash of their key. A batch may have too many keys to list in a filter,
but the number of buckets is bounded, and a bucket predicate is pushed down to the file scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.times import utc_date
from offerline.operators.joins import lookup_join
from offerline.scratch import materialize
from offerline.sources.tables import KeyedTable, AppendOnlyTable

BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 4096


def with_bucket(df: DataFrame, key_col: str) -> DataFrame:
    """Add a bucket column derived from the hash of ``key_col``."""
    return df.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(key_col), F.lit(_NUM_BUCKETS)).cast("int")
    )


def in_buckets(buckets: Iterable[int]) -> Column:
    """Return a predicate matching rows in any of the given buckets."""
    bucket_list = ", ".join(map(str, buckets))
    return F.expr(f"{BUCKET_COLUMN} IN ({bucket_list})" if bucket_list else "FALSE")


def in_matching_buckets(df: DataFrame) -> Column:
    """Return a predicate matching rows in any bucket present in ``df``."""
    return in_buckets(
        bucket for (bucket,) in df.select(BUCKET_COLUMN).distinct().collect()
    )


class Scope:
    """A set of keys to read, each with its own inclusive start timestamp."""

    def __init__(self, df: DataFrame, key_col: str, timestamp: Column) -> None:
        self.subject = key_col
        self.starts = materialize(
            df.groupBy(key_col).agg(F.min(timestamp).alias("since"))
        )
        since = F.min("since")
        buckets = (
            with_bucket(self.starts, key_col)
            .groupBy(BUCKET_COLUMN)
            .agg(F.unix_micros(since), utc_date(since))
            .collect()
        )
        self._first_day = min((day for *_, day in buckets), default=date.max)

        # Buckets with a similar lookback share a lower bound, so one late message does not widen every bucket's scan.
        latest_start = max((micros for _, micros, _ in buckets), default=0)
        lookback_groups = defaultdict(dict)
        for bucket, micros, _ in buckets:
            lookback_groups[((latest_start - micros) // 10**9).bit_length()][
                bucket
            ] = micros
        self._bounds = [
            (in_buckets(group), min(group.values()))
            for group in lookback_groups.values()
        ]

    def of_log(self, log: AppendOnlyTable) -> DataFrame:
        """Read the log rows within the scope."""
        return self._exactly(
            log.read(self._first_day).filter(self._roughly(log.time)), log.time
        )

    def of_table(self, table: KeyedTable, time_col: str) -> DataFrame:
        """Read the table rows within the scope. ``time_col`` must be one of the table's key columns."""
        return self._exactly(table.read(self._roughly(time_col)), time_col)

    def _roughly(self, time_col: str) -> Column:
        predicate = F.lit(False)
        for bucket_filter, micros in self._bounds:
            predicate = predicate | bucket_filter & (
                F.col(time_col) >= F.timestamp_micros(F.lit(micros))
            )
        return predicate

    def _exactly(self, df: DataFrame, time_col: str) -> DataFrame:
        return (
            lookup_join(df, self.starts, [self.subject])
            .filter(F.col(time_col) >= F.col("since"))
            .drop("since")
        )
