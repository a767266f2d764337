"""Folder-backed Parquet tables with atomic append, overwrite and upsert operations."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from offerline.functions.times import utc_date
from offerline.operators.increments import filter_after_cursor
from offerline.operators.joins import null_safe_join
from offerline.operators.merging import latest_per_key, may_have_duplicate_key, upsert
from offerline.schemas import FLAG
from offerline.scratch import materialize
from offerline.sources.commits import (
    FULL,
    PARTIAL,
    Commit,
    CommitLog,
    select_commits_to_compact,
)
from offerline.sources.dataset import empty_table
from offerline.sources.files import escape_glob

# Metadata columns on a keyed table's change records: the commit number, and a flag that is false for tombstones.
_CHANGE_FIELDS = StructType(
    [StructField("_commit", LongType()), StructField("_present", FLAG)]
)


class Table(Protocol):
    """Storage interface for the batch jobs. Every write is atomic."""

    # The table's location, which uniquely identifies it.
    address: str

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def read_after(self, cursor: int | None) -> DataFrame:
        """Return the rows whose row_seq is greater than the cursor."""

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""

    def merge(
        self, updates: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> None:
        """Upsert rows by key. Keys must not be null.

        ``order`` names extra columns, which are not stored. For each key, the update that sorts last by them wins.
        """


class _FolderTableBase:
    """Base class that manages the commit log and schema of a folder-backed table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self.address = self.commits.folder.path
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits.live())

    def _load(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if paths:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*map(escape_glob, paths))
        if schema is None:
            raise FileNotFoundError(
                f"No table has been written to {self.commits.folder.path}."
            )
        return empty_table(self.spark, schema)

    def _load_parts(
        self, partition_col: str, values: Collection[object] | None
    ) -> DataFrame:
        """Load the latest committed version of the given partitions, or of all partitions if ``values`` is None."""
        paths = {
            name: f"{commit.path}/{name}"
            for commit in self.commits.live()
            for name in commit.parts
        }
        selected = (
            paths.keys()
            if values is None
            else paths.keys() & {f"{partition_col}={value}" for value in values}
        )
        return self._load([paths[name] for name in sorted(selected)])


def _partitioned_writer(
    df: DataFrame,
    partition_col: str,
    partition_expr: Column,
    *order: str,
    rebalance: bool = True,
) -> Callable[[str], None]:
    """Return a partitioned Parquet writer. Files keep every input column, so a partition can be read on its own."""
    partitioned = df.withColumn(partition_col, partition_expr)
    if rebalance:
        # Rebalancing writes a small partition as one file and still splits a skewed one across many tasks.
        partitioned = partitioned.hint("rebalance", partition_col)
    return (
        partitioned.sortWithinPartitions(partition_col, *order)
        .write.partitionBy(partition_col)
        .parquet
    )


class FolderTable(_FolderTableBase):
    """A folder-backed :class:`Table`.

    With a ``schema``, it reads as empty before the first write. ``initial`` uses an existing table
    as the initial data without copying or modifying it; keep passing it until the first overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        initial: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path, schema if initial is None else initial.schema)
        self.initial = initial

    def exists(self) -> bool:
        return self.initial is not None or super().exists()

    def read(self) -> DataFrame:
        live_commits = self.commits.live()
        written = self._load([commit.path for commit in live_commits])
        replaced = any(commit.kind == FULL for commit in live_commits)
        return (
            written
            if replaced or self.initial is None
            else self.initial.unionByName(written)
        )

    def read_after(self, cursor: int | None) -> DataFrame:
        return filter_after_cursor(self.read(), cursor)

    def appended_after(self, commit_number: int) -> DataFrame:
        """Return the rows written by commits after ``commit_number``."""
        return self._load(
            [
                commit.path
                for commit in self.commits.live()
                if commit.number > commit_number
            ]
        )

    def append(self, df: DataFrame) -> None:
        self.commits.add(PARTIAL, self._conformed(df).write.parquet)

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append rows unless a commit with this label exists, which makes batch replays idempotent."""
        if all(commit.label != label for commit in self.commits.live()):
            self.commits.add(PARTIAL, self._conformed(df).write.parquet, label)

    def replace(self, df: DataFrame) -> None:
        self.commits.add(FULL, self._conformed(df).write.parquet)

    def merge(
        self, updates: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> None:
        target = self.read() if self.exists() else updates.drop(*order).limit(0)
        self.replace(upsert(target, self._conformed(updates, *order), keys, order))

    def _conformed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast rows to the table schema, so that a mismatch fails on write rather than on a later read."""
        if self.schema is None:
            return df
        cast_exprs = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        return df.selectExpr(*cast_exprs, *extra_cols)


class DatePartitionedTable(_FolderTableBase):
    """A table partitioned by date, so that each date can be read or overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str,
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.date_column = date_column
        self._partition = f"by_{date_column}"

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table. Dates must not be null."""
        self._store(df, FULL)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        self._store(df, PARTIAL)

    def _store(self, df: DataFrame, commit_kind: str) -> None:
        self.schema = df.schema
        self.commits.add(
            commit_kind,
            _partitioned_writer(df, self._partition, F.col(self.date_column)),
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the rows for the given dates, or all rows by default."""
        return self._load_parts(self._partition, dates)


class RangePartitionedTable(_FolderTableBase):
    """A :class:`Table` range-partitioned by row_seq. A write rewrites only the affected partitions.

    row_seq may have gaps of any size, so each overwrite, and the first write to an empty table, sets the
    range width to give about ``range_rows`` rows per partition. Every commit stores that width as its label.
    """

    _PARTITION = "by_range"
    # Up to this many ranges, one file per task and range is acceptable, so the write skips the shuffle.
    _FEW_RANGES = 8

    def __init__(self, spark: SparkSession, path: str, range_rows: int = 2**24) -> None:
        super().__init__(spark, path)
        self.range_rows = range_rows

    def read(self) -> DataFrame:
        live = self.commits.live()
        return (
            self._load([live[0].path])
            if live and not live[0].parts
            else self._load_parts(self._PARTITION, None)
        )

    def read_after(self, cursor: int | None) -> DataFrame:
        return filter_after_cursor(self.read(), cursor)

    def append(self, df: DataFrame) -> None:
        self._rewrite(df, lambda target, source: target.unionByName(source))

    def replace(self, df: DataFrame) -> None:
        self.schema = df.schema
        min_seq, max_seq, row_count = df.agg(
            F.min("row_seq"), F.max("row_seq"), F.count("*")
        ).first()
        if row_count:
            width = min(
                (max_seq - min_seq + 1) * self.range_rows // row_count or 1, 2**62
            )
            self._store(df, FULL, width, ranges=max_seq // width - min_seq // width + 1)
        else:
            self.commits.add(FULL, df.write.parquet)

    def merge(
        self, updates: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> None:
        if "row_seq" not in keys:
            raise ValueError("A key without row_seq could lie in any range.")
        self._rewrite(
            updates,
            lambda target, source: upsert(
                target.drop(*order), source, keys, order, stored=True
            ),
        )

    def _rewrite(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        live, df = self.commits.live(), materialize(df)
        if not live or not live[0].parts:
            self.replace(combine(df.limit(0), df))
            return
        width = int(live[0].label)
        range_ids = [
            range_id
            for (range_id,) in df.selectExpr(f"row_seq DIV {width}")
            .distinct()
            .collect()
        ]
        self.schema = (
            self.schema or self._load([f"{live[0].path}/{live[0].parts[0]}"]).schema
        )
        self._store(
            combine(self._load_parts(self._PARTITION, range_ids), df),
            PARTIAL,
            width,
            len(range_ids),
        )

    def _store(self, df: DataFrame, commit_kind: str, width: int, ranges: int) -> None:
        write = _partitioned_writer(
            df,
            self._PARTITION,
            F.expr(f"row_seq DIV {width}"),
            rebalance=ranges > self._FEW_RANGES,
        )
        self.commits.add(commit_kind, write, label=str(width))


class AppendOnlyTable(_FolderTableBase):
    """An append-only table for streams, sorted so that a filter on ``order`` skips most of each file.

    With a ``time`` column it is also partitioned by UTC day, so reads prune earlier days without listing their files.
    """

    _PARTITION = "by_day"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str],
        time: str | None = None,
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.order = order
        self.time = time
        self.compact_after = compact_after

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating them."""
        self.schema = df.schema
        if to_compact := select_commits_to_compact(
            self.commits.live(), self.compact_after
        ):
            self.commits.add(
                PARTIAL,
                self._writer(self._rows_of(to_compact)),
                folding=len(to_compact),
            )
        self.commits.add(PARTIAL, self._writer(df))

    def read(self, start_date: date = date.min) -> DataFrame:
        """Return the rows on or after ``start_date``, or all rows by default."""
        return self._rows_of(self.commits.live(), start_date)

    def _rows_of(
        self, commits: Sequence[Commit], start_date: date = date.min
    ) -> DataFrame:
        if self.time is None:
            return self._load([commit.path for commit in commits])
        min_part = f"{self._PARTITION}={start_date}"
        return self._load(
            [
                f"{commit.path}/{name}"
                for commit in commits
                for name in commit.parts
                if name >= min_part
            ]
        )

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        if self.time is None:
            return df.sortWithinPartitions(*self.order).write.parquet
        return _partitioned_writer(
            df, self._PARTITION, utc_date(F.col(self.time)), *self.order
        )


class KeyedTable(_FolderTableBase):
    """A merge-on-read table with one row per key, for streams that update a few keys at a time.

    Upserts are idempotent and write only the given rows. The last write wins, unless ``version`` names
    columns, in which case the highest version wins. Readers merge the changes into the latest full
    snapshot. After more than ``compact_after`` commits, the latest changes are compacted into one commit.
    The snapshot is rewritten only once the changes reach its size in bytes.

    Set ``unique_input`` if no single upsert contains duplicate keys, to skip the deduplication shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int = 16,
        unique_input: bool = False,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.version = list(version)
        self.compact_after = compact_after
        self.unique_input = unique_input

    def create(self, schema: StructType) -> None:
        """Create the folder if needed and set the schema, so the table reads as empty before the first write."""
        self.commits.folder.create()
        self.schema = schema

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert rows by key. Keys that are in ``replacing`` but not in ``df`` are deleted."""
        self.schema = df.schema
        if not self.unique_input:
            df = latest_per_key(df, self.keys, self.version or self.keys)
        live_commits = self.commits.live()
        if not live_commits:
            self.commits.add(FULL, df.write.parquet)
            return
        if to_compact := select_commits_to_compact(live_commits, self.compact_after):
            self._fold(to_compact)
        changes = df.withColumn("_present", F.lit(True))
        if replacing is not None:
            deletes = replacing.select(
                *self.keys, *self.version, F.lit(False).alias("_present")
            )
            changes = latest_per_key(
                changes.unionByName(deletes, allowMissingColumns=True),
                self.keys,
                ["_present"],
            )
        commit_number = F.lit(self.commits.next_number()).cast("bigint")
        self.commits.add(
            PARTIAL, changes.withColumn("_commit", commit_number).write.parquet
        )

    def remove(self, df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``df``."""
        self.upsert(self.read().limit(0), replacing=df)

    def last_upserted(self) -> DataFrame:
        """Return the rows written by the latest upsert, one per key. Must be called before any compaction."""
        last_commit = self.commits.live()[-1]
        if last_commit.kind == FULL:
            return self._load([last_commit.path])
        return (
            self._load_changes([last_commit.path], self.schema)
            .filter("_present")
            .select(*self.schema.names)
        )

    def compact(self) -> None:
        """Compact the changes into a new snapshot, merging schemas to keep every column that has been written."""
        self.commits.add(
            FULL,
            self._current(schema=None, whole=True)
            .sortWithinPartitions(*self.keys)
            .write.parquet,
        )

    def read(self, key_filter: Column | None = None, whole: bool = False) -> DataFrame:
        """Return the current row for each key. Filters on the result are pushed down to the snapshot scan.

        ``key_filter`` is a predicate on key columns only, which is also pushed down to the change scans.
        ``whole`` optimizes full-table reads: an extra pass over the keys lets those written once skip the shuffle.
        """
        return self._current(self.schema, key_filter, whole)

    def _fold(self, commits: Sequence[Commit]) -> None:
        if commits[0].kind == FULL:
            self.compact()
            return
        changes = self.spark.read.parquet(
            *(escape_glob(commit.path) for commit in commits), mergeSchema=True
        )
        compacted = latest_per_key(changes, self.keys, [*self.version, "_commit"])
        self.commits.add(PARTIAL, compacted.write.parquet, folding=len(commits))

    def _current(
        self,
        schema: StructType | None,
        key_filter: Column | None = None,
        whole: bool = False,
    ) -> DataFrame:
        paths = [commit.path for commit in self.commits.live()]
        if schema is None and paths:
            stored = self.spark.read.parquet(*map(escape_glob, paths), mergeSchema=True)
            schema = stored.drop(*_CHANGE_FIELDS.names).schema
        predicate = F.lit(True) if key_filter is None else key_filter
        snapshot = self._load(paths[:1], schema).filter(predicate)
        if len(paths) < 2:
            return snapshot
        changes = self._load_changes(paths[1:], schema).filter(predicate)
        if not whole:
            return self._overlaid(snapshot, changes)
        all_versions = snapshot.withColumn("_present", F.lit(True)).unionByName(
            changes.drop("_commit")
        )
        maybe_duplicate = may_have_duplicate_key(all_versions, self.keys)
        unique_rows = all_versions.filter(~maybe_duplicate & F.col("_present")).drop(
            "_present"
        )
        return unique_rows.unionByName(
            self._overlaid(
                snapshot.filter(maybe_duplicate), changes.filter(maybe_duplicate)
            )
        )

    def _overlaid(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*self.keys).distinct()
        if self.version:
            matched = null_safe_join(
                base, changed_keys, self.keys, "left_semi"
            ).withColumn("_present", F.lit(True))
            changes = changes.unionByName(matched, allowMissingColumns=True)
        current = latest_per_key(changes, self.keys, [*self.version, "_commit"]).filter(
            "_present"
        )
        return null_safe_join(base, changed_keys, self.keys, "left_anti").unionByName(
            current.select(*base.columns)
        )

    def _load_changes(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self._load(paths, StructType([*schema, *_CHANGE_FIELDS]))
