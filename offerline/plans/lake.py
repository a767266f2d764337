"""Daily pipeline that imports both staging targets into the lake and exports the lake to a warehouse table.

The lake retains every staged version of a row. The export deduplicates them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offerline.functions.numbers import nan_to_null
from offerline.functions.times import parse_load_time
from offerline.operators.cleaning import clean, cast_ids_to_string, map_numbers
from offerline.operators.increments import get_high_water_mark
from offerline.operators.merging import latest_stored_per_key
from offerline.plans.staging import StagingArea, stage_new_rows
from offerline.schemas import CLEANED, CSV_RECORD, LAKE, ROW_SEQ, TEXT
from offerline.scratch import materialize
from offerline.sources import csv
from offerline.sources.cursors import CursorStore
from offerline.sources.landing import LandingSource
from offerline.sources.tables import FolderTable, Table
from offerline.streaming.feeds import await_feeds, batch_label, start_feed

TABLE_IMPORT_JOB = "db_to_lake"
_BASE_SEQ_RANGE_SIZE = 2**20
FILE_IMPORT_SCHEMA = StructType([CSV_RECORD["file_name"], CSV_RECORD["line_no"], *LAKE])
# Also keep the raw load time string, because it may not be a valid timestamp.
TABLE_IMPORT_SCHEMA = StructType([*LAKE, StructField("load_time_text", TEXT)])


@dataclass(frozen=True)
class Lake:
    """The imported rows per source, the quarantined records, and the checkpoints of both imports."""

    from_files: FolderTable
    from_table: FolderTable
    quarantine: FolderTable
    cursors: CursorStore
    file_progress: str

    @classmethod
    def in_folder(
        cls, spark: SparkSession, path: str, marks: DataFrame | None = None
    ) -> Lake:
        """Create a lake rooted at ``path``. ``marks`` provides the initial cursors."""
        return cls(
            FolderTable(spark, f"{path}/from_files", FILE_IMPORT_SCHEMA),
            FolderTable(spark, f"{path}/from_table", TABLE_IMPORT_SCHEMA),
            FolderTable(spark, f"{path}/quarantine", CSV_RECORD),
            CursorStore(spark, f"{path}/cursors", marks),
            f"{path}/file_progress",
        )


def import_files(landing: LandingSource, lake: Lake) -> None:
    """Import unprocessed landing files and quarantine their invalid records."""

    def write_batch(batch_df: DataFrame) -> None:
        label = batch_label(batch_df)
        with landing.parsed(batch_df) as parsed_df:
            lake.from_files.append_once(csv.valid_records(parsed_df), label)
            lake.quarantine.append_once(csv.rejected_records(parsed_df), label)

    await_feeds([start_feed(landing.arrivals(), write_batch, lake.file_progress)])


def cast_to_lake_schema(staged_df: DataFrame) -> DataFrame:
    """Convert staging rows to the lake schema: cast ids to strings, parse the load time and replace NaN with null."""
    raw_load_time = F.col("current_datetime")
    typed_df = map_numbers(cast_ids_to_string(staged_df), nan_to_null)
    return typed_df.withColumns(
        {
            "current_datetime": parse_load_time(raw_load_time),
            "load_time_text": raw_load_time,
        }
    )


def import_table(staging: Table, lake: Lake) -> None:
    """Import the staging table's rows after the saved cursor, then advance the cursor."""
    cursor = lake.cursors.get(TABLE_IMPORT_JOB)
    # If a previous run failed between writing and saving its cursor, skip its rows to avoid duplicates.
    if (
        lake.from_table.exists()
        and (
            max_imported_seq := get_high_water_mark(lake.from_table.read_after(cursor))
        )
        is not None
    ):
        cursor = max_imported_seq
        lake.cursors.save(TABLE_IMPORT_JOB, cursor)
    if not staging.exists():
        return
    pending_df = staging.read_after(cursor)
    if (high_water_mark := get_high_water_mark(pending_df)) is not None:
        lake.from_table.append(
            cast_to_lake_schema(pending_df.filter(F.col("row_seq") <= high_water_mark))
        )
        lake.cursors.save(TABLE_IMPORT_JOB, high_water_mark)


def union_imports(files_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Union both imports, recording each row's source in ``staged_in``."""
    csv_df = files_df.withColumn("staged_in", F.lit("csv"))
    return csv_df.unionByName(
        table_df.withColumn("staged_in", F.lit("db")), allowMissingColumns=True
    )


def deduplicate_latest(versions_df: DataFrame) -> DataFrame:
    """Keep the latest version per row_seq by load time. Ties prefer the table over files, then the later record."""
    # The highest value in each column takes precedence, and 'db' sorts after 'csv'.
    order_cols = [
        "current_datetime",
        "staged_in",
        "file_name",
        "line_no",
        "load_time_text",
    ]
    return latest_stored_per_key(versions_df, ["row_seq"], order_cols).select(
        "row_seq", "staged_in", *LAKE.names[1:]
    )


def export_lake(lake: Lake, target: Table) -> None:
    """Export the latest version of every lake row to the warehouse table in a single write.

    The first export overwrites the table. Later exports upsert only the rows with a newly imported
    version, so this must be the table's only writer.
    """
    target_hash = hashlib.sha256(target.address.encode()).hexdigest()[:16]
    sources = {
        f"export_files_{target_hash}": lake.from_files,
        f"export_table_{target_hash}": lake.from_table,
    }
    exported_commits = {job: lake.cursors.get(job) for job in sources}
    latest_commits = {
        job: table.commits.next_number() - 1 for job, table in sources.items()
    }
    versions_df = union_imports(lake.from_files.read(), lake.from_table.read())
    if None in exported_commits.values() or not target.exists():
        target.replace(deduplicate_latest(versions_df))
    elif exported_commits != latest_commits:
        increment_df = union_imports(
            *(
                table.appended_after(exported_commits[job])
                for job, table in sources.items()
            )
        )
        target.merge(
            deduplicate_latest(_find_matching_copies(increment_df, versions_df)),
            ["row_seq"],
        )
    for job, commit_number in latest_commits.items():
        lake.cursors.save(job, commit_number)


def _find_matching_copies(increment_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return all versions of the rows in ``increment_df``, using row_seq range filters for file skipping."""
    keys_df = materialize(increment_df.select("row_seq").distinct())
    # Buckets double in size with distance from the newest row, so even retries of very old rows yield few ranges.
    distance = F.lit(get_high_water_mark(keys_df)).cast("double") - F.col("row_seq")
    bucket = F.floor(F.log2(1 + distance / _BASE_SEQ_RANGE_SIZE))
    ranges_df = keys_df.groupBy(bucket).agg(F.min("row_seq"), F.max("row_seq"))
    predicate = " OR ".join(
        f"row_seq BETWEEN {low} AND {high}" for _, low, high in ranges_df.collect()
    )
    return versions_df.filter(predicate or "FALSE").join(
        keys_df, "row_seq", "left_semi"
    )


def import_and_export(
    landing: LandingSource, staging: Table, lake: Lake, target: Table
) -> None:
    """Run both imports, then run the export only if both succeed."""
    import_files(landing, lake)
    import_table(staging, lake)
    export_lake(lake, target)


def daily_load(
    cleaned_df: DataFrame,
    staging_area: StagingArea,
    lake: Lake,
    target: Table,
    load_time: datetime,
    max_rows: int | None = None,
) -> None:
    """Run the daily load from cleaned listings to the warehouse table. Safe to rerun after a failure."""
    stage_new_rows(cleaned_df, staging_area, load_time, max_rows)
    import_and_export(staging_area.landing, staging_area.table, lake, target)


def daily_load_via_export(
    listings_df: DataFrame,
    export_path: str,
    staging_area: StagingArea,
    lake: Lake,
    target: Table,
    load_time: datetime,
    max_rows: int | None = None,
) -> None:
    """Clean a raw extract into CSV at ``export_path``, which other tools also read, and run the daily load from it."""
    csv_export = csv.CsvExport(listings_df.sparkSession, export_path)
    schema = StructType([ROW_SEQ, *CLEANED])
    csv_export.replace(clean(listings_df).select(*schema.names))
    daily_load(csv_export.read(schema), staging_area, lake, target, load_time, max_rows)
