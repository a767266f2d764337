"""Incrementally stage cleaned listings to a landing folder and a staging table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.operators.increments import (
    filter_after_cursor,
    get_high_water_mark,
    route,
    with_load_time,
)
from offerline.parallel import run_in_parallel
from offerline.schemas import STAGED
from offerline.scratch import cached
from offerline.sources.csv import LINE_END
from offerline.sources.cursors import CursorStore
from offerline.sources.landing import LandingFolder
from offerline.sources.tables import FolderTable, Table

STAGING_JOB = "stage_increment"
# Of every four row_seq values, two are routed to CSV files and two to the staging table.
TARGET_WEIGHTS = {"csv": 2, "db": 2}


@dataclass(frozen=True)
class StagingArea:
    """The two staging targets and the cursor that tracks which rows have been staged."""

    landing: LandingFolder
    table: Table
    cursors: CursorStore

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        path: str,
        table: Table | None = None,
        marks: DataFrame | None = None,
        line_end: str = LINE_END,
    ) -> StagingArea:
        """Create a staging area rooted at ``path``. Pass ``table`` to use an external table, e.g. in a database."""
        return cls(
            LandingFolder(spark, f"{path}/landing", line_end),
            table or FolderTable(spark, f"{path}/table", STAGED),
            CursorStore(spark, f"{path}/cursors", marks),
        )

    def read(self) -> DataFrame:
        """Return all staged rows, with each row's target in ``staged_in``."""
        csv_df = self.landing.read().withColumn("staged_in", F.lit("csv"))
        staged_df = csv_df.unionByName(
            self.table.read().withColumn("staged_in", F.lit("db"))
        )
        return staged_df.select("row_seq", "staged_in", *STAGED.names[1:])


def stage_new_rows(
    cleaned_df: DataFrame,
    staging_area: StagingArea,
    load_time: datetime,
    max_rows: int | None = None,
) -> int | None:
    """Stage the rows after the saved cursor and return the new cursor, or None if there are no new rows.

    The cursor advances only after both writes succeed. A run that fails earlier is retried in full, and
    the warehouse export deduplicates by latest load time. ``max_rows`` spreads a backlog over
    several runs.
    """
    pending_df = filter_after_cursor(cleaned_df, staging_area.cursors.get(STAGING_JOB))
    if max_rows is not None:
        pending_df = pending_df.filter(
            F.col("row_seq") <= get_high_water_mark(pending_df, max_rows)
        )
    with cached(
        with_load_time(pending_df, load_time).select(*STAGED.names)
    ) as increment_df:
        high_water_mark = get_high_water_mark(increment_df)
        if high_water_mark is None:
            return None
        # If a partition is recomputed, the upper bound defers newly arrived source rows to the next run.
        routed_dfs = route(
            increment_df.filter(F.col("row_seq") <= high_water_mark), TARGET_WEIGHTS
        )
        run_in_parallel(
            cleaned_df.sparkSession,
            lambda: staging_area.landing.land(routed_dfs["csv"], load_time),
            lambda: staging_area.table.append(routed_dfs["db"]),
        )
    staging_area.cursors.save(STAGING_JOB, high_water_mark)
    return high_water_mark
