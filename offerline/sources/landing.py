"""The landing zone, where staged CSV arrives before it is ingested into the lake."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from offerline.functions.times import format_load_time
from offerline.schemas import CSV_RECORD, LAKE, STAGED
from offerline.scratch import cached
from offerline.sources import csv
from offerline.sources.dataset import empty_table, file_stream_options, stream_parquet
from offerline.sources.files import Folder, escape_glob
from offerline.sources.lines import assemble_records, scan_lines

# Deduplication needs these fields to match and rank the versions of a row.
REQUIRED_FIELDS = ("row_seq", "current_datetime")


class LandingSource(Protocol):
    """A source of landed CSV."""

    def arrivals(self) -> DataFrame:
        """Return a stream that delivers each landed file once."""

    def parsed(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Parse a micro-batch from :meth:`arrivals` with the lake schema, caching the result for repeated reads."""


class LandingFolder:
    """A :class:`LandingSource` backed by CSV files, with one subdirectory per load.

    Other writers may add files with LF or CRLF line endings. Files with an invalid header are quarantined.
    """

    PREFIX = "data_csv_"

    def __init__(
        self, spark: SparkSession, path: str, line_end: str = csv.LINE_END
    ) -> None:
        self.spark = spark
        self.line_end = line_end
        self.folder = Folder(spark, path)
        self._loads = f"{escape_glob(self.folder.path)}/{self.PREFIX}*"

    def land(self, staged: DataFrame, load_time: datetime) -> None:
        """Write one load to a subdirectory named after its load time. Colons are invalid in paths and become hyphens."""
        dir_name = self.PREFIX + format_load_time(load_time).replace(":", "-")
        csv.write_csv(
            staged.select(*STAGED.names), self.folder.child(dir_name), self.line_end
        )

    def read(self) -> DataFrame:
        """Read all rows landed so far. Assumes that no other writer adds files to the directory."""
        if not self.folder.find(f"{self.PREFIX}*"):
            return empty_table(self.spark, STAGED)
        if self.line_end == csv.LINE_END:
            return csv.read_csv(self.spark, self._loads, STAGED)
        records = assemble_records(scan_lines(self.spark.read, self._loads))
        return csv.valid_records(csv.parse_files(records, STAGED)).select(*STAGED.names)

    def arrivals(self) -> DataFrame:
        return scan_lines(
            self.spark.readStream.options(**file_stream_options()), self._loads
        )

    def parsed(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(csv.parse_files(assemble_records(batch), LAKE, REQUIRED_FIELDS))


class LandedRecords:
    """A :class:`LandingSource` backed by Parquet, with one raw CSV record per row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def arrivals(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, CSV_RECORD)

    def parsed(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(parse_landed(batch))


def parse_landed(records: DataFrame) -> DataFrame:
    """Parse a table of landed CSV records with the lake schema."""
    return csv.parse_records(records, LAKE, REQUIRED_FIELDS)
