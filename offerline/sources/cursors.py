"""Cursors that track the last position processed by each incremental job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.sources.files import Folder, Journal


def get_job_cursor(cursors: DataFrame, job_name: str) -> int | None:
    """Return a job's cursor from a table of ``job_name`` and ``last_seq``, or None if it has none."""
    row = cursors.filter(F.col("job_name") == job_name).select("last_seq").first()
    return None if row is None else row.last_seq


class CursorStore:
    """Stores the last position, such as a row_seq, processed by each job.

    Every save appends an entry to the job's journal, so saves are atomic and earlier
    positions are retained. A job with no saved cursor falls back to its row in ``initial``, if
    there is one.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._initial = initial

    def get(self, job_name: str) -> int | None:
        """Return the job's cursor, or None if it should start from the beginning."""
        _, position = Journal(self._spark, f"{self._path}/{job_name}").latest()
        if position is not None:
            return position
        # Fall back to the legacy, pre-journal format: empty marker files named <number>_<position>.
        if legacy_markers := Folder(self._spark, f"{self._path}/{job_name}").find(
            "[0-9]*_*"
        ):
            return int(legacy_markers[-1].partition("_")[2])
        return (
            None if self._initial is None else get_job_cursor(self._initial, job_name)
        )

    def save(self, job_name: str, position: int) -> None:
        """Record that the job has processed everything up to and including ``position``."""
        journal = Journal(self._spark, f"{self._path}/{job_name}")
        journal.append(journal.latest()[0] + 1, position)
