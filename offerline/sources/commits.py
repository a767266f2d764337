"""Atomic writes to a folder, tracked by a manifest-based commit log.

Each write goes to a new subfolder and is committed only once a new manifest references it. Nothing is
overwritten or deleted, so a table can be rewritten from itself, an interrupted write leaves it unchanged,
and object stores behave like HDFS. A manifest lists only the live subfolders, so neither readers nor
writers scan the table's history. Only one writer per folder is supported at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from offerline.sources.files import Folder, Journal

# A full commit is a snapshot of the whole table; a partial commit is a delta on top of earlier commits.
FULL, PARTIAL = "full", "partial"
# Commits with a combined size below this are compacted only when the commit count exceeds the limit.
_SMALL_COMMIT_BYTES = 256 * 2**20


@dataclass(frozen=True)
class Commit:
    """A committed write, with its size in bytes and its partition subfolders."""

    number: int
    kind: str
    label: str
    path: str
    size: int
    parts: Sequence[str]


class CommitLog:
    """The log of commits to one folder, each stored in ``<number>.<kind>.<attempt>.<label>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self._manifests = Journal(spark, self.folder.child("_manifests"))
        # A legacy table without manifests must not be treated as empty, or its rows would be considered superseded.
        if not self.folder.exists("_manifests") and self.folder.find(
            "[0-9]*/_COMMITTED"
        ):
            raise ValueError(
                f"{self.folder.path} has marked subfolders but no manifest. Read the last full one and those "
                "after it as Parquet, and write them to a new table."
            )

    def live(self) -> list[Commit]:
        """Return the commits in the current table version, oldest first."""
        commits = []
        for entry in self._manifests.latest()[1] or []:
            number, kind, _, label = entry["name"].split(".", 3)
            path = self.folder.child(entry["name"])
            commits.append(
                Commit(int(number), kind, label, path, entry["size"], entry["parts"])
            )
        return commits

    def superseded(self) -> list[str]:
        """List subfolders that new readers do not need, including failed writes, for a retention policy to expire."""
        live_commits = self.live()
        candidates = (
            name
            for name in self.folder.find("[0-9]*.*.*.*")
            if live_commits and int(name[:10]) <= live_commits[-1].number
        )
        return sorted(
            set(map(self.folder.child, candidates))
            - {commit.path for commit in live_commits}
        )

    def next_number(self) -> int:
        """Return the next commit number."""
        return self._manifests.latest()[0] + 1

    def add(
        self,
        kind: str,
        write: Callable[[str], None],
        label: str = "rows",
        folding: int = 0,
    ) -> None:
        """Call ``write`` with the path of a new subfolder, and commit it if the write succeeds.

        A partial commit replaces the last ``folding`` live commits (compaction).
        """
        last_number, entries = self._manifests.latest()
        name = f"{last_number + 1:010d}.{kind}.{uuid.uuid4().hex[:12]}.{label}"
        write(self.folder.child(name))
        partitions = [path.split("/")[1] for path in self.folder.find(f"{name}/*=*")]
        retained_entries = (
            entries[: len(entries) - folding] if entries and kind == PARTIAL else []
        )
        self._manifests.append(
            last_number + 1,
            [
                *retained_entries,
                {"name": name, "size": self.folder.size(name), "parts": partitions},
            ],
        )


def select_commits_to_compact(
    commits: Sequence[Commit], max_commits: int
) -> Sequence[Commit]:
    """Return the trailing live commits, if any, that should be compacted into one.

    A commit is rewritten only when later commits total at least its size, so a row is rewritten a
    logarithmic number of times, and small batches never trigger a rewrite of a large table.
    """
    bytes_after = [
        sum(commit.size for commit in commits[index + 1 :])
        for index in range(len(commits))
    ]
    if (
        len(commits) < 2
        or len(commits) <= max_commits
        and bytes_after[0] < max(commits[0].size, _SMALL_COMMIT_BYTES)
    ):
        return []
    candidate_indices = (
        index
        for index, commit in enumerate(commits[:-1])
        if commit.size <= bytes_after[index]
    )
    return commits[next(candidate_indices, len(commits) - 2) :]
