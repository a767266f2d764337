"""File system helpers for the stores, compatible with any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of the named child."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, for clients that do not know Spark's default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def create_temporary(self) -> tuple[str, Callable[[], None]]:
        """Create a randomly named subdirectory that is deleted when the application exits.

        Returns its path and a cleanup function that deletes it earlier.
        """
        path = self.child(f"offerline-{uuid.uuid4().hex}")
        temp_dir = self._hadoop_path(path)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)

        def cleanup() -> None:
            self._fs.delete(temp_dir, True)
            self._fs.cancelDeleteOnExit(temp_dir)

        return path, cleanup

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named child, exists."""
        return self._fs.exists(self._hadoop_path(self.child(name)))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under the named child."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def move_to(self, path: str, name: str = "") -> None:
        """Move the directory, or the named child, to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        if self._fs.exists(target) or not self._fs.rename(
            self._hadoop_path(self.child(name)), target
        ):
            raise OSError(
                f"Could not move {self.child(name)} to {path}. Is another writer at work?"
            )

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_name = f"_{uuid.uuid4().hex}"
        with closing(
            self._fs.create(self._hadoop_path(self.child(temp_name)), False)
        ) as stream:
            stream.write(text.encode())
        self.move_to(self.child(name), temp_name)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._fs.open(self._hadoop_path(self.child(name)))) as stream:
            return stream.readAllBytes().decode()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to the directory."""
        depth = pattern.count("/") + 1
        matches = (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )


class Journal:
    """An append-only log of small JSON files numbered from 1. The latest entry holds the current state.

    It is found by exponential search instead of a directory listing, so lookups stay cheap as the journal grows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._known: tuple[int, Any] = (0, None)

    def latest(self) -> tuple[int, Any]:
        """Return the number and content of the latest entry, or ``(0, None)`` if the journal is empty."""
        cached_number, step = self._known[0], 1
        while not self._lacks(cached_number + step):
            step *= 2
        if step > 1:
            latest_number = (
                bisect_left(
                    range(cached_number + step),
                    True,
                    lo=cached_number + step // 2,
                    key=self._lacks,
                )
                - 1
            )
            self._known = latest_number, json.loads(
                self._folder.read_text(f"{latest_number:010d}.json")
            )
        return self._known

    def append(self, number: int, content: Any) -> None:
        """Add the entry that follows the last. This fails if another writer has taken its number."""
        self._folder.write_text(f"{number:010d}.json", json.dumps(content))
        self._known = number, content

    def _lacks(self, number: int) -> bool:
        return not self._folder.exists(f"{number:010d}.json")
