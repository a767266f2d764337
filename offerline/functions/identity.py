"""Deterministic ids derived from row values, so that a replay produces the same ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(*key_columns: Column) -> Column:
    """Build a name-based (version 3) UUID from a row's non-null key values."""
    md5_hex = F.md5(
        F.concat_ws(":", *(column.cast("string") for column in key_columns))
    )
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def sha256_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of long content in keys and shuffles."""
    return F.unhex(F.sha2(content, 256))
