"""Shared helpers for document DataFrames, which have at least the columns ``doc_id`` and ``text``.

Operators compute their results on narrow rows and join them back to the documents on :func:`document_key`.
This key distinguishes different texts even when their ``doc_id`` is null or duplicated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_FIELD = "key struct<doc_id: bigint, content: bigint>"
_BROADCAST_KEYS = 2**20


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join ``key`` that is equal for rows with the same id, text and ``extra_cols``."""
    hash_inputs = (
        expr for name in ("text", *extra_cols) for expr in (F.isnull(name), F.col(name))
    )
    return F.struct(document_id(), F.xxhash64(*hash_inputs).alias("content")).alias(
        "key"
    )


def with_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's ``key``, with the original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_cols), F.struct("*").alias("row"))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Prefilter ``df`` for a join by dropping most rows whose ``join_key`` is not in the materialized ``keys_df``.

    Up to about a million keys are broadcast as hashes, so the join does not have to shuffle all the text.
    With more keys than that, ``df`` is returned unchanged.
    """
    if keys_df.count() > _BROADCAST_KEYS:
        return df
    key_hashes = F.broadcast(keys_df.select(F.xxhash64(join_key).alias("wanted")))
    return df.join(key_hashes, F.xxhash64(join_key) == F.col("wanted"), "left_semi")


def factorize_words(texts: pa.Array) -> tuple[list[str], list[np.ndarray]]:
    """Return the distinct words across all texts, and each text encoded as indices into that list."""
    split_texts = pc.ascii_split_whitespace(texts)
    flattened = split_texts.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.not_equal(flattened, "")
    encoded = flattened.filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        split_texts.value_parent_indices().filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    return encoded.dictionary.to_pylist(), np.split(
        encoded.indices.to_numpy(), np.cumsum(word_counts)[:-1]
    )
