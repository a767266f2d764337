"""Deduplicate text by hashing its clauses, lines or paragraphs.

Each text is split into units, which are normalised and hashed. The digests are grouped across the corpus, and
the first occurrence of each is regrouped by document. The gaps between these retained units are duplicates.
Only digests and offsets are shuffled, and map-side aggregation emits a frequent unit only once per task.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.evaluation import with_pushdown_barrier
from offerline.llm.batches import map_rows, materialize_low_resource
from offerline.llm.documents import (
    KEY_FIELD,
    document_id,
    document_key,
    with_document_key,
    sanitize_text,
)

# Delimiter pattern per unit type. Units include their trailing whitespace, so they concatenate to the original text.
UNIT_DELIMITERS = {
    "paragraph": r"\n[^\S\n]*\n\s*",
    "line": r"\n\s*",
    # Split on punctuation as well as newlines, which also detects passages pasted into the middle of a line.
    "clause": r"[.!?,;:]\s+|[\n。！？，]\s*",
}
# Longer clauses are split further at content-defined boundaries.
MAX_CLAUSE_WORDS = 15
_DIGEST_BYTES = 12
_WORD_PATTERN = re.compile(r"\S+")
# A unit's offsets within its text, in code points and in words.
_OFFSET_COLUMNS = ("start", "end", "start_word", "end_word")


def find_repeated_spans(
    docs_df: DataFrame,
    unit: str = "clause",
    min_words: int = 20,
    rank: Column | None = None,
) -> DataFrame:
    """Return the ``key`` of each document with duplicate text and the ``spans`` to remove from it.

    A span is a half-open range of zero-based code point offsets, ``start`` to ``end``, in the original text.
    Adjacent duplicates merge into one span, which is removed if it has at least ``min_words`` words; 1 removes
    every duplicate. The default preserves short phrases that texts share by chance. Two clauses merge only if
    they were also adjacent in an earlier occurrence, so a new list or sentence made of known phrases is kept.

    A clause has at most ``MAX_CLAUSE_WORDS`` words, so at most that many remain at either end of a verbatim
    duplicate. The defaults therefore detect every duplicate passage of 50 words, with or without punctuation.

    Units are compared after NFKC normalisation, case folding and collapsing whitespace. The retained occurrence
    is the first in the document with the lowest ``rank``, a numeric expression over ``docs_df``, and then the
    lowest id. Null ranks and ids sort last, and a hash of the text breaks remaining ties. Rows with the same
    id and text are treated as one document, not as duplicates of each other. Null and empty texts
    have no spans, and other columns are ignored.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"The unit must be one of {', '.join(UNIT_DELIMITERS)}.")

    def add_hashed_units(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            {
                **row,
                "units": list(_hash_units(row["text"], unit, min_words, row["key"])),
            }
            for row in rows
        )

    rank = F.lit(0) if rank is None else rank
    ranked_df = docs_df.select(
        document_key(), rank.cast("double").alias("rank"), sanitize_text()
    )
    offset_fields = ", ".join(f"{name}: int" for name in _OFFSET_COLUMNS)
    units_df = map_rows(
        ranked_df,
        add_hashed_units,
        f"{KEY_FIELD}, rank double, units array<struct<digest: binary, {offset_fields}>>",
    )

    sort_key = F.struct(
        F.isnull("rank"),
        "rank",
        F.isnull("doc_id"),
        "doc_id",
        "content",
        *_OFFSET_COLUMNS,
    )
    first_occurrences_df = (
        units_df.select("key.*", "rank", F.inline("units"))
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
    )
    retained_df = (
        first_occurrences_df.select("first.*")
        .groupBy("doc_id", "content")
        .agg(F.sort_array(F.collect_list(F.struct(*_OFFSET_COLUMNS))).alias("kept"))
    )
    spans = with_pushdown_barrier(_find_long_gaps(F.col("kept"), min_words)).alias(
        "spans"
    )
    return materialize_low_resource(
        retained_df.select(F.struct("doc_id", "content").alias("key"), spans).filter(
            F.size("spans") > 0
        )
    )


def remove_repeats(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove the spans and return each row's ``doc_id``, remaining ``text``, ``removed`` spans and ``removed_chars``.

    A text without spans is unchanged, and a null text stays null. A fully duplicated text becomes empty.
    """
    removed_spans = F.coalesce("spans", F.array())
    removed_chars = F.aggregate(
        removed_spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    deduplicated_df = _remove_spans(docs_df.select(document_id(), "text"), spans_df)
    return deduplicated_df.select(
        "key.doc_id",
        "text",
        removed_spans.alias("removed"),
        removed_chars.alias("removed_chars"),
    )


def deduplicate_passages(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove the spans, preserving all columns, and drop documents that the removal leaves blank."""
    deduplicated_df = _remove_spans(docs_df, spans_df).filter(
        F.isnull("spans") | F.col("text").rlike(r"\S")
    )
    return deduplicated_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    original_text = F.col("row.text").cast("string")
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("valid")))
    retained_text = F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substr("valid", start + 1, end - start)
        ),
        "",
    )
    joined_df = (
        with_document_key(docs_df)
        .join(spans_df, "key", "left")
        .withColumn("valid", F.make_valid_utf8(original_text))
    )
    return joined_df.withColumn(
        "text", F.when(F.isnull("spans"), original_text).otherwise(retained_text)
    ).drop("valid")


def _hash_units(
    text: str, unit: str, min_words: int, key: dict
) -> Iterator[tuple[bytes, int, int, int, int]]:
    """Yield the digest and offsets of each unit, including an empty sentinel at the end of the text.

    A unit without words gets a unique digest, so it is always retained. The boundary between two clauses is a
    zero-length unit that hashes both. It is retained where the pair first occurs, which stops them from merging
    into one span. Clauses too short to form a span alone therefore need no digest of their own.
    """
    word_offset, previous_words = 0, []
    for start, end, words in _split_units(text, unit):
        if unit == "clause" and previous_words and words:
            yield _hash_words(
                [*previous_words, "\n", *words]
            ), start, start, word_offset, word_offset
        if not words:
            yield xxhash.xxh3_128_digest(
                f"{key} {start}".encode()
            ), start, end, word_offset, word_offset
        elif unit != "clause" or len(words) >= min_words:
            yield _hash_words(words), start, end, word_offset, word_offset + len(words)
        word_offset = word_offset + len(words)
        previous_words = words


def _hash_words(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words).encode())[:_DIGEST_BYTES]


def _split_units(text: str, unit: str) -> Iterator[tuple[int, int, list[str]]]:
    ends = (match.end() for match in re.finditer(UNIT_DELIMITERS[unit], text))
    for start, end in pairwise([0, *ends, len(text), len(text)]):
        words = _normalize_text(text[start:end]).split()
        if unit == "clause" and len(words) > MAX_CLAUSE_WORDS:
            for chunk_start, chunk_end in pairwise(
                [start, *_find_anchors(text, start, end), end]
            ):
                yield chunk_start, chunk_end, _normalize_text(
                    text[chunk_start:chunk_end]
                ).split()
        else:
            yield start, end, words


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _find_anchors(text: str, start: int, end: int) -> list[int]:
    """Find split offsets for a long clause by winnowing (Schleimer, Wilkerson and Aiken, 2003).

    Each word bigram is hashed, and the minimum in every sliding window of ``MAX_CLAUSE_WORDS`` bigrams marks a
    split. Copies of a passage therefore split at the same points regardless of the surrounding text.
    """
    words = [
        (_normalize_text(match[0]).encode(), match.start())
        for match in _WORD_PATTERN.finditer(text, start, end)
    ]
    bigram_hashes = [
        (xxhash.xxh3_64_intdigest(left + right), offset)
        for (left, _), (right, offset) in pairwise(words)
    ]
    return sorted(
        {
            min(bigram_hashes[i : i + MAX_CLAUSE_WORDS])[1]
            for i in range(len(bigram_hashes) - MAX_CLAUSE_WORDS + 1)
        }
    )


def _find_long_gaps(retained_units: Column, min_words: int) -> Column:
    """Return the start and end of each gap of at least ``min_words`` words before or between the sorted units."""

    def gap_before(unit: Column, index: Column) -> Column:
        start, start_word = (
            F.coalesce(F.get(retained_units, index - 1)[name], F.lit(0))
            for name in ("end", "end_word")
        )
        gap = F.struct(start.alias("start"), unit["start"].alias("end"))
        return F.when(unit["start_word"] - start_word >= max(min_words, 1), gap)

    return F.array_compact(F.transform(retained_units, gap_before))
