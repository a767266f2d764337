"""Cleaning and tokenisation of free text and stringified lists."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of the given characters."""
    for char in chars:
        text = F.replace(text, F.lit(char))
    return text


def strip_brackets(text: Column) -> Column:
    """Remove square brackets but keep quotes and commas, matching the warehouse's list format."""
    return strip_chars(text, "[]")


def strip_punctuation(text: Column) -> Column:
    """Remove double quotes, commas and square brackets, matching the search index's text format."""
    return strip_chars(text, '",[]')


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def list_entries(text: Column) -> Column:
    """Return the distinct, trimmed, non-empty entries of a stringified list such as ``['a', "b"]``."""
    entries = F.split(strip_chars(text, "[]'\""), ",")
    return F.array_remove(
        F.array_distinct(F.transform(entries, lambda entry: F.trim(entry))), ""
    )


def properties(text: Column) -> Column:
    """Return the distinct ``name:value`` entries of a property list, with ASCII letters lowercased.

    An entry is split at its first colon, and is dropped unless it has both a name and a value.
    """

    def normalise_entry(entry: Column) -> Column:
        parts = F.split(entry, ":", 2)
        name, value = (empty_to_null(F.trim(F.get(parts, index))) for index in (0, 1))
        return F.concat(name, F.lit(":"), value)

    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(
        F.array_compact(F.transform(list_entries(lowercased), normalise_entry))
    )


def words(text: Column) -> Column:
    """Tokenise the text into distinct lowercase runs of Unicode letters and decimal digits."""
    normalised = F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " "))
    return F.array_remove(F.array_distinct(F.split(normalised, " ")), "")
