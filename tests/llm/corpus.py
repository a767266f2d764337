"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Iterable

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key row size copies kept spans rank digest first node group score ids target taken valid payload side part "
    "importance original removed toxic terms shard block code fork n_tokens n_words component_id _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "it's  they'll 'S ''t 1,234.5",
    "Größe 商品 новый 😀😀    end\x00\x1c\x85.",
    "<|endoftext|> <|im_end|>",
    "trailing   ",
    "a" * 5001,
    " " * 777 + "x" + "\n" * 300,
    "the" * 999 + "=" * 1000,
]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate text from a vocabulary of thousands of words, with about nine per sentence and a few sentences per line."""
    rng = random.Random(seed)
    syllables = "an ber con da el for gi ho in ja ke lo mi no or pa qui re sa ti un ve wa yo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [24, 2, 1])[0] for word in words
        ).rstrip(". \n")
        + "."
    )


def recent_unicode_text() -> str:
    """Return every seventh letter or digit added since Unicode 3.2, placed where its category affects tokenization."""
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    recent_chars = [
        character
        for character in alphanumerics
        if unicodedata.ucd_3_2_0.category(character) == "Cn"
    ]
    return " ".join(f"{character}'s a{character}1" for character in recent_chars[::7])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return make_df(spark, full_rows, DOCUMENT_SCHEMA).repartition(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
