"""Convert CSV files into a table with one record per row.

Files are read as lines so that Spark can split them across tasks. Most lines are a complete record. A line with
an odd number of quotes opens a quoted field that the next such line closes, and that span of lines is merged if
it forms a plausible record. Otherwise each line remains a separate record, so an unclosed quote corrupts only
one line rather than the rest of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from offerline.operators.joins import lookup_join
from offerline.operators.ordered import (
    following,
    max_before,
    sum_before,
    with_running_aggregates,
)
from offerline.scratch import materialize

FIELD = r'(?>"(?:[^"]+|"")*+"|[^",\r\n]*)'
# Unbalanced quotes further apart than this are treated as two separate errors, and their lines are not merged.
MAX_RECORD_LINES = 100_000

_PAGE_LINES = 1024
_LINE_KEY_COLUMNS = ["file_name", "line_no"]
_VALID_RECORD_PATTERN = rf"\A{FIELD}(?:,{FIELD})*+\z"


def has_field_count(text: Column, count: int) -> Column:
    """Return whether ``text`` is a well-formed record with exactly ``count`` fields."""
    return text.rlike(rf"\A{FIELD}(?:,{FIELD}){{{count - 1}}}\z")


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read or stream the files at a path as lines. Pass the result, or each micro-batch, to :func:`assemble_records`."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line_text"),
    )


def assemble_records(raw_lines: DataFrame, multiline: bool = True) -> DataFrame:
    """Assemble lines into records with no trailing LF or CRLF. ``line_no`` numbers them from 0, skipping empty lines."""
    text = F.col("line_text")
    has_odd_quotes = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2 == 1
    lines = _with_line_numbers(
        raw_lines.withColumns(
            {
                "is_odd": has_odd_quotes & F.lit(multiline),
                "is_empty": text.isin("", "\r"),
            }
        )
    )
    if not lines.filter("is_odd OR is_empty").isEmpty():
        lines = _merge_and_renumber(lines, _find_multiline_records(lines))
    return lines.select(*_LINE_KEY_COLUMNS, _strip_trailing_cr(text).alias("line_text"))


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _field_count(line: Column) -> Column:
    """Return the number of fields, or null if the quoting is malformed."""
    text = _strip_trailing_cr(line)
    return F.when(
        text.rlike(_VALID_RECORD_PATTERN),
        F.regexp_count(F.concat(F.lit(","), text), F.lit(f",{FIELD}")),
    )


def _with_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 0.

    A task reads each file block sequentially, so monotonically increasing ids give the order within the
    block. The ids are materialized before use, because they would change if the files were split differently.
    """
    lines_with_ids = materialize(
        raw_lines.withColumn("_id", F.monotonically_increasing_id())
    )
    blocks = lines_with_ids.groupBy("file_name", "_block").agg(
        F.max("_id").alias("last_id"), F.count("*").alias("lines")
    )
    last_line = (
        F.sum("lines").over(Window.partitionBy("file_name").orderBy("_block")) - 1
    )
    offsets = materialize(
        blocks.select(
            "file_name", "_block", (last_line - F.col("last_id")).alias("_shift")
        )
    )
    return (
        lookup_join(lines_with_ids, offsets, ["file_name", "_block"])
        .withColumn("line_no", F.col("_id") + F.col("_shift"))
        .drop("_block", "_id", "_shift")
    )


def _merge_and_renumber(lines: DataFrame, multiline_records: DataFrame) -> DataFrame:
    """Substitute multiline records for their source lines, drop empty lines and renumber without gaps.

    Each file is bucketed into pages. Each page tracks its skipped (empty or continuation) lines and the
    running count of lines skipped on earlier pages.
    """
    line_no = F.col("line_no")
    page = F.floor(F.col("line_no") / _PAGE_LINES).alias("page")
    continuation_lines = multiline_records.select(
        "file_name", F.explode(F.sequence(line_no + 1, "last_line")), F.lit(True)
    )
    flagged = lines.select(
        *_LINE_KEY_COLUMNS, F.col("is_empty").alias("is_skipped")
    ).union(continuation_lines)
    flagged = flagged.unionByName(
        multiline_records.select(*_LINE_KEY_COLUMNS, line_no.alias("opener")),
        allowMissingColumns=True,
    )
    pages = flagged.groupBy("file_name", page).agg(
        F.collect_set(F.when(F.col("is_skipped"), line_no)).alias("skipped"),
        F.collect_set("opener").alias("openers"),
    )
    pages = with_running_aggregates(
        materialize(pages),
        ["file_name"],
        ["page"],
        before=sum_before(F.size("skipped")),
    )

    combined = (
        lines.select(*_LINE_KEY_COLUMNS, "line_text")
        .unionByName(multiline_records, allowMissingColumns=True)
        .withColumn("page", page)
    )
    is_single_line_record = ~F.array_contains("skipped", line_no) & ~F.array_contains(
        "openers", line_no
    )
    return (
        lookup_join(combined, materialize(pages), ["file_name", "page"])
        .filter(F.isnotnull("last_line") | is_single_line_record)
        .withColumn(
            "line_no",
            line_no
            - F.col("before")
            - F.size(F.filter("skipped", lambda x: x < line_no)),
        )
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the file name, first line number, ``last_line`` and merged text of each multiline record."""
    odd_quote_lines = lines.filter("is_odd").select(*_LINE_KEY_COLUMNS)
    aggregates = {
        "last_line": following(F.col("line_no")),
        "turn": sum_before(F.lit(1)),
    }
    spans = with_running_aggregates(
        odd_quote_lines, ["file_name"], ["line_no"], **aggregates
    ).filter(f"last_line - line_no < {MAX_RECORD_LINES}")
    # A span's first line must end inside a quoted field. This filters out nearly every span between two records.
    start_lines = lines.filter(
        F.col("is_odd") & F.concat("line_text", F.lit('"')).rlike(_VALID_RECORD_PATTERN)
    )
    spans = materialize(spans.join(start_lines, _LINE_KEY_COLUMNS, "left_semi"))

    span_lines = spans.select(
        "file_name",
        "turn",
        F.explode(F.sequence("line_no", "last_line")).alias("line_no"),
    )
    ordered_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    candidates = (
        lines.join(span_lines, _LINE_KEY_COLUMNS)
        .groupBy("file_name", "turn")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("line_no").alias("last_line"),
            ordered_texts.alias("texts"),
        )
        .withColumn("line_text", F.array_join("texts", "\n"))
        .join(
            lines.filter("line_no = 0").select(
                "file_name", _field_count(F.col("line_text")).alias("width")
            ),
            "file_name",
        )
    )
    # A span whose field count differs from the header's is treated as one malformed record,
    # unless one of its lines is a valid record on its own.
    field_count = _field_count(F.col("line_text"))
    has_valid_line = F.exists(
        "texts", lambda line: _field_count(line) == F.col("width")
    )
    plausible = candidates.filter(
        field_count.isNotNull()
        & ((field_count == F.col("width")) | ~has_valid_line.eqNullSafe(True))
    )
    plausible = materialize(plausible.drop("texts", "width"))

    # A line cannot both end one record and start another, so keep alternate spans in each chain of overlapping spans.
    successors = plausible.select(
        "file_name", (F.col("turn") + 1).alias("turn"), F.lit(True).alias("follows")
    )
    chained = plausible.join(successors, ["file_name", "turn"], "left")
    chain_start = max_before(F.when(F.isnull("follows"), F.col("turn")))
    with_chain_start = with_running_aggregates(
        chained, ["file_name"], ["turn"], start=chain_start
    )
    non_overlapping = with_chain_start.filter(
        "follows IS NULL OR (turn - start) % 2 = 0"
    )
    return materialize(
        non_overlapping.select(*_LINE_KEY_COLUMNS, "last_line", "line_text")
    )
