"""CSV I/O in a single dialect: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.

Input is either files or a table with one CSV record per row (see ``CSV_RECORD``). Files are first converted
to such a table (see ``lines``), so the same rules apply to both. The result is *parsed records*: the
typed fields, ``file_name``, ``line_no`` and ``rejected_text``. ``rejected_text`` is null for valid records
and holds the raw text of rejected ones.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from offerline.functions.evaluation import with_pushdown_barrier
from offerline.functions.numbers import to_flag, to_integer, to_numbers
from offerline.functions.times import parse_load_time
from offerline.operators.joins import lookup_join
from offerline.operators.ordered import row_index_in_partition, with_row_number
from offerline.schemas import FLAG, NUMBER, ROW_SEQ, SOURCE_NAMES, TEXT
from offerline.scratch import materialize
from offerline.sources.files import Folder, escape_glob
from offerline.sources.lines import FIELD, assemble_records, has_field_count, scan_lines

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The parser drops charToEscapeQuoteEscaping (NUL by default) from fields with quotes, so use the noncharacter U+FFFF.
_READ_OPTIONS = {**DIALECT, "charToEscapeQuoteEscaping": "\uffff", "multiLine": "true"}
LINE_END = "\n"
# Most readers cannot split a multiline CSV file across tasks, so limit the size of output files.
RECORDS_PER_FILE = 500_000
# Headers use the source systems' column names.
HEADER_NAMES = {
    **SOURCE_NAMES,
    "min_promotionprice": "min_promotionPrice",
    "max_promotionprice": "max_promotionPrice",
}

_TYPE_PARSERS = {
    FLAG: to_flag,
    LongType(): to_integer,
    TimestampType(): parse_load_time,
}
# Size of the range reserved for each file when generating row_seq for an extract.
_POSITIONS_PER_FILE = 10**11


def _cast_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Replace the ``_fields`` struct of strings with typed columns."""
    columns = {name: F.col("_fields")[name] for name in schema.names}
    numeric_names = [field.name for field in schema if field.dataType == NUMBER]
    if numeric_names:
        df = df.withColumn(
            "_numbers", to_numbers([columns[name] for name in numeric_names])
        )
    for field in schema:
        if field.name in numeric_names:
            columns[field.name] = F.get("_numbers", numeric_names.index(field.name))
        elif field.dataType in _TYPE_PARSERS:
            columns[field.name] = _TYPE_PARSERS[field.dataType](columns[field.name])
    return df.withColumns(columns).drop("_fields", "_numbers")


def parse_records(
    records: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse a table of CSV records, skipping headers and blank records.

    A record is rejected if its quoting is malformed, its field count does not match the schema, or a
    ``required`` field is empty or cannot be parsed. Any other invalid value nulls only its own field.
    """
    text = F.col("line_text")
    # Prepend an empty field, because the parser strips a byte order mark from the start of a task's input.
    padded = F.when(has_field_count(text, len(schema)), F.concat(F.lit(","), text))
    fields = F.from_csv(
        "_padded",
        ", ".join(f"`{name}` string" for name in ("_padding", *schema.names)),
        _READ_OPTIONS,
    )
    tokenized = (
        records.filter((F.col("line_no") > 0) & text.rlike(r"\S"))
        .withColumn("_padded", with_pushdown_barrier(padded))
        .withColumn("_fields", with_pushdown_barrier(fields) if required else fields)
    )
    rejected_text = F.coalesce(
        *(F.when(F.isnull(name), text) for name in ("_padded", *required))
    )
    return (
        _cast_fields(tokenized, schema)
        .withColumn("rejected_text", rejected_text)
        .drop("line_text", "_padded")
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that were not rejected."""
    return parsed.filter(F.isnull("rejected_text")).drop("rejected_text")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records as a table of CSV records, which can be fixed and reparsed."""
    return parsed.filter(F.isnotnull("rejected_text")).select(
        "file_name", "line_no", F.col("rejected_text").alias("line_text")
    )


def _header_names() -> Column:
    """Extract the lowercase column names from a header record."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), F.lower("line_text")), F.lit(f",({FIELD})")
    )
    return F.transform(fields, lambda name: F.btrim(name, F.lit('"')))


def parse_files(
    records: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`parse_records`, but reject an entire file unless its header lists the schema's fields in order."""
    # Keep this a single predicate. If it were two, Spark would push the expensive one below the line numbering
    # and parse every record as a header.
    is_invalid_header = F.when(F.col("line_no") == 0, _header_names()) != F.lit(
        schema.names
    )
    invalid_files = materialize(records.filter(is_invalid_header).select("file_name"))
    parsed = parse_records(
        lookup_join(records, invalid_files, ["file_name"], "left_anti"),
        schema,
        required,
    )
    rejected = lookup_join(records, invalid_files, ["file_name"], "left_semi").filter(
        F.col("line_text").rlike(r"\S")
    )
    return parsed.unionByName(
        rejected.withColumnRenamed("line_text", "rejected_text"),
        allowMissingColumns=True,
    )


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = True,
    may_number: bool = True,
) -> DataFrame:
    """Parse the CSV files of an extract, matching their common header to the schema's fields by name.

    Fields missing from the header are omitted, and columns missing from the schema are ignored. If no field
    contains a line break, pass ``multiline=False`` to skip multiline record detection.

    If the files have no ``row_seq`` column, one is generated, ordered by file path and position in the
    file. Generated values restart with every extract, so a job that tracks ``row_seq`` across runs should
    pass ``may_number=False``, which raises ``ValueError`` for such files.
    """
    records = assemble_records(scan_lines(spark.read, path), multiline)
    files = materialize(
        records.filter("line_no = 0").select(
            "file_name", _header_names().alias("header")
        )
    )
    headers = files.select("header").distinct().take(2)
    if len(headers) > 1:
        raise ValueError(f"The files of {path} have different headers.")
    fields_by_name = {field.name: field for field in (ROW_SEQ, *schema)}
    header = headers[0][0] if headers else list(fields_by_name)
    if ROW_SEQ.name not in header and not may_number:
        raise ValueError(
            f"The files of {path} need a column row_seq that keeps rising from extract to extract."
        )

    fields = [
        fields_by_name.pop(name, StructField(f"_ignored_{index}", TEXT))
        for index, name in enumerate(header)
    ]
    parsed = parse_records(
        records, StructType(fields), [ROW_SEQ.name] if ROW_SEQ.name in header else []
    )
    parsed = parsed.drop(*(f"_ignored_{index}" for index in range(len(header))))
    if ROW_SEQ.name in header:
        return parsed
    files = materialize(
        with_row_number(files.select("file_name"), ["file_name"], "_file_no")
    )
    row_seq = F.col("_file_no") * _POSITIONS_PER_FILE + F.col("line_no")
    return parsed.join(files, "file_name").select(
        row_seq.alias("row_seq"), *parsed.columns
    )


def write_csv(df: DataFrame, path: str, line_end: str = LINE_END) -> None:
    """Append the rows to a directory as new CSV files, each with a header."""
    renamed = df.toDF(*(HEADER_NAMES.get(name, name) for name in df.columns))
    options = {"lineSep": line_end, "maxRecordsPerFile": RECORDS_PER_FILE}
    if line_end == LINE_END:
        renamed.write.options(**DIALECT, **options, header="true").mode("append").csv(
            path
        )
        return
    # The CSV writer would also change the line breaks inside fields, so the records are written as text.
    is_first_in_file = row_index_in_partition() % RECORDS_PER_FILE == 0
    header = F.when(is_first_in_file, ",".join(renamed.columns) + line_end).otherwise(
        ""
    )
    lines = renamed.select(
        F.concat(header, F.to_csv(F.struct("*"), {**DIALECT, "lineSep": LINE_END}))
    )
    lines.write.options(**options).mode("append").text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv` with the default line ending. Empty strings are read as null.

    These files are known to be well-formed, so they are read in one pass without the validation in :func:`read_extract`.
    """
    string_schema = StructType(
        [StructField(HEADER_NAMES.get(name, name), TEXT) for name in schema.names]
    )
    options = {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "lineSep": LINE_END,
    }
    raw = (
        spark.read.schema(string_schema)
        .options(**_READ_OPTIONS, **options, columnPruning="false")
        .csv(path)
    )
    return _cast_fields(
        raw.toDF(*schema.names).select(F.struct("*").alias("_fields")), schema
    )


class CsvExport:
    """A directory containing only the latest CSV export, so other tools can read it from a fixed path.

    Each export is staged under ``<path>.versions`` and then moved into place. The previous export is archived
    there for a retention policy to expire. The swap is not atomic: readers may briefly find no directory.
    """

    _OWN_FILE = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def replace(self, df: DataFrame) -> None:
        """Export the rows, replacing any previous export."""
        if self.folder.is_file() or not all(
            map(self._OWN_FILE.fullmatch, self.folder.find("*"))
        ):
            raise FileExistsError(
                f"{self.folder.path} holds something other than an export."
            )
        version_path = f"{self.folder.path}.versions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        write_csv(df, f"{version_path}.draft")
        if self.folder.exists():
            self.folder.move_to(f"{version_path}.replaced")
        Folder(self.spark, f"{version_path}.draft").move_to(self.folder.path)

    def read(self, schema: StructType) -> DataFrame:
        """Read the current export."""
        return read_csv(self.spark, escape_glob(self.folder.path), schema)
