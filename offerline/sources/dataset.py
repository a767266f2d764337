"""Readers for input tables stored in a single directory, each as ``<name>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerline.parallel import run_in_parallel
from offerline.schemas import DIMENSIONS
from offerline.sources.files import Folder, escape_glob

# Process a large backlog in micro-batches of this many bytes, so a failure only reprocesses one batch.
BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which is either a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its stored schema."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five ``wh_`` tables of the warehouse star schema, keyed by dimension name or 'fact'."""
    names = ("fact", *(dimension.name for dimension in DIMENSIONS))
    tables = run_in_parallel(
        spark, *(partial(read_table, spark, data_dir, f"wh_{name}") for name in names)
    )
    return dict(zip(names, tables, strict=True))


def file_stream_options(**options: str) -> dict[str, str]:
    """Merge the given file stream options over defaults suited to a large archive."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    defaults = {"maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = str(BATCH_BYTES)
    return {**defaults, **options}


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a path."""
    pattern = escape_glob(path)
    if Folder(spark, path).is_file():
        # A file stream requires a directory or a glob, so express a single file as a glob.
        parent, separator, name = pattern.rpartition("/")
        pattern = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(**options))
        .parquet(pattern)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune the joins and unions that read it."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)
