"""Load the star schema: upsert the four dimensions and fully refresh the fact table.

Each write is atomic and idempotent, so an interrupted load can simply be rerun.
The fact table is written last, so it never references a key missing from its dimension.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.numbers import null_to_zero
from offerline.operators.cleaning import (
    REQUIRED_FIELDS,
    prune,
    drop_missing_required,
    normalize_listings,
)
from offerline.operators.star import (
    assign_surrogate_keys,
    attach_surrogate_keys,
    build_fact,
    generic_dimension_columns,
    join_dimensions,
)
from offerline.parallel import run_in_parallel
from offerline.schemas import (
    CSV_RECORD,
    DIMENSIONS,
    FACT,
    LISTING,
    SERVICE,
    SHIPPING,
    Dimension,
)
from offerline.scratch import materialize
from offerline.sources import csv
from offerline.sources.dataset import empty_table
from offerline.sources.files import escape_glob
from offerline.sources.jdbc import Database, JdbcTable
from offerline.sources.tables import FolderTable, Table

# Dimensions that get surrogate keys when the extract does not provide their ids.
SURROGATE_KEY_DIMENSIONS = (SHIPPING, SERVICE)


@dataclass(frozen=True)
class Warehouse:
    """The five tables of the star schema."""

    dimensions: Mapping[Dimension, Table]
    fact: Table

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        path: str,
        initial_data: Mapping[str, DataFrame] | None = None,
    ) -> Warehouse:
        """Create a Parquet-backed warehouse. ``initial_data`` seeds the tables, keyed by dimension name or 'fact'."""
        schemas = {
            "fact": FACT,
            **{dimension.name: dimension.schema for dimension in DIMENSIONS},
        }
        tables = {
            name: FolderTable(
                spark, f"{path}/{name}", schema, (initial_data or {}).get(name)
            )
            for name, schema in schemas.items()
        }
        return cls(
            {dimension: tables[dimension.name] for dimension in DIMENSIONS},
            tables["fact"],
        )

    @classmethod
    def in_database(cls, spark: SparkSession, database: Database) -> Warehouse:
        """Create a JDBC-backed warehouse over ProductDim, ShippingDim, ServiceDim, SellerDim and SalesFact."""
        dimensions = {
            dimension: JdbcTable(
                spark, database, f"{dimension.name.title()}Dim", dimension.key
            )
            for dimension in DIMENSIONS
        }
        return cls(dimensions, JdbcTable(spark, database, "SalesFact", "itemid"))

    def sales(self) -> DataFrame:
        """Return every fact row joined to its four dimensions."""
        return join_dimensions(
            self.fact.read(),
            {dimension: table.read() for dimension, table in self.dimensions.items()},
        )

    def key_usage(self) -> DataFrame:
        """Return all dimension rows in a common schema, with the number of fact rows referencing each."""
        fact_df, usage_dfs = self.fact.read(), []
        for dimension, table in self.dimensions.items():
            counts_df = table.read().join(
                fact_df.groupBy(dimension.key).count(), dimension.key, "left"
            )
            usage_dfs.append(
                counts_df.select(
                    *generic_dimension_columns(dimension),
                    null_to_zero(F.col("count")).alias("fact_rows"),
                )
            )
        return reduce(DataFrame.unionByName, usage_dfs)


def merge_dimension(cleaned: DataFrame, dimension: Dimension, table: Table) -> None:
    """Upsert the latest attributes per key (SCD Type 1), so A, B, A ends as A. Other keys are unchanged."""
    updates_df = drop_missing_required(cleaned, [dimension.key]).select(
        *dimension.columns, "row_seq"
    )
    table.merge(updates_df, [dimension.key], order=["row_seq"])


def refresh_fact(cleaned: DataFrame, table: Table) -> None:
    """Overwrite the fact table with rows built from the cleaned listings."""
    table.replace(build_fact(cleaned))


def extend_dimension(
    cleaned: DataFrame, dimension: Dimension, table: Table
) -> DataFrame:
    """Insert new routes or services with new surrogate keys, and return the key mapping for all the listings."""
    existing_df = (
        table.read()
        if table.exists()
        else empty_table(cleaned.sparkSession, dimension.schema)
    )
    keys_df = assign_surrogate_keys(cleaned, dimension, existing_df)
    inserts_df = keys_df.filter("is_new").select(
        F.col("dim_id").cast("string").alias(dimension.key), *dimension.attributes
    )
    table.merge(inserts_df, [dimension.key])
    return keys_df


def load_star_schema(cleaned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load cleaned listings into the warehouse and return them with their dimension keys.

    Surrogate keys are assigned if the ``shipping_id`` or ``service_id`` column is missing. The input
    is read once per table, so materialize it first if it is expensive to compute or may change.
    """
    key_mappings: dict[Dimension, DataFrame] = {}

    def load_dimension(dimension: Dimension) -> None:
        table = warehouse.dimensions[dimension]
        if (
            dimension in SURROGATE_KEY_DIMENSIONS
            and dimension.key not in cleaned.columns
        ):
            key_mappings[dimension] = extend_dimension(cleaned, dimension, table)
        else:
            merge_dimension(cleaned, dimension, table)

    run_in_parallel(
        cleaned.sparkSession,
        *(partial(load_dimension, dimension) for dimension in warehouse.dimensions),
    )
    keyed_df = cleaned
    for dimension in SURROGATE_KEY_DIMENSIONS:
        if dimension in key_mappings:
            keyed_df = attach_surrogate_keys(
                keyed_df, dimension, key_mappings[dimension]
            )
    refresh_fact(keyed_df, warehouse.fact)
    return keyed_df


def parse_extract(
    spark: SparkSession, path: str, multiline: bool = True, may_number: bool = True
) -> DataFrame:
    """Parse a listing extract from CSV files or from a ``.parquet`` table of CSV records."""
    if path.rstrip("/").endswith(".parquet"):
        return csv.parse_records(spark.read.parquet(escape_glob(path)), LISTING)
    return csv.read_extract(spark, path, LISTING, multiline, may_number)


def extract_listings(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records of a parsed extract as raw listings."""
    return csv.valid_records(parsed_df).drop("file_name", "line_no")


def load_extract(
    spark: SparkSession,
    extract_path: str,
    warehouse: Warehouse,
    export_path: str,
    quarantine_path: str,
    multiline: bool = True,
) -> None:
    """Run the full load: read the CSV extract, clean and export it, and load the star schema.

    The extract is never modified. Malformed records overwrite ``quarantine_path``, and
    cleaned rows overwrite the CSV export at ``export_path``.
    """
    for output_path in (export_path, quarantine_path):
        if f"{output_path.rstrip('/')}/".startswith(f"{extract_path.rstrip('/')}/"):
            raise ValueError(
                f"The output {output_path} must lie outside the extract {extract_path}."
            )
    # Read the extract only once: materialize all records, then separate the rejected and incomplete ones.
    normalized_df = materialize(
        normalize_listings(
            parse_extract(spark, extract_path, multiline), keep=REQUIRED_FIELDS
        )
    )
    cleaned_df = prune(drop_missing_required(extract_listings(normalized_df)))
    run_in_parallel(
        spark,
        lambda: FolderTable(spark, quarantine_path, CSV_RECORD).replace(
            csv.rejected_records(normalized_df)
        ),
        lambda: csv.CsvExport(spark, export_path).replace(cleaned_df),
    )
    load_star_schema(cleaned_df, warehouse)
