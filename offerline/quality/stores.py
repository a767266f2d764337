"""Data quality checks on the warehouse and the staging targets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from offerline.functions.identity import sha256_digest
from offerline.functions.text import empty_to_null
from offerline.schemas import CLEANED, NUMBER, TEXT, Dimension


def _dimension_key_columns(dimension: Dimension) -> list[Column]:
    return [
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).alias("dim_key"),
    ]


def check_referential_integrity(
    fact_df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Find null or orphaned foreign keys in the fact table, and unreferenced dimension rows.

    Both sides are counted in one aggregation, so the fact table is scanned once and never joined.
    """
    foreign_keys = F.inline(
        F.array(
            *(
                F.struct(*_dimension_key_columns(dimension))
                for dimension in dimension_dfs
            )
        )
    )
    keys_df = fact_df.select(foreign_keys, F.lit(True).alias("in_fact"))
    for dimension, df in dimension_dfs.items():
        keys_df = keys_df.unionByName(
            df.select(*_dimension_key_columns(dimension), F.lit(False).alias("in_fact"))
        )
    fact_row_count = F.count_if("in_fact")
    problem = (
        F.when(F.isnull("dim_key"), "null_key")
        .when(fact_row_count == 0, "unused")
        .when(F.bool_and("in_fact"), "orphan")
    )
    return (
        keys_df.groupBy("dimension", "dim_key")
        .agg(problem.alias("problem"), fact_row_count.alias("fact_rows"))
        .filter(F.isnotnull("problem"))
    )


def _normalize_for_comparison(field: StructField) -> Column:
    """Convert empty strings to null and negative zero to zero, so that equal values serialize identically."""
    value = F.col(field.name)
    if field.dataType == TEXT:
        return empty_to_null(value)
    return value + 0.0 if field.dataType == NUMBER else value


def find_duplicate_rows(lake_df: DataFrame) -> DataFrame:
    """Find source rows that are duplicated in the lake, and count their distinct ``versions``.

    Empty strings are treated as null, because CSV cannot distinguish them. A hash of each row
    is shuffled instead of its full content.
    """
    row_json = F.to_json(
        F.struct(
            *(_normalize_for_comparison(field).alias(field.name) for field in CLEANED)
        )
    )
    versions_df = (
        lake_df.withColumn("version", sha256_digest(row_json))
        .groupBy("row_seq", "version")
        .agg(
            F.count_if(F.col("staged_in") == "csv").alias("csv_copies"),
            F.count_if(F.col("staged_in") == "db").alias("db_copies"),
            F.min("current_datetime").alias("first_loaded"),
            F.max("current_datetime").alias("last_loaded"),
        )
    )
    return (
        versions_df.groupBy("row_seq")
        .agg(
            F.sum("csv_copies").alias("csv_copies"),
            F.sum("db_copies").alias("db_copies"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
            F.count("*").alias("versions"),
        )
        .filter(F.col("csv_copies") + F.col("db_copies") > 1)
    )
