"""Data quality audit queries that run on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerline.operators.cleaning import clean
from offerline.plans.lake import union_imports, cast_to_lake_schema
from offerline.quality.listings import (
    find_cleaning_issues,
    dropped_listings,
    profile,
    compare_rule_sets,
    find_version_conflicts,
)
from offerline.quality.stores import check_referential_integrity, find_duplicate_rows
from offerline.quality.topic import audit_offsets, detect_schema_drift
from offerline.schemas import DIMENSIONS
from offerline.scratch import create_scratch_folder
from offerline.sources import csv
from offerline.sources.dataset import read_table
from offerline.sources.landing import parse_landed
from offerline.sources.tables import FolderTable


def listing_rejects(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Report the rows and values that batch cleaning discards, and overwrite ``quarantine`` with the dropped rows."""
    listings_df = read_table(spark, data_dir, "listings")
    FolderTable(spark, quarantine or create_scratch_folder(spark)).replace(
        dropped_listings(listings_df)
    )
    return find_cleaning_issues(listings_df)


def listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct values, skew and length of each raw listing field."""
    return profile(read_table(spark, data_dir, "listings"))


def batch_stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what the batch and real-time rules accept per category, to explain differences in their metrics."""
    return compare_rule_sets(read_table(spark, data_dir, "listings"))


def dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's distinct dimension rows, showing which keys conflict before a merge."""
    return find_version_conflicts(clean(read_table(spark, data_dir, "listings")))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned, null and unused keys in the warehouse."""
    dimension_dfs = {
        dimension: read_table(spark, data_dir, f"wh_{dimension.name}")
        for dimension in DIMENSIONS
    }
    return check_referential_integrity(
        read_table(spark, data_dir, "wh_fact"), dimension_dfs
    )


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source rows that were staged more than once, and whether the duplicates differ."""
    landed_df = csv.valid_records(
        parse_landed(read_table(spark, data_dir, "landing_csv"))
    )
    return find_duplicate_rows(
        union_imports(
            landed_df, cast_to_lake_schema(read_table(spark, data_dir, "staging_rows"))
        )
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the topic each day, including unexpected ones."""
    return detect_schema_drift(read_table(spark, data_dir, "listing_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and late messages for each topic partition."""
    return audit_offsets(read_table(spark, data_dir, "listing_messages"))
