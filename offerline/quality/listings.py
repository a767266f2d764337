"""Data quality checks on a raw extract before it is loaded."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from offerline.functions.numbers import nan_to_null, number_from_digits, null_to_zero
from offerline.functions.pricing import RANGE_SEPARATOR
from offerline.operators.cleaning import (
    REQUIRED_FIELDS,
    with_package_measures,
    with_price_bounds,
)
from offerline.operators.enrichment import validate_listings
from offerline.operators.joins import lookup_join
from offerline.operators.star import generic_dimension_columns
from offerline.schemas import DIMENSIONS, LISTING, NUMBER, PACKAGE_MEASURES, TEXT
from offerline.scratch import materialize

# The problem code reported when each required field is missing.
MISSING_FIELD_PROBLEMS = dict(
    zip(
        REQUIRED_FIELDS,
        ("no_origin", "no_destination", "no_price", "no_promotion"),
        strict=True,
    )
)


def _has_required_fields() -> Column:
    return reduce(and_, map(F.isnotnull, REQUIRED_FIELDS))


def _is_unparseable_range(range_col: str, min_col: str, max_col: str) -> Column:
    return F.isnull(min_col) | (
        F.col(range_col).contains(RANGE_SEPARATOR) & F.isnull(max_col)
    )


def dropped_listings(listings_df: DataFrame) -> DataFrame:
    """Return the listings that batch cleaning drops, with all their columns."""
    return listings_df.filter(~_has_required_fields())


def find_cleaning_issues(listings_df: DataFrame) -> DataFrame:
    """Return one row per missing required field and per unparseable value that cleaning sets to 0 or null."""
    parse_checks = {
        "bad_price": (
            "sku_price",
            _is_unparseable_range("sku_price", "min_price", "max_price"),
        ),
        "bad_promotion": (
            "sku_promotionprice",
            _is_unparseable_range(
                "sku_promotionprice", "min_promotionprice", "max_promotionprice"
            ),
        ),
        "bad_sales": ("sales", ~F.col("sales").rlike("[0-9]")),
        "bad_package": ("packagedetail", F.coalesce(*PACKAGE_MEASURES).isNull()),
    }
    checks = [
        (problem, field, F.isnull(field))
        for field, problem in MISSING_FIELD_PROBLEMS.items()
    ]
    checks += [
        (problem, field, F.isnotnull(field) & failed)
        for problem, (field, failed) in parse_checks.items()
    ]
    check_results = (
        F.struct(
            F.lit(problem).alias("problem"),
            F.col(field).alias("raw_text"),
            failed.alias("found"),
        )
        for problem, field, failed in checks
    )
    return (
        with_package_measures(with_price_bounds(listings_df))
        .select(
            "row_seq",
            "itemid",
            (~_has_required_fields()).alias("dropped"),
            F.inline(F.array(*check_results)),
        )
        .filter("found")
        .select("row_seq", "problem", "itemid", "raw_text", "dropped")
    )


def _to_value_struct(field: StructField) -> Column:
    """Wrap a field's value in a struct common to all types: doubles as ``number``, the rest as ``text``."""
    value, null_value = F.col(field.name), F.lit(None)
    text, number = (
        (null_value, nan_to_null(value))
        if field.dataType == NUMBER
        else (value, null_value)
    )
    return F.struct(
        text.cast("string").alias("text"), number.cast("double").alias("number")
    )


def profile(listings_df: DataFrame) -> DataFrame:
    """Profile all 32 fields in one scan: exact missing, empty and distinct counts, skew and maximum length."""
    row_count = F.col("count")
    is_present = F.isnotnull("text") | F.isnotnull("number")
    stats_df = (
        listings_df.select(F.posexplode(F.array(*map(_to_value_struct, LISTING))))
        .groupBy("pos", "col.text", "col.number")
        .count()
        .groupBy("pos")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(~is_present, row_count)).alias("missing_rows"),
            F.sum(F.when(F.col("text") == "", row_count)).alias("empty_rows"),
            F.count_if(is_present).alias("distinct_values"),
            F.max(F.when(is_present, row_count)).alias("top_value_rows"),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
        )
    )
    # Left join from the field list so that every field gets a row even if the extract is empty.
    fields_df = listings_df.sparkSession.range(1).select(
        F.posexplode(F.lit(LISTING.names)).alias("pos", "column_name")
    )
    is_text = F.col("column_name").isin(
        [field.name for field in LISTING if field.dataType == TEXT]
    )
    return (
        fields_df.join(stats_df, "pos", "left")
        .fillna(
            0,
            [
                "total_rows",
                "missing_rows",
                "empty_rows",
                "distinct_values",
                "top_value_rows",
            ],
        )
        .withColumn("max_length", F.when(is_text, F.col("max_length")))
        .drop("pos")
    )


def compare_rule_sets(listings_df: DataFrame) -> DataFrame:
    """Compare the accepted listings and parsed sales of the batch and real-time rules, per category."""
    accepted_by_both = F.isnull("reason")
    sales_diff = F.abs(
        null_to_zero(number_from_digits(F.col("sales_text"))) - F.col("sales")
    )
    outcome = (
        F.when(F.col("sales_gap") == 0, "agree")
        .when(F.isnotnull("sales_gap"), "sales_differ")
        .when(_has_required_fields(), "batch_only")
        .otherwise("neither")
    )
    outcomes_df = (
        validate_listings(listings_df)
        .withColumn("sales_gap", F.when(accepted_by_both, sales_diff))
        .groupBy("catid", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("listing_rows"),
            F.count_distinct("itemid").alias("item_count"),
            F.max("sales_gap").alias("max_sales_gap"),
        )
    )
    row_share = F.col("listing_rows") / F.sum("listing_rows").over(
        Window.partitionBy("catid")
    )
    return outcomes_df.select(
        "catid",
        "outcome",
        "listing_rows",
        "item_count",
        row_share.alias("row_share"),
        "max_sales_gap",
    )


def find_version_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """Return each distinct dimension row with its count, ``row_seq`` range and number of ``versions`` of its key."""
    dimension_rows_df = cleaned_df.select(
        "row_seq",
        F.inline(
            F.array(
                *(
                    F.struct(*generic_dimension_columns(dimension))
                    for dimension in DIMENSIONS
                )
            )
        ),
    )
    versions_df = materialize(
        dimension_rows_df.groupBy(*dimension_rows_df.columns[1:]).agg(
            F.count("*").alias("listing_rows"),
            F.min("row_seq").alias("first_seq"),
            F.max("row_seq").alias("last_seq"),
        )
    )
    join_keys = ["dimension", "dim_key"]
    return lookup_join(
        versions_df,
        versions_df.groupBy(*join_keys).agg(F.count("*").alias("versions")),
        join_keys,
    )
