"""Individual job transformations, each applied to a whole table.

Use these to debug an unexpected result: each shows the effect of one rule on every row, usually
with the input next to the output. The jobs are built from the same underlying functions.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions import numbers, pricing, text
from offerline.operators import cleaning, enrichment, increments, messages, star
from offerline.plans.queries import DEFAULT_LOAD_TIME
from offerline.plans.staging import TARGET_WEIGHTS
from offerline.plans.warehouse import SURROGATE_KEY_DIMENSIONS
from offerline.schemas import (
    LISTING,
    MESSAGE_POSITION,
    PACKAGE_MEASURES,
    PRODUCT,
    SELLER,
    SERVICE,
    SHIPPING,
    Dimension,
)
from offerline.scratch import create_scratch_folder
from offerline.sources.csv import CsvExport
from offerline.sources.dataset import empty_table, read_table
from offerline.sources.landing import LandingFolder


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _read_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(_read_listings(spark, data_dir))


def _read_enriched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_extract(_read_listings(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_messages").withColumn(
        "id", enrichment.message_id()
    )


def _select_with_results(df: DataFrame, input_col: str, **results: Column) -> DataFrame:
    return df.select(
        "row_seq", input_col, *(value.alias(name) for name, value in results.items())
    )


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings that have an origin, a destination and both price strings."""
    return cleaning.drop_missing_required(_read_listings(spark, data_dir))


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ten raw listing columns that the warehouse does not store."""
    return cleaning.prune(_read_listings(spark, data_dir))


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven zero-filled measures of each listing, with missing values replaced by 0."""
    return cleaning.fill_zero(_read_listings(spark, data_dir)).select(
        "row_seq", *cleaning.ZERO_FILL_COLUMNS
    )


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sales string strictly as a number, without batch or real-time cleaning."""
    return _select_with_results(
        _read_listings(spark, data_dir),
        "sales",
        units=numbers.to_number(F.col("sales")),
    )


def sales_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sales string with the batch rules: keep only the digits, defaulting to 0."""
    units = numbers.null_to_zero(numbers.number_from_digits(F.col("sales")))
    return _select_with_results(_read_listings(spark, data_dir), "sales", units=units)


def sales_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sales string with the real-time rules: strip commas, returning null if not numeric."""
    return _select_with_results(
        _read_listings(spark, data_dir),
        "sales",
        units=numbers.number_without_commas(F.col("sales")),
    )


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bounds of each list price; unparseable bounds are null."""
    low, high = pricing.parse_range_bounds(F.col("sku_price"))
    return _select_with_results(
        _read_listings(spark, data_dir), "sku_price", low=low, high=high
    )


def promo_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bounds of each promotion price; unparseable bounds are null."""
    low, high = pricing.parse_range_bounds(F.col("sku_promotionprice"))
    return _select_with_results(
        _read_listings(spark, data_dir), "sku_promotionprice", low=low, high=high
    )


def package_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract weight, length, height and width from each package detail string."""
    measures_df = cleaning.with_package_measures(_read_listings(spark, data_dir))
    return measures_df.select("row_seq", "packagedetail", *PACKAGE_MEASURES)


def strip_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip brackets from each listing's service attributes, as stored in the warehouse."""
    stripped_cols = (
        text.strip_brackets(F.col(name)).alias(name) for name in SERVICE.attributes
    )
    return _read_listings(spark, data_dir).select("row_seq", *stripped_cols)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each store title and service description, as stored in the search index."""
    stripped_cols = (
        text.strip_punctuation(F.col(name)).alias(name)
        for name in enrichment.SEARCH_TEXT_COLUMNS
    )
    return _read_listings(spark, data_dir).select("row_seq", *stripped_cols)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns of the listings that pass real-time validation."""
    required_cols = (
        name for names in enrichment.REJECTION_RULES.values() for name in names
    )
    return _read_enriched_listings(spark, data_dir).select("row_seq", *required_cols)


def total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock value of each valid listing."""
    return _read_enriched_listings(spark, data_dir).select(
        "row_seq", "sku_quantity", "price_min", "price_max", "total_price"
    )


def discount_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion's percentage discount on the maximum price of each valid listing."""
    return _read_enriched_listings(spark, data_dir).select(
        "row_seq", "price_max", "promotionprice_max", "discount_percentage"
    )


def price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price tier of each valid listing."""
    return _read_enriched_listings(spark, data_dir).select(
        "row_seq", "total_price", "price_category"
    )


def shipping_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery time in days for each valid listing."""
    return _read_enriched_listings(spark, data_dir).select(
        "row_seq", "shippingoutdays", "shipping_duration"
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each listing to a message key and payload, cast to strings for display."""
    encoded_df = messages.encode(_read_listings(spark, data_dir))
    return encoded_df.withColumns(
        {name: F.col(name).cast("string") for name in ("msg_key", "msg_value")}
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize the archived topic's messages, including duplicates, into typed listing fields."""
    return messages.decode(_read_messages(spark, data_dir)).select(
        *MESSAGE_POSITION, "readable", *LISTING.names
    )


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row id of each message; duplicate deliveries share the same id."""
    return _read_messages(spark, data_dir).select(*MESSAGE_POSITION, "id")


def wide_row_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row written to the wide-row table for each valid message delivery."""
    return enrichment.to_wide_rows(
        enrichment.enrich_messages(_read_messages(spark, data_dir))
    )


def search_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document written to the search index for each valid message delivery."""
    return enrichment.to_search_documents(
        enrichment.enrich_messages(_read_messages(spark, data_dir), fields=())
    )


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distinct product dimension rows from the cleaned listings."""
    return star.build_dimension(_read_cleaned_listings(spark, data_dir), PRODUCT)


def shipping_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distinct shipping dimension rows from the cleaned listings."""
    return star.build_dimension(_read_cleaned_listings(spark, data_dir), SHIPPING)


def service_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distinct service dimension rows from the cleaned listings."""
    return star.build_dimension(_read_cleaned_listings(spark, data_dir), SERVICE)


def seller_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distinct seller dimension rows from the cleaned listings."""
    return star.build_dimension(_read_cleaned_listings(spark, data_dir), SELLER)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distinct fact rows from the cleaned listings."""
    return star.build_fact(_read_cleaned_listings(spark, data_dir))


def _assign_initial_keys(cleaned_df: DataFrame, dimension: Dimension) -> DataFrame:
    return star.assign_surrogate_keys(
        cleaned_df, dimension, empty_table(cleaned_df.sparkSession, dimension.schema)
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shipping and service surrogate keys, each starting at 1 in order of first appearance."""
    cleaned_df = _read_cleaned_listings(spark, data_dir)
    key_mappings = {
        dimension: _assign_initial_keys(cleaned_df, dimension)
        for dimension in SURROGATE_KEY_DIMENSIONS
    }
    return star.union_key_mappings(key_mappings).drop("is_new", "listing_rows")


def attach_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the shipping and service surrogate keys to each cleaned listing."""
    keyed_df = cleaned_df = _read_cleaned_listings(spark, data_dir)
    for dimension in SURROGATE_KEY_DIMENSIONS:
        keyed_df = star.attach_surrogate_keys(
            keyed_df, dimension, _assign_initial_keys(cleaned_df, dimension)
        )
    return keyed_df.select("row_seq", *SHIPPING.columns, *SERVICE.columns)


def ingest_stamp(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Add the same load timestamp to every cleaned listing."""
    return increments.with_load_time(_read_cleaned_listings(spark, data_dir), load_time)


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging target that each cleaned listing is routed to."""
    dfs_by_target = increments.route(
        _read_cleaned_listings(spark, data_dir), TARGET_WEIGHTS
    )
    labeled_dfs = (
        df.select("row_seq", "itemid", F.lit(target).alias("staged_in"))
        for target, df in dfs_by_target.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def ids_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staging table's item and store ids to strings, preserving their exact digits."""
    return cleaning.cast_ids_to_string(
        read_table(spark, data_dir, "staging_rows")
    ).select("row_seq", *cleaning.NUMERIC_IDS)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned listings to CSV and read them back."""
    cleaned_df = _read_cleaned_listings(spark, data_dir)
    export = CsvExport(spark, f"{create_scratch_folder(spark)}/export")
    export.replace(cleaned_df)
    return export.read(cleaned_df.schema)


def csv_landing(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Write the timestamped listings to a landing folder and read them back."""
    landing = LandingFolder(spark, create_scratch_folder(spark))
    landing.land(ingest_stamp(spark, data_dir, load_time), load_time)
    return landing.read()
