"""Report entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerline.analytics import (
    catalog,
    changes,
    correlations,
    history,
    matching,
    sketches,
    warehouse,
)
from offerline.operators.cleaning import clean
from offerline.operators.enrichment import enrich_extract, enrich_messages
from offerline.operators.offers import build_daily_snapshots, get_latest_offers
from offerline.operators.star import build_fact
from offerline.scratch import create_scratch_folder
from offerline.sources.dataset import read_table
from offerline.sources.tables import DatePartitionedTable


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_snapshots(read_table(spark, data_dir, "staging_rows"))


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest cleaned listing, with category, images and properties."""
    return get_latest_offers(read_table(spark, data_dir, "listings"))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product versions that the upsert overwrites, each with its valid sequence range."""
    return changes.build_product_versions(
        clean(read_table(spark, data_dir, "listings"))
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each item's minimum promotion price and flag new lows."""
    return changes.detect_promotion_changes(
        clean(read_table(spark, data_dir, "listings"))
    )


def daily_item_snapshots(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write one snapshot per item and day from staging to ``store``, partitioned by date, and read it back."""
    table = DatePartitionedTable(
        spark, store or create_scratch_folder(spark), "snapshot_date"
    )
    table.replace(_read_snapshots(spark, data_dir))
    return table.read()


def daily_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and estimated revenue per seller and day, with a rolling 7-day sum of units."""
    return history.compute_seller_daily_units(_read_snapshots(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's stockout periods and their durations."""
    return history.find_stockout_periods(_read_snapshots(spark, data_dir))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly chained price index that controls for assortment changes."""
    return history.compute_chained_price_index(_read_snapshots(spark, data_dir))


def listing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items in each weekly cohort that remain listed, and that remain available, in later weeks."""
    return history.build_weekly_cohorts(_read_snapshots(spark, data_dir))


def message_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each real-time offer with its item's latest staged price and sales as of the send time."""
    accepted_messages = enrich_messages(
        read_table(spark, data_dir, "listing_messages"), ["itemid"]
    )
    return history.asof_join_snapshots(
        accepted_messages, _read_snapshots(spark, data_dir)
    )


def fact_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored fact table with one rebuilt from the listings, per item."""
    stored_fact, listings = _read_tables(spark, data_dir, "wh_fact", "listings")
    return warehouse.diff_fact_tables(stored_fact, build_fact(clean(listings)))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the warehouse's sellers by units sold, with item count, review score and dispatch time."""
    return warehouse.rank_sellers(
        *_read_tables(spark, data_dir, "wh_fact", "wh_seller")
    )


def route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery time and parcel size by shipping route, with subtotals per origin and a grand total."""
    return warehouse.summarize_routes(
        *_read_tables(spark, data_dir, "wh_fact", "wh_shipping")
    )


def service_term_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items, sellers and units sold per service term."""
    return warehouse.aggregate_sales_by_service_term(
        *_read_tables(spark, data_dir, "wh_fact", "wh_service", "wh_product")
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, revenue and seller concentration per category."""
    return catalog.summarize_categories(current_offers(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling available products in each category."""
    return catalog.get_top_selling_products(current_offers(spark, data_dir))


def stock_value_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current stock value by price tier, origin and bulk flag, with all subtotals."""
    return catalog.build_stock_value_cube(
        enrich_extract(read_table(spark, data_dir, "listings"))
    )


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and wishlist counts by category and discount band."""
    return catalog.aggregate_sales_by_discount(current_offers(spark, data_dir))


def sales_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item with positive sales an ABC class by cumulative share of marketplace units."""
    return catalog.assign_abc_classes(current_offers(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extreme price outliers within each category, which are likely input errors."""
    return catalog.find_price_outliers(current_offers(spark, data_dir))


def property_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and units sold per category and product property."""
    return catalog.count_facets(current_offers(spark, data_dir))


def frequent_property_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sets of product properties and their units sold."""
    return catalog.find_frequent_property_sets(current_offers(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between sales, wishlist counts, reviews, ratings, price and dispatch time."""
    return correlations.compute_pairwise_correlations(current_offers(spark, data_dir))


def approx_distinct_reach(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct items and sellers per destination and period from daily sketches persisted in ``store``."""
    sketch_table = DatePartitionedTable(
        spark, store or create_scratch_folder(spark), "load_date"
    )
    sketch_table.replace_dates(
        sketches.build_daily_reach_sketches(read_table(spark, data_dir, "staging_rows"))
    )
    return sketches.estimate_reach_by_period(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price, stock value and discount percentiles per category."""
    return sketches.estimate_price_percentiles(
        enrich_extract(read_table(spark, data_dir, "listings"))
    )


def approx_destination_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the assortment overlap for each pair of destinations."""
    return sketches.estimate_assortment_overlap(
        clean(read_table(spark, data_dir, "listings"))
    )


def matching_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match offers from different sellers by near-duplicate title and return both prices."""
    return matching.match_offers_by_title(current_offers(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items that share images, directly or transitively, with each group's total sales and lowest price."""
    return matching.group_offers_by_image(current_offers(spark, data_dir))


def seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seller accounts that have ever shared a company or store into business entities."""
    return matching.resolve_seller_entities(read_table(spark, data_dir, "listings"))
