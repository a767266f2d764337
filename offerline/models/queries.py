"""Entry points that fit and apply the models to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerline.models.categories import classify_offers
from offerline.models.demand import (
    estimate_category_elasticity,
    forecast_sales,
    predict_stockout_risk,
)
from offerline.models.estimates import estimate_sales, estimate_weights
from offerline.models.segments import segment_sellers
from offerline.models.substitutes import suggest_substitutes
from offerline.models.suspicion import rank_suspicious
from offerline.operators.cleaning import clean
from offerline.operators.offers import build_daily_snapshots, get_latest_offers
from offerline.sources.dataset import read_table


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_offers(read_table(spark, data_dir, "listings"))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_snapshots(read_table(spark, data_dir, "staging_rows"))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each offer's category from its title and properties, to fill gaps and detect miscategorised items."""
    return classify_offers(_read_offers(spark, data_dir))


def predict_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's units sold, for use where the reported count is missing or looks too low."""
    return estimate_sales(_read_offers(spark, data_dir))


def impute_package_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing package weights so that shipping metrics cover the whole catalogue."""
    return estimate_weights(_read_offers(spark, data_dir))


def predict_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that each available item is out of stock when next observed within a week."""
    return predict_stockout_risk(_read_snapshots(spark, data_dir))


def forecast_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's units sold over the next week, with a backtest on its latest snapshot."""
    return forecast_sales(_read_snapshots(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of daily item sales for each category."""
    return estimate_category_elasticity(
        _read_snapshots(spark, data_dir), _read_offers(spark, data_dir)
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into four segments by sales, price level, rating and dispatch time."""
    return segment_sellers(_read_offers(spark, data_dir))


def suspicious_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers whose prices, discounts, sales or reviews look fabricated, most suspicious first."""
    return rank_suspicious(
        _read_offers(spark, data_dir), _read_snapshots(spark, data_dir)
    )


def recommend_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five available substitutes for each unavailable item."""
    listings = read_table(spark, data_dir, "listings")
    return suggest_substitutes(get_latest_offers(listings), clean(listings))
