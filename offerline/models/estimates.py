"""Regression models for imputing missing offer values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.numbers import null_to_zero
from offerline.functions.text import list_entries
from offerline.models.fitting import (
    ROUNDING_DIGITS,
    fit_log_ridge_regression,
    held_out,
    safe_log,
)
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.joins import lookup_join
from offerline.scratch import materialize


def _build_log_features(*names: str) -> dict[str, Column]:
    return {name: safe_log(F.col(name)) for name in names}


def _prepare_features(
    offers: DataFrame, target: str, features: dict[str, Column]
) -> DataFrame:
    feature_columns = (feature.alias(name) for name, feature in features.items())
    return materialize(
        offers.select(
            "itemid", "catid", target, held_out().alias("held_out"), *feature_columns
        )
    )


def _fallback_feature(fallback: str, primary: str) -> Column:
    """Return ``fallback`` only where ``primary`` is null, so the model can give it more weight on those rows."""
    return F.when(F.isnull(primary), F.col(fallback))


def estimate_sales(offers: DataFrame) -> DataFrame:
    """Estimate each offer's units sold from its wishlist count, reviews, price and service terms."""
    features = {
        **_build_log_features(
            "wishcount",
            "reviews_count",
            "reviews_averagestarrate",
            "seller_storerating",
        ),
        **_build_log_features("min_price", "min_promotionprice", "shippingoutdays"),
        "bulk": F.col("sku_isbulk").cast("int"),
        "terms": F.array_size(list_entries(F.col("service_title"))),
    }
    features_df = _prepare_features(offers, "sales", features)
    inputs = [
        *map(F.col, features),
        _fallback_feature("wishcount", "reviews_count"),
        _fallback_feature("reviews_count", "wishcount"),
    ]
    prediction = fit_log_ridge_regression(
        features_df.filter(~F.col("held_out")), "sales", inputs
    )
    return features_df.select(
        "itemid", "sales", "held_out", prediction.alias("predicted_sales")
    )


def _with_category_target_encoding(df: DataFrame, target: str) -> DataFrame:
    """Add a leave-one-out target encoding: the mean log target of the category's *other* training offers."""
    log_target = F.when(~F.col("held_out"), safe_log(F.col(target)))
    totals = materialize(
        df.groupBy("catid").agg(
            F.sum(log_target).alias("total"), F.count(log_target).alias("known")
        )
    )
    encoding = F.try_divide(
        F.col("total") - null_to_zero(log_target),
        F.col("known") - log_target.isNotNull().cast("int"),
    )
    return lookup_join(
        df, drop_missing_required(totals, ["catid"]), ["catid"], "left"
    ).withColumn("category_level", F.round(encoding, ROUNDING_DIGITS))


def estimate_weights(offers: DataFrame) -> DataFrame:
    """Estimate each offer's package weight from its dimensions, falling back to its category and price."""
    features = _build_log_features(
        "package_length", "package_height", "package_width", "min_price"
    )
    features["volume"] = (
        features["package_length"]
        + features["package_height"]
        + features["package_width"]
    )
    features_df = _with_category_target_encoding(
        _prepare_features(offers, "package_weight", features), "package_weight"
    )
    fallbacks = (
        _fallback_feature(name, "volume")
        for name in ("category_level", "min_price", "package_length")
    )
    inputs = [*map(F.col, features), F.col("category_level"), *fallbacks]
    prediction = fit_log_ridge_regression(
        features_df.filter(~F.col("held_out")), "package_weight", inputs
    )
    weight = F.col("package_weight")
    return features_df.select(
        "itemid", weight, "held_out", prediction.alias("predicted_weight")
    ).withColumn(
        "filled_weight", F.when(weight > 0, weight).otherwise(F.col("predicted_weight"))
    )
