"""Seller segmentation with k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.numbers import finite, positive
from offerline.operators.cleaning import drop_missing_required
from offerline.parallel import run_in_parallel
from offerline.scratch import materialize

FEATURES = ("log_sales", "log_price", "avg_rating", "avg_dispatch_days")
# k-means can converge to a poor local optimum, so run it with several seeds and keep the best model.
NUM_KMEANS_RUNS = 3


def build_seller_profiles(offers: DataFrame) -> DataFrame:
    """Compute each seller's average sales and price (both log-scaled), rating and dispatch time."""
    feature_exprs = (
        F.log1p(F.avg("sales")),
        F.log(F.avg(positive(F.col("min_price")))),
        F.avg("seller_storerating"),
        F.avg(positive(F.col("shippingoutdays"))),
    )
    by_seller = drop_missing_required(offers, ["seller_sellerid"]).groupBy(
        "seller_sellerid"
    )
    return by_seller.agg(
        *(
            finite(expr).alias(name)
            for name, expr in zip(FEATURES, feature_exprs, strict=True)
        )
    )


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def segment_sellers(offers: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return seller profiles with a ``segment`` assigned by k-means on the standardised features.

    Segment 1 has the highest sales. Sellers with a missing feature get a null segment. If all
    profiles are identical, they share a single segment.
    """
    profiles = materialize(build_seller_profiles(offers))
    complete_profiles = drop_missing_required(profiles, FEATURES)
    stats = complete_profiles.agg(
        *(F.struct(F.avg(name), finite(F.stddev_pop(name))) for name in FEATURES)
    ).first()
    # Skip zero-variance features, which cannot separate sellers.
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        if stddev
    ]
    is_complete = F.forall(F.array(*FEATURES), F.isnotnull)
    if not scaled_features:
        return profiles.withColumn("segment", F.when(is_complete, 1))

    features_df = complete_profiles.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    # MLlib fails if it cannot find k distinct initial centroids.
    k = len(features_df.distinct().take(num_segments))
    fit_tasks = (
        partial(
            KMeans(k=k, initSteps=k, seed=seed, maxIter=50, tol=0.01).fit, features_df
        )
        for seed in range(NUM_KMEANS_RUNS)
    )
    best_model = min(
        run_in_parallel(offers.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), reverse=True
    )
    return profiles.withColumn(
        "segment", F.when(is_complete, _nearest_centroid(scaled_features, centroids))
    )
