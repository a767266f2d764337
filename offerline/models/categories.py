"""Classify offers into categories by their titles and properties.

The model is a DataFrame rather than a matrix, so it stays distributed for any number of terms and
categories. Each term adds weight to the categories in which it is more frequent than expected by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerline.functions.text import properties, words
from offerline.models.fitting import held_out
from offerline.operators.joins import fan_out_join, lookup_join
from offerline.scratch import materialize

# Weights are fixed-point integers (thousandths), so their sums do not depend on task completion order.
_WEIGHT_SCALE = 1000


def _compute_term_weights(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each term's weight per category as the log of its smoothed lift, keeping positive weights only."""
    term_counts = (
        train_df.select("catid", F.explode("terms").alias("term"))
        .groupBy("term", "catid")
        .count()
        .withColumn("uses", F.sum("count").over(Window.partitionBy("term")))
    )
    lift = (F.col("count") + 1) / (F.col("uses") * F.col("prior") + 1)
    weights = lookup_join(term_counts, priors, ["catid"]).select(
        "term", "catid", F.floor(F.log(lift) * _WEIGHT_SCALE).alias("vote")
    )
    return materialize(weights.filter("vote > 0"))


def classify_offers(offers: DataFrame) -> DataFrame:
    """Predict each offer's most likely category, with a confidence from 0 to 1.

    Offers with no weighted terms fall back to the most frequent category, with its prior as the confidence.
    """
    title, properties_list = (
        F.coalesce(name, F.lit("")) for name in ("title", "properties_list")
    )
    terms = F.transform(
        F.concat(words(title), properties(properties_list)),
        lambda term: F.xxhash64(term),
    )
    features_df = materialize(
        offers.select(
            "itemid", "catid", held_out().alias("held_out"), terms.alias("terms")
        )
    )
    train_df = features_df.filter(~F.col("held_out") & F.isnotnull("catid"))
    category_counts = materialize(train_df.groupBy("catid").count())
    total, top_category, top_count = category_counts.agg(
        F.sum("count"),
        F.min_by("catid", F.struct(-F.col("count"), "catid")),
        F.max("count"),
    ).first()
    priors = category_counts.select(
        "catid", (F.col("count") / F.lit(total)).alias("prior")
    )

    odds = F.exp(
        (F.col("votes") - F.max("votes").over(Window.partitionBy("itemid")))
        / _WEIGHT_SCALE
    )
    predictions = (
        # This join fans out: a common term occurs in many offers and may have weights for many categories.
        fan_out_join(
            _compute_term_weights(train_df, priors),
            features_df.select("itemid", F.explode("terms").alias("term")),
            ["term"],
        )
        .groupBy("itemid", "catid")
        .agg(F.sum("vote").alias("votes"))
        .withColumn("odds", odds)
        .groupBy("itemid")
        .agg(
            F.min_by("catid", F.struct(-F.col("votes"), "catid")).alias("winner"),
            # Softmax with an extra term for unscored categories, so weak evidence never gives full confidence.
            (1 / (F.sum("odds") + F.exp(-F.max("votes") / _WEIGHT_SCALE))).alias(
                "confidence"
            ),
        )
    )
    return features_df.join(predictions, "itemid", "left").select(
        "itemid",
        "catid",
        "held_out",
        F.coalesce("winner", F.lit(top_category)).alias("predicted_catid"),
        F.round(
            F.coalesce("confidence", F.lit(top_count / total if total else None)), 9
        ).alias("confidence"),
    )
