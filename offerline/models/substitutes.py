"""Substitute recommendations for out-of-stock items."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.evaluation import with_pushdown_barrier
from offerline.functions.identity import sha256_digest
from offerline.functions.numbers import null_to_zero, positive
from offerline.functions.text import properties, words
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.joins import lookup_join
from offerline.operators.merging import top_per_key
from offerline.operators.similarity import (
    FLOAT_TOLERANCE,
    Bitmap,
    jaccard,
    similarity_join,
)
from offerline.scratch import materialize

# Weight of each component of a substitute's score. Components range from 0 to 1.
SCORE_WEIGHTS = {
    "title_similarity": 0.4,
    "same_category": 0.2,
    "ships_there": 0.15,
    "price_similarity": 0.15,
    "property_similarity": 0.1,
}
# Minimum title similarity for a close match and a loose match, respectively.
TITLE_SIMILARITY_TIERS = (Fraction(1, 2), Fraction(1, 5))

_FEATURE_COLUMNS = ("words", "catid", "properties", "price")
_PROPERTY_BITS = Bitmap("property_bits", 2)
_DESTINATION_BITS = Bitmap("destination_bits", 1)
# Initial batch size per category, and the factor by which batches grow.
# Each batch yields roughly _PORTION_GROWTH new candidates per top-k slot.
_FIRST_PORTION, _PORTION_GROWTH = 256, 12


def suggest_substitutes(
    offers: DataFrame,
    cleaned_listings: DataFrame,
    top_k: int = 5,
    tiers: Sequence[Fraction] = TITLE_SIMILARITY_TIERS,
) -> DataFrame:
    """Return the ``top_k`` substitutes for each unavailable offer, with tier, score and score components.

    A substitute is any available offer whose title meets one of the descending Jaccard similarity
    thresholds in ``tiers``. Results are ranked by tier, then score, then id. ``cleaned_listings``
    provides the shipping destinations each item has been offered to.

    The search is exact. Same-category candidates are processed first, in batches of increasing size,
    followed by all others. The current top k set a threshold, and a candidate is pruned only if an
    upper bound shows that it cannot reach that threshold.
    """
    item_destinations = cleaned_listings.groupBy("itemid").agg(
        F.sort_array(F.collect_set("shippingto")).alias("destinations")
    )
    offer_features = materialize(
        drop_missing_required(offers, ["available"])
        .join(item_destinations, "itemid")
        .select(
            "itemid",
            "available",
            "catid",
            "shippingto",
            "destinations",
            "title",
            F.coalesce(
                positive(F.col("min_promotionprice")), positive(F.col("min_price"))
            ).alias("price"),
            F.sort_array(words(F.coalesce("title", F.lit("")))).alias("words"),
            properties(F.coalesce("properties_list", F.lit(""))).alias("properties"),
        )
    )
    # Deduplicate on the scoring features: identical unavailable offers share one query, and only the
    # first top_k of a set of identical candidates can appear in a result.
    unavailable = offer_features.filter("NOT available").withColumn(
        "need", sha256_digest(F.to_json(F.struct(*_FEATURE_COLUMNS, "shippingto")))
    )
    queries = _with_bitmaps_and_block_key(
        unavailable.select("need", *_FEATURE_COLUMNS, "shippingto").distinct(),
        F.array("shippingto"),
    )
    queries = materialize(queries)
    stock = top_per_key(
        offer_features.filter("available"),
        [*_FEATURE_COLUMNS, "destinations"],
        [F.asc("itemid")],
        top_k,
        "twin",
    )
    stock = materialize(
        _with_bitmaps_and_block_key(
            stock.select("itemid", "title", *_FEATURE_COLUMNS, "destinations"),
            F.col("destinations"),
        )
    )

    top_substitutes = None
    for batch in _iter_candidate_batches(stock):
        top_substitutes = materialize(
            _update_top_substitutes(
                queries, batch, top_substitutes, tiers, top_k, same_shelf=True
            )
        )
    top_substitutes = materialize(
        _update_top_substitutes(
            queries, stock, top_substitutes, tiers, top_k, same_shelf=False
        )
    )
    return lookup_join(
        unavailable.select("itemid", "title", "price", "need"),
        top_substitutes,
        ["need"],
    ).drop("need")


def _with_bitmaps_and_block_key(offers: DataFrame, destinations: Column) -> DataFrame:
    """Add the bitmaps and the blocking key ``shelf``, a category hash. Uncategorised offers share one block."""
    keyed_offers = offers.withColumn("shelf", F.xxhash64("catid"))
    return _PROPERTY_BITS.added_to(
        _DESTINATION_BITS.added_to(keyed_offers, destinations), F.col("properties")
    )


def _iter_candidate_batches(stock: DataFrame) -> Iterator[DataFrame]:
    """Yield all of ``stock`` in batches of increasing size, starting at about ``_FIRST_PORTION`` offers per block."""
    block_sizes = materialize(stock.groupBy("shelf").count())
    max_block_size = block_sizes.agg(F.max("count")).first()[0] or 1
    stock_with_counts = lookup_join(stock, block_sizes, ["shelf"])
    bucket = F.pmod(F.xxhash64("itemid"), "count")
    start, end = 0, _FIRST_PORTION
    while start < max_block_size:
        yield stock_with_counts.filter(bucket.between(start, end - 1)).drop("count")
        start, end = end, end * _PORTION_GROWTH


def _update_top_substitutes(
    queries: DataFrame,
    stock: DataFrame,
    current_top: DataFrame | None,
    tiers: Sequence[Fraction],
    top_k: int,
    same_shelf: bool,
) -> DataFrame:
    """Merge candidates from ``stock`` into ``current_top`` and keep the ``top_k`` for each query.

    Candidates come from the query's own block if ``same_shelf`` is true, otherwise from all other blocks.
    """
    price = F.col("price")
    other_price = F.col("other_price")
    score_components = {
        "title_similarity": F.col("similarity"),
        "same_category": (F.col("catid") == F.col("other_catid")).eqNullSafe(True),
        "ships_there": F.array_contains(
            "other_destinations", F.col("shippingto")
        ).eqNullSafe(True),
        "price_similarity": null_to_zero(
            F.least(price / other_price, other_price / price)
        ),
        "property_similarity": null_to_zero(
            jaccard(F.col("properties"), F.col("other_properties"))
        ),
    }
    queries_with_threshold = _with_top_k_threshold(
        queries, current_top, len(tiers), top_k
    )
    candidates = _find_candidates(
        queries_with_threshold,
        stock,
        tiers,
        score_components["price_similarity"],
        same_shelf,
    )
    scored = (
        candidates.withColumns(score_components)
        .withColumn(
            "tier",
            sum(((F.col("similarity") < float(tier)).cast("int") for tier in tiers), 1),
        )
        .withColumn(
            "score",
            with_pushdown_barrier(
                _weighted_score({name: F.col(name) for name in SCORE_WEIGHTS})
            ),
        )
        .filter("tier < bar_tier OR score >= bar_score")
        .select(
            "need",
            F.col("other_itemid").alias("substitute_id"),
            F.col("other_title").alias("substitute_title"),
            other_price.alias("substitute_price"),
            "tier",
            "score",
            *SCORE_WEIGHTS,
        )
    )
    if current_top is not None:
        scored = scored.unionByName(current_top.drop("substitute_rank"))
    order = [F.asc("tier"), F.desc("score"), F.asc("substitute_id")]
    return top_per_key(scored, ["need"], order, top_k, "substitute_rank")


def _weighted_score(score_components: Mapping[str, Column]) -> Column:
    """Return the weighted sum of the given score components."""
    return sum(
        SCORE_WEIGHTS[name] * value.cast("double")
        for name, value in score_components.items()
    )


def _with_top_k_threshold(
    queries: DataFrame, current_top: DataFrame | None, max_tier: int, top_k: int
) -> DataFrame:
    """Add the tier and score of each query's k-th result, or ``max_tier`` and 0 if it has fewer than k results."""
    if current_top is None:
        return queries.withColumns(
            {"bar_tier": F.lit(max_tier), "bar_score": F.lit(0.0)}
        )
    thresholds = current_top.filter(F.col("substitute_rank") == top_k).selectExpr(
        "need", "tier AS bar_tier", "score AS bar_score"
    )
    return queries.join(thresholds, "need", "left").fillna(
        {"bar_tier": max_tier, "bar_score": 0.0}
    )


def _find_candidates(
    queries: DataFrame,
    stock: DataFrame,
    tiers: Sequence[Fraction],
    price_similarity: Column,
    same_shelf: bool,
) -> DataFrame:
    """Join each query to every offer that could enter its top k, by a better tier or by score within the same tier."""
    tier_thresholds = F.lit([math.inf, *map(float, tiers)])
    category_score = _weighted_score(
        {"same_category": F.isnotnull("catid") & F.lit(same_shelf)}
    )
    queries = queries.withColumns(
        {
            "closer": tier_thresholds[F.col("bar_tier") - 1],
            "lacking": F.col("bar_score") - category_score - FLOAT_TOLERANCE,
        }
    )

    def min_title_similarity(**upper_bounds: Column) -> Column:
        return F.least(
            "closer",
            (F.col("lacking") - _weighted_score(upper_bounds))
            / SCORE_WEIGHTS["title_similarity"],
        )

    query_threshold = min_title_similarity(
        ships_there=F.isnotnull("shippingto"),
        price_similarity=F.isnotnull("price"),
        property_similarity=F.size("properties") > 0,
    )
    pair_threshold = min_title_similarity(
        ships_there=_DESTINATION_BITS.overlap_ceiling() > 0,
        price_similarity=price_similarity,
        property_similarity=_PROPERTY_BITS.jaccard_ceiling(),
    )
    query_threshold = F.greatest(tier_thresholds[F.col("bar_tier")], query_threshold)
    if same_shelf:
        return similarity_join(
            queries, stock, tiers[-1], query_threshold, pair_threshold, within=["shelf"]
        )
    cross_block_threshold = F.when(
        F.col("shelf") != F.col("other_shelf"), pair_threshold
    ).otherwise(math.inf)
    return similarity_join(
        queries, stock, tiers[-1], query_threshold, cross_block_threshold
    )
