"""Entity resolution: match offers for the same product and seller accounts of the same business."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.functions.identity import sha256_digest
from offerline.functions.numbers import positive
from offerline.functions.text import empty_to_null, list_entries, words
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.components import group_by_shared_values
from offerline.operators.joins import fan_out_join, lookup_join
from offerline.operators.similarity import similarity_self_join
from offerline.scratch import materialize

MIN_TITLE_SIMILARITY = Fraction(7, 10)


def match_offers_by_title(
    offers: DataFrame, threshold: Fraction = MIN_TITLE_SIMILARITY
) -> DataFrame:
    """Find offer pairs from different sellers whose title word sets have a similarity of at least ``threshold``.

    Word sets are deduplicated before comparison. Matches are then expanded to offers by seller,
    so offers from the same seller are never paired with each other.
    """
    tokenized = materialize(
        drop_missing_required(offers, ["seller_sellerid"])
        .withColumn("words", F.sort_array(words(F.col("title"))))
        .select(
            sha256_digest(F.array_join("words", " ")).alias("set_id"),
            "words",
            F.col("seller_sellerid").alias("seller"),
            F.struct("itemid", F.col("min_promotionprice").alias("price")).alias(
                "offer"
            ),
        )
    ).filter(F.size("words") > 0)
    shared_sets = (
        tokenized.groupBy("set_id")
        .agg((F.min("seller") < F.max("seller")).alias("resold"))
        .filter("resold")
    )
    exact_pairs = shared_sets.select(
        F.col("set_id").alias("set_a"),
        F.col("set_id").alias("set_b"),
        F.lit(1.0).alias("similarity"),
    )
    set_pairs = similarity_self_join(
        tokenized.select("set_id", "words").distinct(), threshold
    ).unionByName(exact_pairs)

    left, right = (
        tokenized.drop("words").toDF(f"set_{side}", f"seller_{side}", f"offer_{side}")
        for side in "ab"
    )
    # For identical word sets, order the sellers to avoid emitting both (a, b) and (b, a).
    is_canonical = (F.col("set_a") != F.col("set_b")) | (
        F.col("seller_a") < F.col("seller_b")
    )
    candidates = fan_out_join(
        fan_out_join(set_pairs, left, ["set_a"]),
        right.select("set_b", "seller_b").distinct(),
        ["set_b"],
    )
    matches = fan_out_join(
        candidates.filter(is_canonical).filter("seller_a != seller_b"),
        right,
        ["set_b", "seller_b"],
    )
    first_offer = F.least("offer_a", "offer_b")
    second_offer = F.greatest("offer_a", "offer_b")
    return matches.select(
        first_offer["itemid"].alias("itemid_a"),
        second_offer["itemid"].alias("itemid_b"),
        "similarity",
        first_offer["price"].alias("price_a"),
        second_offer["price"].alias("price_b"),
    )


def _with_group_id(
    members: DataFrame, memberships: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add each member's connected component id. Members with no shared values use their own id."""
    groups = group_by_shared_values(memberships, id_col, "shared")
    return materialize(
        members.join(groups, id_col, "left").select(
            *members.columns, F.coalesce("group_id", id_col).alias(output_col)
        )
    )


def group_offers_by_image(offers: DataFrame) -> DataFrame:
    """Group offers connected by shared images and attach each group's size, seller count, units and lowest price."""
    projected = materialize(
        offers.select(
            "itemid", "seller_sellerid", "sales", "min_promotionprice", "images"
        )
    )
    item_images = projected.select(
        "itemid", F.explode(list_entries(F.col("images"))).alias("shared")
    )
    members = _with_group_id(
        projected.drop("images"), item_images, "itemid", "family_id"
    )
    family_metrics = members.groupBy("family_id").agg(
        F.count("*").alias("family_items"),
        F.count_distinct("seller_sellerid").alias("family_sellers"),
        F.sum("sales").alias("family_units"),
        F.min(positive(F.col("min_promotionprice"))).alias("lowest_price"),
    )
    return lookup_join(
        members.select("itemid", "family_id"), family_metrics, ["family_id"]
    )


def resolve_seller_entities(listings: DataFrame) -> DataFrame:
    """Group sellers connected by shared company or store ids and attach each group's seller and item counts."""
    seller_col = "seller_sellerid"
    owner_cols = ("seller_companyid", "seller_storeid")
    valid_listings = drop_missing_required(listings, [seller_col])
    accounts = materialize(valid_listings.select(seller_col, *owner_cols).distinct())
    # Prefix each id with its column name so company and store ids cannot collide.
    owner_keys = F.array(
        *(
            F.concat(F.lit(f"{name}:"), empty_to_null(F.col(name)))
            for name in owner_cols
        )
    )
    ownerships = accounts.select(
        seller_col, F.explode(F.array_compact(owner_keys)).alias("shared")
    )
    members = _with_group_id(
        accounts.select(seller_col).distinct(), ownerships, seller_col, "group_id"
    )

    seller_counts = members.groupBy("group_id").agg(F.count("*").alias("group_sellers"))
    items = lookup_join(
        valid_listings.select(seller_col, "itemid").distinct(), members, [seller_col]
    )
    item_counts = items.groupBy("group_id").agg(
        F.count_distinct("itemid").alias("group_items")
    )
    return lookup_join(
        members, seller_counts.join(item_counts, "group_id"), ["group_id"]
    )
