"""Test matching and grouping on skewed data, where many rows share a title, image or company."""

from pyspark.sql import functions as F

from offerline.analytics.matching import (
    match_offers_by_title,
    group_offers_by_image,
    resolve_seller_entities,
)
from tests.builders import make_df


def make_offers(spark, count, **columns):
    defaults = {
        "itemid": F.format_string("%06d", F.col("id")),
        "seller_sellerid": F.format_string("%06d", F.col("id")),
        "sales": F.lit(1.0),
        "min_promotionprice": F.col("id").cast("double"),
    }
    return spark.range(count).withColumns({**defaults, **columns})


def test_duplicate_titles_match_only_across_sellers(spark):
    offers_df = make_offers(
        spark,
        200_000,
        title=F.lit("Steel kettle"),
        seller_sellerid=(F.col("id") == 0).cast("string"),
    )
    matches_df = match_offers_by_title(offers_df)
    assert matches_df.groupBy("itemid_a", "similarity").count().collect() == [
        ("000000", 1.0, 199_999)
    ]


def test_title_shared_by_many_sellers_yields_each_pair_once(spark, spread_out):
    titles = F.when(F.col("id") < 300, "red steel kettle").otherwise(
        "Kettle, STEEL, red (new)"
    )
    matches_df = match_offers_by_title(make_offers(spark, 600, title=titles))
    assert matches_df.filter("itemid_a >= itemid_b OR price_a >= price_b").isEmpty()
    assert dict(matches_df.groupBy("similarity").count().collect()) == {
        1.0: 300 * 299,
        0.75: 300 * 300,
    }


def test_many_titles_sharing_only_common_words_do_not_match(spark):
    id_col = F.col("id")
    titles = F.format_string(
        "new hot sale free gift brand%d model%d size%d", id_col, id_col % 1000, id_col
    )
    assert match_offers_by_title(make_offers(spark, 100_000, title=titles)).isEmpty()


def test_placeholder_image_and_long_chain_form_one_connected_component(spark):
    chained_images = F.format_string(
        "['%d.jpg', '%d.jpg']", F.col("id"), F.col("id") + 1
    )
    groups_df = group_offers_by_image(
        make_offers(
            spark,
            100_000,
            images=F.when(F.col("id") < 300, chained_images).otherwise("['300.jpg']"),
        )
    )
    assert groups_df.drop("itemid").distinct().collect() == [
        ("000000", 100_000, 100_000, 100_000, 1)
    ]


def test_company_ids_never_match_store_ids_and_empty_ids_are_ignored(spark):
    rows = [
        ("a", "1", ""),
        ("b", "", "1"),
        ("c", None, ""),
        ("d", "1", "2"),
        ("e", None, "2"),
    ]
    accounts_df = make_df(
        spark,
        rows,
        "seller_sellerid string, seller_companyid string, seller_storeid string",
    )
    entities_df = resolve_seller_entities(
        accounts_df.withColumn("itemid", F.lit("same"))
    )
    assert sorted(entities_df.collect()) == [
        ("a", "a", 3, 1),
        ("b", "b", 1, 1),
        ("c", "c", 1, 1),
        ("d", "a", 3, 1),
        ("e", "a", 3, 1),
    ]
