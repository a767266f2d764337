"""Test the models for holdout accuracy, data leakage and edge-case handling."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerline.definitions import load_definition
from offerline.models import queries, substitutes
from offerline.models.categories import classify_offers
from offerline.models.demand import forecast_sales, predict_stockout_risk
from offerline.models.estimates import estimate_sales, estimate_weights
from offerline.models.fitting import held_out
from offerline.models.segments import FEATURES, segment_sellers
from offerline.models.substitutes import TITLE_SIMILARITY_TIERS, SCORE_WEIGHTS
from offerline.operators.offers import build_daily_snapshots, get_latest_offers
from offerline.sources.dataset import read_table
from tests.builders import make_df, make_listing, make_staged_row, write_tables
from tests.compare import collect_records, collect_sql_records


def make_latest_offers(spark, *listings):
    return get_latest_offers(
        make_df(
            spark,
            [{**row, "row_seq": row_seq} for row_seq, row in enumerate(listings)],
            "listings",
        )
    )


def test_category_classifier_beats_majority_class_baseline(spark, larger_data):
    rows = collect_records(queries.predict_category(spark, larger_data))
    train_class_counts = Counter(
        row["catid"] for row in rows if not row["held_out"] and row["catid"] is not None
    )
    holdout_rows = [row for row in rows if row["held_out"] and row["catid"] is not None]
    majority_class = train_class_counts.most_common(1)[0][0]
    misclassified = [
        row for row in holdout_rows if row["predicted_catid"] != row["catid"]
    ]
    assert len(misclassified) <= 0.2 * sum(
        row["catid"] != majority_class for row in holdout_rows
    )
    assert fmean(row["confidence"] for row in misclassified) < fmean(
        row["confidence"] for row in holdout_rows
    )
    assert all(
        row["predicted_catid"] in train_class_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )


def test_classifies_categories_distinguished_only_by_common_word_pairs(spark):
    labeled_titles = [
        (f"{a} {b}", f"kind{a} style{b}") for a in range(30) for b in range(30)
    ]
    listings = (
        make_listing(itemid=f"{catid} {digit}", catid=catid, title=title)
        for catid, title in labeled_titles
        for digit in "023"
    )
    holdout_rows = (
        classify_offers(make_latest_offers(spark, *listings))
        .filter("held_out")
        .collect()
    )
    assert [row.predicted_catid == row.catid for row in holdout_rows] == [True] * 900


@pytest.mark.parametrize(
    ("query", "actual", "predicted", "allowed"),
    [
        (queries.predict_sales, "sales", "predicted_sales", 0.5),
        (queries.impute_package_weight, "package_weight", "predicted_weight", 0.25),
    ],
)
def test_regression_models_beat_median_baseline(
    spark, larger_data, query, actual, predicted, allowed
):
    labeled_rows = [
        row
        for row in collect_records(query(spark, larger_data))
        if (row[actual] or 0) > 0
    ]
    baseline = median(row[actual] for row in labeled_rows if not row["held_out"])
    holdout_rows = [row for row in labeled_rows if row["held_out"]]
    error = fmean(abs(math.log(row[predicted] / row[actual])) for row in holdout_rows)
    assert error <= allowed * fmean(
        abs(math.log(baseline / row[actual])) for row in holdout_rows
    )


@pytest.mark.parametrize(
    ("model", "target", "other_value", "outputs"),
    [
        (classify_offers, "catid", "misfiled", ["predicted_catid", "confidence"]),
        (estimate_sales, "sales", 1e9, ["predicted_sales"]),
        (estimate_weights, "package_weight", 1e9, ["predicted_weight"]),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_data, model, target, other_value, outputs
):
    offers = get_latest_offers(read_table(spark, sample_data, "listings"))
    relabeled = offers.withColumn(
        target, F.when(held_out(), other_value).otherwise(F.col(target))
    ).repartition(5)
    before, after = (
        model(df).select("itemid", *outputs).orderBy("itemid").collect()
        for df in (offers, relabeled)
    )
    assert before == after


def test_predictions_are_null_without_training_data(spark):
    offers = make_latest_offers(
        spark,
        make_listing(itemid="10"),
        make_listing(itemid="2", catid=None, sales=None, packagedetail=None),
    )
    assert set(
        classify_offers(offers).select("predicted_catid", "confidence").collect()
    ) == {(None, None)}
    assert set(estimate_sales(offers).select("predicted_sales").collect()) == {(None,)}
    weights = estimate_weights(offers).select("predicted_weight", "filled_weight")
    assert set(weights.collect()) == {(None, 0.5), (None, None)}


def test_models_fit_on_single_training_offer(spark):
    offers = make_latest_offers(
        spark,
        make_listing(itemid="2"),
        make_listing(itemid="10", title=None, properties_list=None, packagedetail=None),
    )
    assert set(classify_offers(offers).select("predicted_catid").collect()) == {("7",)}
    assert set(estimate_sales(offers).select("predicted_sales").collect()) == {(1250,)}
    assert set(estimate_weights(offers).select("filled_weight").collect()) == {(0.5,)}


def test_extreme_inputs_give_finite_estimates(spark):
    extremes = [math.inf, -math.inf, 1e300, 5e-324, -1.0, None]
    listings = (
        make_listing(
            itemid=str(i),
            sales="9" * (i * 40 + 1),
            wishcount=value,
            seller_storerating=value,
        )
        for i, value in enumerate(extremes * 2)
    )
    assert all(
        0 < row.predicted_sales < math.inf
        for row in estimate_sales(make_latest_offers(spark, *listings)).collect()
    )


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (queries.predict_category, "confidence", 0, 1),
        (queries.predict_sales, "predicted_sales", 1, 2000),
        (queries.impute_package_weight, "filled_weight", 0.5, 2),
        (queries.predict_stockout, "risk", 0, 1),
        (queries.forecast_item_sales, "forecast_units", 0, 1e6),
        (queries.suspicious_listings, "score", 0, 40),
        (queries.recommend_substitutes, "score", 0, 1),
    ],
)
@pytest.mark.usefixtures("only_scalable_plans")
def test_outputs_stay_in_range_on_edge_case_data(
    spark, awkward_data, spread_out, query, column, low, high
):
    values = [row[column] for row in collect_records(query(spark, awkward_data))]
    assert values
    assert all(low <= value <= high for value in values)


def test_stockout_risk_meets_minimum_holdout_auc(spark, larger_data):
    holdout_rows = [
        row
        for row in collect_records(queries.predict_stockout(spark, larger_data))
        if row["held_out"]
    ]
    positive_scores, negative_scores = (
        np.array([row["risk"] for row in holdout_rows if row["ran_out"] is label])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65


def test_stockout_label_uses_next_known_availability_within_a_week(spark):
    availability_by_day = {
        0: True,
        3: None,
        7: False,
        8: True,
        9: True,
        17: False,
        18: True,
    }
    staged = make_df(
        spark,
        [
            make_staged_row(day, day, available=available)
            for day, available in availability_by_day.items()
        ],
        "staging_rows",
    )
    rows = (
        predict_stockout_risk(build_daily_snapshots(staged))
        .orderBy("snapshot_date")
        .collect()
    )
    assert [(row.ran_out, row.risk) for row in rows] == [
        (True, 0.5),
        (False, 0.5),
        (None, 0.5),
        (None, 0.5),
    ]


def test_stockout_risk_has_no_lookahead_bias(spark, sample_data):
    snapshots = build_daily_snapshots(read_table(spark, sample_data, "staging_rows"))
    before_cutoff = F.col("snapshot_date") < "2025-04-01"
    full_history_risk, truncated_history_risk = (
        predict_stockout_risk(df).filter(held_out() & before_cutoff)
        for df in (snapshots, snapshots.filter(before_cutoff | ~held_out()))
    )
    assert sorted(full_history_risk.drop("ran_out").collect()) == sorted(
        truncated_history_risk.drop("ran_out").collect()
    )


def test_backtest_beats_naive_forecast(spark, larger_data):
    sales_by_item = defaultdict(list)
    for row in sorted(
        collect_sql_records(larger_data, load_definition("daily_item_snapshots")),
        key=lambda row: row["snapshot_date"],
    ):
        if (row["sales"] or 0) > 0:
            sales_by_item[row["itemid"]].append(row["sales"])
    rows = collect_records(queries.forecast_item_sales(spark, larger_data))
    assert {row["itemid"]: (row["snapshots"], row["last_sales"]) for row in rows} == {
        item: (len(sales), sales[-1]) for item, sales in sales_by_item.items()
    }
    backtest_rows = [row for row in rows if row["snapshots"] >= 3]
    error = fmean(
        abs(math.log(row["backtest_sales"] / row["last_sales"]))
        for row in backtest_rows
    )
    assert error <= 0.5 * fmean(
        abs(math.log(sales_by_item[row["itemid"]][-2] / row["last_sales"]))
        for row in backtest_rows
    )


def test_backtest_has_no_target_leakage(spark):
    histories = {
        1: {0: 100, 10: 200, 20: 300},
        2: {0: 100, 10: 200, 20: 50},
        3: {0: 100, 10: 100},
        4: {5: 100},
    }
    staged = [
        make_staged_row(item * 100 + day, day, itemid=item, sales=float(sales))
        for item, history in histories.items()
        for day, sales in history.items()
    ]
    rows = (
        forecast_sales(build_daily_snapshots(make_df(spark, staged, "staging_rows")))
        .orderBy("itemid")
        .collect()
    )
    assert [row.backtest_sales for row in rows] == [300, 300, None, None]
    assert [row.forecast_units for row in rows[:3]] == [70, 35, 0]
    assert rows[3].forecast_units > 0


@pytest.mark.parametrize("data", ["sample_data", "larger_data"])
@pytest.mark.usefixtures("only_scalable_plans")
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, request, data):
    rows = collect_records(
        queries.seller_segments(spark, request.getfixturevalue(data))
    )
    assert all(
        (row["segment"] is None) == any(row[name] is None for name in FEATURES)
        for row in rows
    )
    assigned_rows = [row for row in rows if row["segment"]]
    points, segments = np.array(
        [[row[name] for name in FEATURES] for row in assigned_rows]
    ), np.array([row["segment"] for row in assigned_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments - 1].sum()
        <= 0.65 * (points**2).sum()
    )


def test_fewer_sellers_than_segments(spark):
    identical_sellers = [
        make_listing(itemid=seller_id, seller_sellerid=seller_id) for seller_id in "ab"
    ]
    unrated_seller = make_listing(
        itemid="c", seller_sellerid="c", seller_storerating=None
    )
    rows = (
        segment_sellers(make_latest_offers(spark, *identical_sellers, unrated_seller))
        .orderBy("seller_sellerid")
        .collect()
    )
    assert [row.segment for row in rows] == [1, 1, None]
    assert rows[0][1:5] == pytest.approx((math.log(1251), math.log(20), 4.5, 7))

    rows = segment_sellers(
        make_latest_offers(
            spark,
            *identical_sellers,
            make_listing(itemid="d", seller_sellerid="d", sales="1"),
        )
    )
    assert [row.segment for row in rows.orderBy("seller_sellerid").collect()] == [
        1,
        1,
        2,
    ]


def test_injected_anomalies_are_flagged_and_ranked_by_score(spark, tmp_path):
    rng = random.Random(8)

    def make_typical_listing(item, **overrides):
        price = rng.uniform(10, 30)
        sales = rng.randint(100, 900)
        defaults = {
            "sku_price": str(price),
            "sku_promotionprice": str(price * 0.8),
            "sales": str(sales),
        }
        return make_listing(
            item,
            **{
                **defaults,
                "itemid": str(item),
                "reviews_count": sales / 3,
                "wishcount": sales / 2,
                **overrides,
            },
        )

    anomalies = {
        "extreme_discount": make_typical_listing(
            1, sku_price="30", sku_promotionprice="0.30"
        ),
        "more_reviews_than_sales": make_typical_listing(2, reviews_count=50_000.0),
        "sales_without_reviews": make_typical_listing(3, sales="900,000"),
        "sales_jumped": make_typical_listing(4),
        "list_price_raised": make_typical_listing(5),
    }
    listings = [
        *anomalies.values(),
        *(make_typical_listing(item) for item in range(10, 110)),
    ]
    staged = []
    for row in listings:
        item, price = int(row["itemid"]), float(row["sku_price"])
        for day in (0, 1):
            sales = 100.0 + day * (9000 if item == 4 else 2)
            staged.append(
                make_staged_row(
                    item * 2 + day,
                    day,
                    itemid=item,
                    sales=sales,
                    min_price=price / (9 if item == 5 else 1),
                )
            )

    ranked = collect_records(
        queries.suspicious_listings(
            spark, write_tables(tmp_path, listings=listings, staging_rows=staged)
        )
    )
    findings = {row["itemid"]: row["findings"].split(",") for row in ranked}
    assert findings.keys() == {row["itemid"] for row in anomalies.values()}
    assert all(finding in findings[row["itemid"]] for finding, row in anomalies.items())
    scores = [
        row["score"] for row in sorted(ranked, key=lambda row: row["suspicion_rank"])
    ]
    assert scores == sorted(scores, reverse=True)


def test_substitutes_are_in_stock_and_ranked_by_similarity(spark, tmp_path):
    target_title = "Acme steel kettle K200"
    overrides_by_item = {
        "wanted": {"title": target_title, "available": False},
        "also gone": {"title": target_title, "available": False},
        "not stated": {"title": target_title, "available": None},
        "twin": {"title": target_title.upper(), "sku_promotionprice": "16"},
        "twin elsewhere": {
            "title": target_title,
            "sku_promotionprice": "14.5",
            "shippingto": "Far",
        },
        "similar": {"title": "Glass kettle", "sku_promotionprice": "14.9"},
        "unrelated": {"title": "Wool socks", "catid": "9"},
    }
    listings = [
        make_listing(row_seq, itemid=item, **overrides)
        for row_seq, (item, overrides) in enumerate(overrides_by_item.items())
    ]
    recommendations = queries.recommend_substitutes(
        spark, write_tables(tmp_path, listings=listings)
    )
    assert {row.itemid for row in recommendations.collect()} == {"wanted", "also gone"}
    target_substitutes = (
        recommendations.filter("itemid = 'wanted'").orderBy("substitute_rank").collect()
    )
    assert [row.substitute_id for row in target_substitutes] == [
        "twin",
        "twin elsewhere",
        "similar",
    ]


def test_duplicate_titles_fill_all_substitute_ranks(spark, tmp_path):
    candidates = [
        make_listing(
            row_seq, itemid=str(row_seq), sku_promotionprice=str(20 + row_seq // 7)
        )
        for row_seq in range(10, 26)
    ]
    listings = [make_listing(1, itemid="gone", available=False), *candidates]
    recommendations = queries.recommend_substitutes(
        spark, write_tables(tmp_path, listings=listings)
    )
    assert [
        row.substitute_id
        for row in recommendations.orderBy("substitute_rank").collect()
    ] == "10 11 12 13 14".split()


def test_substitutes_match_brute_force_search(spark, sample_data, spread_out):
    destinations = defaultdict(set)
    properties = defaultdict(set)
    for row in collect_sql_records(sample_data, load_definition("clean_listings")):
        destinations[row["itemid"]].add(row["shippingto"])
    for row in collect_sql_records(sample_data, load_definition("offer_properties")):
        properties[row["itemid"]].add((row["facet_name"], row["facet_value"]))
    offers = {
        row["itemid"]: row
        for row in collect_sql_records(sample_data, load_definition("current_offers"))
    }
    title_tokens = {
        item: set(re.findall(r"[^\W_]+", (row["title"] or "").lower()))
        for item, row in offers.items()
    }
    prices = {
        item: row["min_promotionprice"] or row["min_price"]
        for item, row in offers.items()
    }

    def jaccard(sets, a, b):
        return len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1)

    def compute_tier(a, b):
        return 1 + sum(
            jaccard(title_tokens, a, b) < float(threshold)
            for threshold in TITLE_SIMILARITY_TIERS
        )

    def compute_score(a, b):
        score_components = {
            "title_similarity": jaccard(title_tokens, a, b),
            "same_category": offers[a]["catid"] is not None
            and offers[a]["catid"] == offers[b]["catid"],
            "ships_there": offers[a]["shippingto"] in destinations[b],
            "price_similarity": min(prices[a], prices[b])
            / (max(prices[a], prices[b]) or 1),
            "property_similarity": jaccard(properties, a, b),
        }
        return sum(
            SCORE_WEIGHTS[name] * value for name, value in score_components.items()
        )

    in_stock = [item for item, row in offers.items() if row["available"]]
    scores_by_item = defaultdict(list)
    for row in (
        queries.recommend_substitutes(spark, sample_data)
        .orderBy("substitute_rank")
        .collect()
    ):
        assert row.tier == compute_tier(row.itemid, row.substitute_id)
        assert row.score == pytest.approx(compute_score(row.itemid, row.substitute_id))
        scores_by_item[row.itemid].append(row.score)

    assert scores_by_item
    for item in (item for item, row in offers.items() if row["available"] is False):
        ranked = sorted(
            (compute_tier(item, candidate), -compute_score(item, candidate))
            for candidate in in_stock
        )
        assert scores_by_item.pop(item, []) == pytest.approx(
            [
                -negated_score
                for tier, negated_score in ranked[:5]
                if tier <= len(TITLE_SIMILARITY_TIERS)
            ]
        )
    assert not scores_by_item


def test_candidate_pruning_preserves_top_substitutes(spark, monkeypatch):
    offers = spark.range(6020).selectExpr(
        "string(id) AS itemid",
        "id < 6000 AS available",
        "if(id = 5999, 'other', 'kettles') AS catid",
        "'Near' AS shippingto",
        "if(id < 5999, concat('steel kettle model', id, ' size', id), 'steel kettle red lid') AS title",
        "double(if(id < 6000, id + 1, 2 * id)) AS min_promotionprice",
        "0D AS min_price",
        "'' AS properties_list",
    )
    candidate_counts = []
    original_top_per_key = substitutes.top_per_key

    def spy_top_per_key(df, keys, *args):
        candidate_counts.append(df.count() if keys == ["need"] else 0)
        return original_top_per_key(df, keys, *args)

    monkeypatch.setattr(substitutes, "top_per_key", spy_top_per_key)
    recommendations = substitutes.suggest_substitutes(offers, offers).collect()
    rank_counts = Counter(
        (row.substitute_rank, row.substitute_id, row.tier) for row in recommendations
    )
    assert rank_counts == {
        (rank, str(6000 - rank), min(rank, 2)): 20 for rank in range(1, 6)
    }
    assert sum(candidate_counts) < 20 * 6000 / 10
