"""Test the generic operators against brute-force results, using skewed data whose hot key spans many tasks."""

import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from offerline.operators import ordered
from offerline.operators.components import connected_components, group_by_shared_values
from offerline.operators.increments import filter_after_cursor, paginate, route
from offerline.operators.itemsets import mine_frequent_itemsets
from offerline.operators.joins import fan_out_join, null_safe_join, lookup_join
from offerline.operators.merging import latest_per_key, upsert
from offerline.operators.ranks import medians, quantiles
from offerline.operators.similarity import similarity_self_join
from tests.builders import make_df
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("spread_out")


def make_skewed_rows(num_rows=600):
    rng = random.Random(5)
    keys = ["hot"] * 30 + [None] * 12 + [f"key {i}" for i in range(20)]
    return [
        (rng.choice(keys), position, rng.choice([None, None, rng.randint(-9, 9)]))
        for position in range(num_rows)
    ]


@pytest.fixture
def skewed(spark):
    return make_df(spark, make_skewed_rows(), "key string, place bigint, value bigint")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    value = F.col("value")
    sparse_value = F.when(F.col("place") % 211 == 0, F.col("place"))
    preceding_window, following_window = (
        Window.partitionBy(*keys).orderBy("place").rowsBetween(*frame)
        for frame in [(Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)]
    )
    aggregate_pairs = {
        "sum_before": (
            ordered.sum_before(value),
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        ),
        "sum_after": (
            ordered.sum_after(value),
            F.coalesce(F.sum(value).over(following_window), F.lit(0)),
        ),
        "min_before": (ordered.min_before(value), F.min(value).over(preceding_window)),
        "max_before": (ordered.max_before(value), F.max(value).over(preceding_window)),
        "previous": (
            ordered.last_non_null_before(value),
            F.last(value, True).over(preceding_window),
        ),
        "following": (
            ordered.following(value),
            F.first(value, True).over(following_window),
        ),
        "previous_rare": (
            ordered.last_non_null_before(sparse_value),
            F.last(sparse_value, True).over(preceding_window),
        ),
        "following_rare": (
            ordered.following(sparse_value),
            F.first(sparse_value, True).over(following_window),
        ),
    }
    assert_same_rows(
        ordered.with_running_aggregates(
            skewed,
            keys,
            ["place"],
            **{name: pair[0] for name, pair in aggregate_pairs.items()},
        ),
        skewed.withColumns({name: pair[1] for name, pair in aggregate_pairs.items()}),
    )


def test_row_numbers_have_no_gaps(skewed):
    order = [F.desc("value"), F.asc("place")]
    expected = skewed.withColumn("number", F.row_number().over(Window.orderBy(*order)))
    assert_same_rows(ordered.with_row_number(skewed, order, "number"), expected)


def test_medians_and_quantiles_are_exact(skewed):
    values_by_key = defaultdict(list)
    for key, _, value in make_skewed_rows():
        if value is not None:
            values_by_key[key].append(value)
    assert dict(medians(skewed, ["key"], "value", "median").collect()) == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }
    assert dict(quantiles(skewed, ["key"], "value", upper=0.75).collect()) == {
        key: sorted(group)[math.ceil(len(group) * 0.75) - 1]
        for key, group in values_by_key.items()
    }


def test_latest_per_key_returns_entire_row(skewed):
    assert {
        tuple(row) for row in latest_per_key(skewed, ["key"], ["place"]).collect()
    } == {*{row[0]: row for row in make_skewed_rows()}.values()}


TABLE_STRATEGY = st.dictionaries(
    st.sampled_from(["a", "A", "a ", "", "b"]), st.none() | st.text("xy", max_size=1)
)


@given(stored=TABLE_STRATEGY, updates=TABLE_STRATEGY)
def test_upsert_merges_by_key_and_is_idempotent(spark, stored, updates):
    target_df, updates_df = (
        make_df(spark, list(rows.items()), "key string, value string")
        for rows in (stored, updates)
    )
    merged = upsert(target_df, updates_df, ["key"])
    assert sorted(merged.collect()) == sorted({**stored, **updates}.items())
    assert_same_rows(upsert(merged, updates_df, ["key"]), merged)


def test_fan_out_join_matches_plain_join_and_distributes_hot_key(skewed):
    right = skewed.toDF("key", "other_place", "other_value")
    joined = fan_out_join(skewed, right, ["key"], tile_rows=8)
    assert_same_rows(joined, skewed.join(right, "key"))
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_null_safe_join_and_distributes_hot_keys(
    spark, skewed, how
):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("key 1", 4), ("unused", 5)],
        "key string, found int",
    )
    joined = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined, null_safe_join(skewed, lookup_df, ["key"], how))
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_join_with_small_input_and_large_lookup_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1000})
    lookup_df = spark.range(100_000).withColumn("found", -F.col("id"))
    assert sorted(
        lookup_join(spark.range(-1, 2), lookup_df, ["id"], "left").collect()
    ) == [(-1, None), (0, 0), (1, -1)]


def test_pagination_resumes_from_any_cursor(spark):
    df = make_df(
        spark, [(row_seq,) for row_seq in (-4, 0, 1, 7, 8, 30, 31)], "row_seq bigint"
    )
    assert sorted(paginate(filter_after_cursor(df, -4), 4).collect()) == [
        (0, 1, 1, 8),
        (1, 1, 2, 8),
        (7, 1, 3, 8),
        (8, 1, 4, 8),
        (30, 2, 1, 31),
        (31, 2, 2, 31),
    ]
    assert sorted(paginate(filter_after_cursor(df, 8), 4).collect()) == [
        (30, 1, 1, 31),
        (31, 1, 2, 31),
    ]
    assert paginate(filter_after_cursor(df, 31), 4).isEmpty()


def test_routing_sends_each_row_to_one_target(spark):
    targets = route(spark.range(-4, 4).toDF("row_seq"), {"a": 1, "b": 3})
    assert {
        name: [row.row_seq for row in df.collect()] for name, df in targets.items()
    } == {
        "a": [-4, 0],
        "b": [-3, -2, -1, 1, 2, 3],
    }


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(900, 1000)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    actual = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert sorted(actual.collect()) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_members_are_grouped_transitively_by_shared_values(spark):
    item_pictures = [
        ("c", "x"),
        ("b", "x"),
        ("b", "y"),
        ("a", "y"),
        ("alone", "z"),
        ("alone", "z"),
    ]
    actual = group_by_shared_values(
        make_df(spark, item_pictures, "item string, picture string"), "item", "picture"
    )
    assert sorted(actual.collect()) == [("a", "a"), ("b", "a"), ("c", "a")]


@pytest.mark.parametrize(
    "threshold", [Fraction(51, 100), Fraction(7, 10), Fraction(9, 10)]
)
def test_similarity_self_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    distinct_sets = set()
    for size in [*range(1, 16), *range(1, 16), 22, 28, 31, 32, 33, 40, 45, 47, 90]:
        base_tokens = rng.sample(vocabulary[: size * 4], size)
        for _ in range(12):
            sampled_tokens = rng.sample(
                base_tokens, rng.randint(math.ceil(size * 0.6), size)
            )
            distinct_sets.add(
                frozenset(
                    sampled_tokens
                    + rng.sample(vocabulary, rng.randint(0, size // 4 + 1))
                )
            )
    sets = sorted(map(sorted, distinct_sets))
    jaccard_by_pair = {
        (a, b): Fraction(len({*sets[a]} & {*sets[b]}), len({*sets[a], *sets[b]}))
        for a, b in combinations(range(len(sets)), 2)
    }
    actual = similarity_self_join(
        make_df(spark, list(enumerate(sets)), "set_id bigint, words array<string>"),
        threshold,
    ).collect()
    assert sorted(
        (min(a, b), max(a, b), similarity) for a, b, similarity in actual
    ) == [
        (*pair, float(similarity))
        for pair, similarity in jaccard_by_pair.items()
        if similarity >= threshold
    ]


def test_mines_frequent_itemsets_of_every_size(spark):
    rng = random.Random(6)
    baskets = [
        (basket_id, rng.sample("abcdefghij", rng.randint(0, 7)), float(basket_id))
        for basket_id in range(150)
    ]
    baskets += [(900, None, 1.0), (901, [f"rare {i}" for i in range(200)], 1.0)]
    support_counts, weights = Counter(), Counter()
    for _, items, weight in baskets[:150]:
        for size in range(2, len(items) + 1):
            for itemset in combinations(sorted(items), size):
                support_counts[itemset] += 1
                weights[itemset] += weight
    actual = mine_frequent_itemsets(
        make_df(spark, baskets, "basket_id bigint, items array<string>, weight double"),
        3,
    )
    assert sorted(
        (tuple(row.combination), row.baskets, row.weight) for row in actual.collect()
    ) == sorted(
        (itemset, support, weights[itemset])
        for itemset, support in support_counts.items()
        if support >= 3
    )
