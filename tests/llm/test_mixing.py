"""Test source targets against iterative redistribution, and sampling against its inclusion probabilities."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerline.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from offerline.llm.queries import source_mix
from offerline.scratch import materialize
from tests.compare import assert_same_records, get_physical_plan, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(plan_rows, rows):
    """Assert that the plan meets each source's target. ``rows`` holds ``(doc_id, text, source)`` tuples."""
    assert Counter((row["doc_id"], row["size"]) for row in plan_rows) == Counter(
        (row[0], count_words(row[1])) for row in rows
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        for row in source_rows:
            assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            assert (
                abs(row["copies"] - target / sizes[source]) < 1
                if row["size"]
                else row["copies"] == 0
            )


def test_sample_corpus_meets_targets_without_python_udfs(
    spark, sample_data, only_scalable_plans
):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_data, "documents")
    ]
    assert_meets_targets(collect_records(source_mix(spark, sample_data)), rows)


def test_edge_cases_and_skewed_sources_meet_targets_regardless_of_partitioning(
    spark, spread_out, configure
):
    rng = random.Random(1)
    sources = ["big"] * 30 + ["", "Z", "a", "\U0001f600", "￮", None] * 2
    rows = [
        (doc_id, "w " * rng.randint(1, 80), rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [(None, text, "big") for text in EDGE_CASE_TEXTS] + rows[:20]
    rows += [(400, "one", "tiny"), (401, "", "blank"), (402, "w " * 9000, "a")]
    docs_df = with_clashing_columns(
        documents(
            spark, [(doc_id, text, "en", source) for doc_id, text, source in rows]
        )
    )
    plan_df = materialize(plan_mix(docs_df, cyclic_weights([1, 2, 3])))
    assert_meets_targets(plan_rows := collect_records(plan_df), rows)

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected_copies = Counter(
        (row["doc_id"], row["size"]) for row in plan_rows for _ in range(row["copies"])
    )
    assert (
        Counter(
            (row["doc_id"], count_words(row["text"]))
            for row in collect_records(mixed_df)
        )
        == expected_copies
    )

    configure({"spark.sql.shuffle.partitions": 5})
    assert_same_records(
        collect_records(plan_mix(docs_df.repartition(4), cyclic_weights([1, 2, 3]))),
        plan_rows,
    )


def test_inclusion_probability_is_proportional_to_importance(spark):
    rows = [
        (doc_id, "two words", "en", "listed" if doc_id < 8000 else "other")
        for doc_id in range(8100)
    ]
    importance = F.get(
        F.array(F.lit(None), F.lit(1), F.lit(2), F.lit(5)),
        (F.col("doc_id") % 4).cast("int"),
    )
    plan_rows = collect_records(
        plan_mix(
            documents(spark, rows),
            named_weights({"listed": 1}),
            2000 / 8100,
            importance=importance,
        )
    )
    sampled_counts = Counter(
        row["doc_id"] % 4 if row["source"] == "listed" else None
        for row in plan_rows
        if row["copies"]
    )
    assert sum(sampled_counts.values()) == 2000
    assert sampled_counts == pytest.approx({1: 250, 2: 500, 3: 1250}, abs=60)


@pytest.mark.parametrize(
    "weights", [{}, {None: 2}, {"a": 1, "": 0.5, None: 2, "absent": 9}]
)
def test_named_weights_are_inlined_in_query_plan(spark, weights):
    sources = ["a", "", "unlisted", None]
    weighted_df = named_weights(weights)(
        spark.range(1).select(F.explode(F.lit(sources)).alias("source"))
    )
    assert dict(weighted_df.collect()) == {
        source: weights.get(source) for source in sources
    }
    assert "ExistingRDD" not in get_physical_plan(weighted_df)


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), named_weights({"web": 1})).isEmpty()
