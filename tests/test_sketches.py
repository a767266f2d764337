"""Tests comparing sketch estimates with exact results, on sample tables and on inputs exceeding sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from offerline.analytics import queries, sketches
from offerline.definitions import load_definition
from tests.compare import collect_records, collect_sql_records


@pytest.fixture(params=["larger_data", "awkward_data"])
def data_dir(request, only_scalable_plans):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_reach_estimates_are_within_tolerance_for_every_period(spark, data_dir):
    rows_by_period, first_days = defaultdict(list), {}
    staged_rows = collect_sql_records(data_dir, load_definition("typed_staging_rows"))
    valid_rows = [
        row
        for row in staged_rows
        if row["shippingto"] is not None and row["current_datetime"]
    ]
    for row in sorted(valid_rows, key=lambda row: row["current_datetime"]):
        destination = row["shippingto"]
        day = row["current_datetime"].date()
        period_starts = {
            "day": day,
            "week": day - timedelta(days=day.weekday()),
            "all": first_days.setdefault(destination, day),
        }
        for grain, start in period_starts.items():
            rows_by_period[destination, grain, start].append(row)

    estimates = collect_records(queries.approx_distinct_reach(spark, data_dir))
    assert len(estimates) == len(rows_by_period)
    for estimate in estimates:
        rows = rows_by_period[
            estimate["shippingto"], estimate["grain"], estimate["period_start"]
        ]
        assert estimate["staged_rows"] == len(rows)
        assert is_close(
            estimate["item_estimate"], len({row["itemid"] for row in rows} - {None})
        )
        assert is_close(
            estimate["seller_estimate"],
            len({row["seller_sellerid"] for row in rows} - {None}),
        )


def test_reach_deduplicates_items_across_days_at_high_cardinality(spark):
    staged_df = spark.range(600_000).select(
        F.lit("South").alias("shippingto"),
        F.format_string("2025-04-2%d 10:00:00", F.col("id") % 3 + 1).alias(
            "current_datetime"
        ),
        (F.col("id") % 200_000).alias("itemid"),
        F.lit(None).cast("string").alias("seller_sellerid"),
    )
    for row in sketches.estimate_reach_by_period(
        sketches.build_daily_reach_sketches(staged_df)
    ).collect():
        assert is_close(row.item_estimate, 200_000)
        assert row.seller_estimate == 0


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values = defaultdict(list)
    for row in collect_sql_records(data_dir, load_definition("enriched_listings")):
        for measure in sketches.PRICE_MEASURES if row["catid"] is not None else ():
            values[row["catid"], measure].append(row[measure])

    estimates = collect_records(queries.approx_price_quantiles(spark, data_dir))
    assert len(estimates) == len(values) * len(sketches.PERCENTILES)
    for row in estimates:
        sorted_values = sorted(values[row["catid"], row["measure"]])
        quantile = row["percent_level"] / 100
        lower_rank = bisect_left(sorted_values, row["estimate"])
        upper_rank = bisect_right(sorted_values, row["estimate"])
        assert row["listing_rows"] == len(sorted_values)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.005) * len(sorted_values)
        assert upper_rank >= (quantile - 0.005) * len(sorted_values) - 1


def assert_overlaps(estimates, assortments):
    pairs = [(row["destination_a"], row["destination_b"]) for row in estimates]
    assert sorted(pairs) == list(combinations(sorted(assortments), 2))
    for row in estimates:
        a = assortments[row["destination_a"]]
        b = assortments[row["destination_b"]]
        assert is_close(row["union_estimate"], len(a | b))
        assert row["overlap_estimate"] == pytest.approx(
            len(a & b) / len(a | b), abs=0.03
        )


def test_overlap_estimates_for_every_destination_pair(spark, data_dir):
    assortments = defaultdict(set)
    for row in collect_sql_records(data_dir, load_definition("clean_listings")):
        if row["itemid"] is not None:
            assortments[row["shippingto"]].add(row["itemid"])
    assert_overlaps(
        collect_records(queries.approx_destination_overlap(spark, data_dir)),
        assortments,
    )


def test_overlap_estimates_for_large_assortments(spark, spread_out):
    id_ranges = {
        "a": (0, 300_000),
        "b": (100_000, 400_000),
        "copy of a": (0, 300_000),
        "far": (900_000, 950_000),
        "few": (5, 9),
    }
    dfs = [
        spark.range(*bounds).select(
            F.lit(name).alias("shippingto"), F.col("id").alias("itemid")
        )
        for name, bounds in id_ranges.items()
    ]
    cleaned_df = dfs[0].union(dfs[1]).union(dfs[2]).union(dfs[3]).union(dfs[4])
    assert_overlaps(
        collect_records(sketches.estimate_assortment_overlap(cleaned_df)),
        {name: set(range(*bounds)) for name, bounds in id_ranges.items()},
    )
