"""Test no-random-access (NRA) top-k search against brute-force scoring of every pair."""

import math
import random

import numpy as np
import pytest

from offerline.llm.queries import nearest_vectors
from offerline.llm.search import SortedListIndex, quantize, search_top_k
from offerline.llm.statements import NEAREST_VECTORS
from tests.builders import make_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, k):
    valid_rows = [
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vector is not None and None not in (vec_id, *vector)
    ]
    results = []
    for query_id, query in set(valid_rows):
        scores = (
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in valid_rows
        )
        ranked = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def test_sample_nearest_neighbours_match_reference_sql(spark, sample_data):
    assert_matches_sql(
        nearest_vectors(spark, sample_data), sample_data, NEAREST_VECTORS
    )


@pytest.mark.parametrize(
    "largest, k, shard_rows", [(2, 5, 40), (10**5, 3, 500), (2**29, 200, 7)]
)
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(
    spark, largest, k, shard_rows
):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(4)])
        for vec_id in range(-20, 60)
    ]
    rows += (
        [(vec_id, rows[0][1]) for vec_id in range(100, 140)]
        + rows[:3]
        + [(5, [1, 1, 1, 1])]
    )
    rows += [
        (200, [0] * 4),
        (201, []),
        (202, [1]),
        (203, [1] * 6),
        (204, None),
        (205, [1, None]),
        (None, [1] * 4),
    ]
    vectors_df = with_clashing_columns(make_df(spark, rows, VECTOR_SCHEMA))
    result_df = search_top_k(vectors_df, vectors_df, k, shard_rows, block_rows=50)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, k)


def test_search_terminates_early_when_top_k_is_well_separated():
    vectors = np.random.default_rng(1).integers(-3, 4, (1000, 8)).astype(float)
    vectors[[7, 500]] = [[90, -90] * 4, [80, -80] * 4]
    index = SortedListIndex(np.arange(1000), vectors)
    ((_, top_k),) = index.search(np.array([-1]), np.array([[1.0, -1.0] * 4]), k=2)
    assert top_k.tolist() == [7, 500]
    assert 2 * index.depth <= len(vectors) / 4


def test_quantizes_only_finite_embeddings(spark):
    embeddings = [
        [0.5, -0.001, 0.0156],
        [],
        None,
        [1.0, None],
        [math.nan],
        [0.1, -math.inf],
    ]
    df = make_df(spark, enumerate(embeddings), "vec_id bigint, embedding array<float>")
    assert dict(quantize(df).collect()) == {0: [32, -1, 0], 1: []}


def test_handles_empty_inputs_single_rows_and_score_overflow(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    overflow_df = make_df(spark, [(1, [2**62]), (2, [2**62])], VECTOR_SCHEMA)
    for queries_df, candidates_df in [
        (empty_df, overflow_df),
        (overflow_df, empty_df),
        (overflow_df.limit(1), overflow_df.limit(1)),
    ]:
        assert search_top_k(queries_df, candidates_df).isEmpty()
    assert [row.score for row in search_top_k(overflow_df, overflow_df).collect()] == [
        2**63 - 1
    ] * 2
