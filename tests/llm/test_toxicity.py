"""Test the block-max index against brute-force search, and toxicity scores on holdout rows. The insults are made up."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerline.llm.block_max import BlockMaxIndex
from offerline.llm.queries import toxicity_scores
from offerline.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zonk", "Blargh", "zonk zonk fnord", "fnord blargh"]


@pytest.mark.parametrize("k", [1, 10, 900])
def test_index_matches_brute_force_search(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (800, 30)) * (rng.random((800, 30)) < 0.1)
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(
        rows, terms, matrix[rows, terms].astype(float), n_terms=30, block_rows=4
    )
    for query in matrix[:60]:
        scores = matrix @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]
        ]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0].astype(float), k
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    weights = np.where(np.arange(6400) == 4000, 1.0, 0.1)
    index = BlockMaxIndex(np.arange(6400), np.zeros(6400, int), weights, n_terms=1)
    scanned_blocks = []
    original_open = index._open
    monkeypatch.setattr(
        index,
        "_open",
        lambda blocks, *args: scanned_blocks.extend(blocks)
        or original_open(blocks, *args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 1)[0].tolist() == [4000]
    assert len(scanned_blocks) < index.n_blocks / 10


def test_holdout_predictions_are_accurate_and_calibrated(spark, larger_data):
    labels_df = spark.read.parquet(f"{larger_data}/labels.parquet")
    holdout_df = (
        toxicity_scores(spark, larger_data).filter("held_out").join(labels_df, "doc_id")
    )
    score, predicted, toxic = np.array(
        holdout_df.select("score", "predicted", "toxic").collect()
    ).T
    assert toxic[predicted == 1].mean() > 0.9
    assert predicted[toxic == 1].mean() > 0.75
    assert abs(score.mean() - toxic.mean()) < 0.02
    assert ((score - toxic) ** 2).mean() < 0.3 * toxic.var()


def test_holdout_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels_df = spark.read.parquet(f"{sample_data}/labels.parquet")
    labels_df.withColumn(
        "toxic", F.when(is_holdout, 1).otherwise(labels_df.toxic)
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, sample_data)
    )


def test_evidence_has_exact_cosine_similarity_and_edge_cases_are_scored(spark):
    texts = {
        doc_id: generate_prose(doc_id, 40)
        + (f" {INSULTS[doc_id % 4]}!" if doc_id < 40 else "")
        for doc_id in range(200)
    }
    labels = [(doc_id, int(doc_id < 40)) for doc_id in texts] + [
        (1, 0),
        (None, 1),
        (150, None),
        (999, 1),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts.items(), (2, texts[2]), (3, None), (None, "zonk")])
    )
    model = fit_toxicity(
        docs_df,
        with_clashing_columns(make_df(spark, labels, LABEL_SCHEMA)),
        neighbours=5,
    )
    assert {"zonk", "blargh", "fnord"} <= model.terms.keys()

    def extract_terms(text):
        return [
            word
            for word in text.lower().replace("!", "").replace(".", "").split()
            if word in model.terms
        ]

    def compute_tfidf(text):
        doc_frequencies = Counter(
            term for doc_text in texts.values() for term in set(extract_terms(doc_text))
        )
        term_counts = Counter(extract_terms(text))
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(201 / (1 + doc_frequencies[term])))
            for term, n in term_counts.items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    toxic_text = "a " * 200_000 + "ZONK fnord fnord"
    unseen_rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, toxic_text)] * 2]
    scored_rows = collect_records(
        score_toxicity(with_clashing_columns(documents(spark, unseen_rows)), model)
    )
    assert len(scored_rows) == len(unseen_rows)
    query = compute_tfidf(toxic_text)
    cosines = sorted(
        (
            sum(
                query[term] * weight
                for term, weight in compute_tfidf(texts[doc_id]).items()
            )
            for doc_id in range(40)
        )
    )
    for row in scored_rows:
        if row["doc_id"] is None:
            assert (row["score"] > 0.9, row["terms"]) == (True, ["fnord", "zonk"])
            assert [entry["cosine"] for entry in row["evidence"]] == pytest.approx(
                cosines[:-6:-1]
            )
        else:
            assert (0 <= row["score"] < 0.1, row["evidence"]) == (True, [])


def test_empty_training_set_gives_low_scores(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert score_toxicity(documents(spark, [(1, "zonk")]), model).first().score < 0.05


def test_keeps_all_discriminative_terms_regardless_of_count(spark):
    rows = [
        (doc_id, f"this is zonk{doc_id // 2} number {doc_id}", 1)
        for doc_id in range(3000)
    ]
    rows += [(doc_id, f"this is number {doc_id}", 0) for doc_id in range(3000, 6000)]
    labelled_df = make_df(spark, rows, "doc_id bigint, text string, toxic int")
    assert fit_toxicity(labelled_df, labelled_df).terms.keys() == {
        f"zonk{i}" for i in range(1500)
    }


def test_training_sample_is_deduplicated_and_respects_max_chars(spark):
    rows = [
        (doc_id, f"{'zonk' if doc_id % 2 else 'fine'} {doc_id:05}", doc_id % 2)
        for doc_id in range(100)
    ]
    rows += [(doc_id, "zonk 00001", 1) for doc_id in range(100, 1000)]
    labelled_df = make_df(spark, rows, "doc_id bigint, text string, toxic int")
    indexed_doc_ids = fit_toxicity(
        labelled_df, labelled_df, max_chars=600
    ).voters.doc_ids
    assert 10 <= len(indexed_doc_ids) < 50 and indexed_doc_ids.max() < 100
