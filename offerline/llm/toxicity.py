"""Toxicity scoring with a k-nearest-neighbours classifier that returns the neighbours as evidence.

Texts are TF-IDF vectors, and neighbours are found by exact cosine similarity. A few words can make a long
text toxic while barely affecting its similarity over the full vocabulary, so the vectors are restricted to
terms that are predictive of the label. Neighbour votes are weighted by similarity, and Platt scaling,
fitted on out-of-fold predictions, converts the vote to a probability.

The model is fitted on a bounded sample of labelled rows. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.llm.batches import map_rows, materialize_low_resource
from offerline.llm.block_max import BlockMaxIndex
from offerline.llm.documents import document_id, sanitize_text
from offerline.operators.merging import latest_per_key
from offerline.operators.ordered import sum_before, with_running_aggregates

_TERM_PATTERN = re.compile(r"\w+")
_NUM_FOLDS = 5
# Smoothing pseudo-count of non-toxic texts per term, and the minimum smoothed strength for a term to be selected.
_DOUBT, _MIN_STRENGTH = 1.0, 0.1
# Weight of a prior non-toxic vote added to every text, so that distant neighbours alone cannot give a high score.
_ABSTENTION = 0.5
# Prior slope and offset, which dominate when there are few examples: a vote of 0.5 maps to a probability of 0.5.
_CALIBRATION_PRIOR = (8.0, -4.0)


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled texts as a sparse COO matrix: example ``rows[i]`` contains term ``terms[i]``, ``counts[i]`` times."""

    doc_ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def subset(self, mask: np.ndarray) -> TrainingExamples:
        """Return the examples selected by a boolean mask."""
        entry_mask = mask[self.rows]
        rows = (np.cumsum(mask) - 1)[self.rows[entry_mask]]
        return TrainingExamples(
            self.doc_ids[mask],
            self.labels[mask],
            rows,
            self.terms[entry_mask],
            self.counts[entry_mask],
        )

    def term_counts(self, row: int) -> dict[int, int]:
        """Return one example's term frequencies, keyed by term id."""
        row_slice = slice(*np.searchsorted(self.rows, [row, row + 1]))
        return dict(
            zip(
                self.terms[row_slice].tolist(),
                self.counts[row_slice].tolist(),
                strict=True,
            )
        )


class KnnIndex:
    """Nearest-neighbour index over the examples' predictive terms, weighted by ``(1 + ln count) * idf``."""

    def __init__(self, examples: TrainingExamples, neighbours: int) -> None:
        self.neighbours = neighbours
        selected_terms = np.flatnonzero(_fit_noisy_or(examples) >= _MIN_STRENGTH)
        self.places = {term: col for col, term in enumerate(selected_terms.tolist())}

        entry_mask = np.isin(examples.terms, selected_terms)
        rows = examples.rows[entry_mask]
        cols = np.searchsorted(selected_terms, examples.terms[entry_mask])
        self.idf = 1 + np.log(
            (1 + len(examples.labels))
            / (1 + np.bincount(cols, minlength=len(selected_terms)))
        )
        weights = (1 + np.log(examples.counts[entry_mask])) * self.idf[cols]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]

        # Cluster examples into blocks by their highest-weighted term to keep the other blocks' maxima low.
        by_weight = np.lexsort((-weights, rows))
        indexed_rows, top_entries = np.unique(rows[by_weight], return_index=True)
        order = np.lexsort(
            (-weights[by_weight][top_entries], cols[by_weight][top_entries])
        )
        self.doc_ids = examples.doc_ids[indexed_rows[order]]
        self.labels = examples.labels[indexed_rows[order]]
        self.index = BlockMaxIndex(
            np.argsort(order)[np.searchsorted(indexed_rows, rows)],
            cols,
            weights,
            len(selected_terms),
        )

    def poll(
        self, term_counts: Mapping[int, int]
    ) -> tuple[float, list[tuple[int, float, int]]]:
        """Return the weighted share of toxic neighbours and each one's id, cosine and label, nearest first."""
        entries = sorted(
            (self.places[term], count)
            for term, count in term_counts.items()
            if term in self.places
        )
        if not entries:
            return 0.0, []
        cols, counts = np.array(entries).T
        weights = (1 + np.log(counts)) * self.idf[cols]
        rows, cosines = self.index.nearest(
            cols, weights / np.linalg.norm(weights), self.neighbours
        )
        vote = cosines**2 @ self.labels[rows] / (cosines @ cosines + _ABSTENTION)
        return vote, list(
            zip(
                self.doc_ids[rows].tolist(),
                cosines.tolist(),
                self.labels[rows].tolist(),
                strict=True,
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the ids of the predictive terms, the k-NN index, and the calibration slope and offset."""

    terms: dict[str, int]
    voters: KnnIndex
    curve: tuple[float, float]

    def judge(self, text: str) -> dict:
        """Return a text's toxicity score, the predictive terms it contains and its nearest neighbours."""
        term_counts = _count_terms(text, self.terms)
        vote, evidence = self.voters.poll(
            {self.terms[term]: count for term, count in term_counts.items()}
        )
        return {
            "score": float(_apply_platt_scaling(vote, *self.curve)),
            "terms": sorted(term_counts),
            "evidence": evidence,
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_chars: int = 50_000_000,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit the model on the documents labelled 0 or 1 in ``labels``, a table of ``doc_id`` and ``toxic``.

    Documents are sampled in id hash order until ``max_examples`` ids or ``max_chars`` characters are reached.
    Examples are deduplicated by text and label. Texts are not truncated, and every term is considered.

    Null ids and labels are ignored. An id with conflicting labels is toxic, and one with several texts uses the
    text that sorts last. Without toxic examples the model has no terms and gives every text the same low score.
    """
    texts = _sample_examples(docs, labels, max_examples, max_chars)
    candidates = _select_candidate_terms(texts)
    examples = _collect_examples(texts, candidates)
    votes = np.zeros(len(examples.labels))
    folds = np.arange(len(examples.labels)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        fold_knn = KnnIndex(examples.subset(folds != fold), neighbours)
        votes[folds == fold] = [
            fold_knn.poll(examples.term_counts(row))[0]
            for row in np.flatnonzero(folds == fold)
        ]

    knn = KnnIndex(examples, neighbours)
    terms = {
        term: term_id for term, term_id in candidates.items() if term_id in knn.places
    }
    return ToxicityModel(terms, knn, _fit_platt_scaling(votes, examples.labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` between 0 and 1, matched predictive ``terms`` and ``evidence``.

    The evidence lists the ``example_id``, ``cosine`` and ``toxic`` label of each neighbour. A score depends only
    on the text, so a training example is among its own neighbours, and ties are broken deterministically.
    A text that is null, empty or has no predictive terms gets no evidence and the lowest score. Every
    row is scored, including duplicates, and other columns are ignored.
    """
    evidence_type = "array<struct<example_id: bigint, cosine: double, toxic: int>>"
    return map_rows(
        docs.select(document_id(), sanitize_text()),
        lambda rows: (
            {"doc_id": row["doc_id"], **model.judge(row["text"])} for row in rows
        ),
        f"doc_id bigint, score double, terms array<string>, evidence {evidence_type}",
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_chars: int
) -> DataFrame:
    """Return a bounded, deduplicated training sample with ``doc_id``, ``text`` and the ``toxic`` label."""
    order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = labels.select(document_id(), F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(*order)
        .limit(max_examples)
    )
    texts = docs.select(document_id(), sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = materialize_low_resource(latest_per_key(texts, ["doc_id"], ["text"]))

    grouped = texts.groupBy(
        F.xxhash64("text"), "toxic", F.length("text").alias("chars")
    )
    deduplicated = materialize_low_resource(
        grouped.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "chars")
    )
    within_limit = with_running_aggregates(
        deduplicated, [], order, ahead=sum_before(F.col("chars"))
    ).filter(F.col("ahead") < max_chars)
    return texts.join(F.broadcast(within_limit.select("doc_id")), "doc_id")


def _count_terms(text: str, vocabulary: Mapping[str, int]) -> Counter[str]:
    return Counter(
        filter(vocabulary.__contains__, _TERM_PATTERN.findall(text.casefold()))
    )


def _select_candidate_terms(texts: DataFrame) -> dict[str, int]:
    """Assign ids to terms that occur in at least two toxic examples and whose toxic rate exceeds the base rate."""

    def extract_distinct_terms(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            {**row, "terms": list(set(_TERM_PATTERN.findall(row["text"].casefold())))}
            for row in rows
        )

    base_rate = texts.agg(F.avg("toxic")).first()[0] or 0.0
    doc_terms = map_rows(
        texts, extract_distinct_terms, "toxic int, terms array<string>"
    ).select("toxic", F.explode("terms"))
    term_stats = doc_terms.groupBy(F.col("col").alias("term")).agg(
        F.count("*").alias("uses"), F.sum("toxic").alias("toxic")
    )
    candidates = term_stats.filter(
        (F.col("toxic") > 1) & (F.col("toxic") > base_rate * F.col("uses"))
    ).select("term")
    return {
        term: term_id
        for term_id, term in enumerate(sorted(candidates.toArrow()["term"].to_pylist()))
    }


def _collect_examples(texts: DataFrame, candidates: dict[str, int]) -> TrainingExamples:
    def vectorize(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            term_counts = _count_terms(row["text"], candidates)
            yield {
                **row,
                "terms": [candidates[term] for term in term_counts],
                "counts": list(term_counts.values()),
            }

    table = map_rows(
        texts,
        vectorize,
        "doc_id bigint, toxic int, terms array<int>, counts array<int>",
    ).toArrow()
    doc_ids, labels, terms, counts = (
        column.combine_chunks() for column in table.sort_by("doc_id").columns
    )
    columns = (
        doc_ids,
        labels,
        terms.value_parent_indices(),
        terms.flatten(),
        counts.flatten(),
    )
    return TrainingExamples(*(column.to_numpy() for column in columns))


def _fit_noisy_or(examples: TrainingExamples, iterations: int = 40) -> np.ndarray:
    """Fit a noisy-OR model by expectation maximisation and return the probability that each term makes a text toxic.

    Responsibility for a toxic label is split among the text's terms, so harmless words that only co-occur
    with an insult are explained away, even across many duplicates of one text.
    """
    doc_freq = np.bincount(examples.terms) + _DOUBT
    toxic_mask = examples.labels[examples.rows] == 1
    rows = examples.rows[toxic_mask]
    terms = examples.terms[toxic_mask]
    strength = np.bincount(terms, minlength=len(doc_freq)) / doc_freq / 2
    leak = 0.01
    for _ in range(iterations):
        non_toxic_probs = np.exp(
            np.bincount(rows, np.log1p(-strength[terms]), len(examples.labels))
        ) * (1 - leak)
        strength = (
            np.bincount(
                terms, strength[terms] / (1 - non_toxic_probs[rows]), len(doc_freq)
            )
            / doc_freq
        )
    return strength


def _apply_platt_scaling(
    votes: np.ndarray | float, slope: float, offset: float
) -> np.ndarray:
    return 1 / (1 + np.exp(-(slope * votes + offset)))


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, reg_param: float = 0.2
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method with bounded steps and weak L2 regularisation towards the prior."""
    inputs = np.column_stack([votes, np.ones(len(votes))])
    params = np.array(_CALIBRATION_PRIOR)
    for _ in range(100):
        probs = _apply_platt_scaling(votes, *params)
        gradient = inputs.T @ (probs - labels) + reg_param * (
            params - _CALIBRATION_PRIOR
        )
        step = np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + reg_param * np.eye(2), gradient
        )
        params -= step / max(1, np.abs(step).max())
    return max(float(params[0]), 0.0), float(params[1])
