"""Training corpus pipeline: quality filtering, document and passage deduplication, source mixing and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.llm.batches import materialize_low_resource
from offerline.llm.bpe import encode
from offerline.llm.fertility import evaluate_quality, drop_rejected_documents
from offerline.llm.jaccard import deduplicate_by_group, near_duplicate_groups
from offerline.llm.mixing import apply_mix, cyclic_weights, plan_mix
from offerline.llm.queries import SOURCE_WEIGHTS
from offerline.llm.repeats import find_repeated_spans, deduplicate_passages
from offerline.sources.dataset import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped as too short."""
    return drop_rejected_documents(docs, evaluate_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. A text with no words forms its own group."""
    return deduplicate_by_group(docs, near_duplicate_groups(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and recompute ``n_chars``.

    Documents made up entirely of such passages are dropped. Null texts, empty texts and duplicate rows are kept.
    """
    return deduplicate_passages(docs, find_repeated_spans(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, preserving their ids. Texts with no words are excluded."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and ``n_tokens``. Null or empty text yields no token ids."""
    return encode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Every stage except the last preserves its input columns, regardless of their names, and passes empty input through.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_low_resource(stage(spark, docs, sf_dir))
    return docs
