"""Queries that run the LLM operators on a dataset. Each takes a Spark session and the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.llm.batches import materialize_low_resource
from offerline.llm.bpe import encode
from offerline.llm.fertility import evaluate_quality
from offerline.llm.jaccard import near_duplicate_groups
from offerline.llm.mixing import cyclic_weights, plan_mix
from offerline.llm.repeats import remove_repeats, find_repeated_spans
from offerline.llm.search import quantize, search_top_k
from offerline.llm.toxicity import fit_toxicity, score_toxicity
from offerline.llm.warc import read_archives, resolve_revisits, write_archives
from offerline.scratch import create_scratch_folder
from offerline.sources.dataset import read_table

SOURCE_WEIGHTS = (1, 2, 3)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Round-trip pages through WARC files in ``folder`` and return metadata on each record and its resolved payload."""
    folder = folder or create_scratch_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), folder)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records_df = materialize_low_resource(
        read_archives(spark, folder).withColumns(payload_columns).drop("payload")
    )
    return resolve_revisits(records_df, *payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encode(read_table(spark, data_dir, "documents"), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by quantised inner product for each id divisible by 20."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a fifth of the ids for model evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_toxicity(docs_df, model)
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, "terms", "evidence"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation, with source weights cycling through 1, 2, 3 and at most three epochs."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).drop("key")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and return each document with its removed spans."""
    docs_df = read_table(spark, data_dir, "documents")
    return remove_repeats(docs_df, find_repeated_spans(docs_df))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and token metrics, and whether it passes the quality filters."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop("key")
