"""A star schema loaded incrementally from the topic."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.identity import sha256_digest
from offerline.operators.cleaning import clean, drop_missing_required
from offerline.operators.messages import decode
from offerline.operators.star import build_fact, join_dimensions
from offerline.parallel import run_in_parallel
from offerline.schemas import (
    CLEANED,
    DIMENSIONS,
    FACT,
    MESSAGE,
    MESSAGE_ORDER,
    Dimension,
)
from offerline.scratch import materialize
from offerline.sources.tables import KeyedTable, AppendOnlyTable
from offerline.streaming.live import LiveView
from offerline.streaming.scope import BUCKET_COLUMN, in_matching_buckets, with_bucket


class LiveWarehouse(LiveView):
    """A live view that cleans messages with the batch rules and loads four dimensions and a fact table.

    Dimension rows are versioned by message timestamp and position, so a late message never
    overwrites a newer one. Fact rows are stored with a digest. Each batch appends only rows whose
    digest is not already stored, so readers do not need to deduplicate.
    """

    keys = ("digest",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.result = AppendOnlyTable(spark, f"{path}/result", [BUCKET_COLUMN])
        self.dimensions = {
            dimension: KeyedTable(
                spark,
                f"{path}/{dimension.name}",
                [dimension.key],
                version=MESSAGE_ORDER,
            )
            for dimension in DIMENSIONS
        }

    def seed(self, snapshots: Mapping[Dimension, DataFrame]) -> None:
        """Seed uninitialized dimensions from snapshots, with null versions so any message overrides them."""
        null_version_cols = [
            F.lit(None).cast(MESSAGE[name].dataType).alias(name)
            for name in MESSAGE_ORDER
        ]
        self._merge(
            {
                dimension: df.select(*dimension.columns, *null_version_cols)
                for dimension, df in snapshots.items()
                if not self.dimensions[dimension].exists()
            }
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        return clean(decode(messages)).select(*MESSAGE_ORDER, *CLEANED.names)

    def apply(self, batch: DataFrame) -> None:
        cleaned = materialize(batch)
        self._merge(
            {
                dimension: cleaned.select(*dimension.columns, *MESSAGE_ORDER)
                for dimension in DIMENSIONS
            }
        )
        self._add_facts(build_fact(cleaned))

    def read(self) -> DataFrame:
        """Return the fact table joined to its four dimensions."""
        fact = self.result.read().select(*FACT.names)
        return join_dimensions(
            fact,
            {dimension: table.read() for dimension, table in self.dimensions.items()},
        )

    def _add_facts(self, facts: DataFrame) -> None:
        facts = with_bucket(
            facts.withColumn("digest", sha256_digest(F.to_json(F.struct(*FACT.names)))),
            "digest",
        )
        if self.result.exists():
            facts = materialize(facts)
            existing_digests = (
                self.result.read().filter(in_matching_buckets(facts)).select("digest")
            )
            facts = materialize(
                facts.join(
                    existing_digests.join(facts, "digest", "left_semi"),
                    "digest",
                    "left_anti",
                )
            )
            if facts.isEmpty():
                return
        self.result.append(facts)

    def _merge(self, updates: Mapping[Dimension, DataFrame]) -> None:
        upserts = (
            partial(
                self.dimensions[dimension].upsert,
                drop_missing_required(df, [dimension.key]),
            )
            for dimension, df in updates.items()
        )
        run_in_parallel(self.spark, *upserts)
