"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

Sizes are measured in words. For example, a source whose target is 2.4 times its size contributes two full copies
of every document, plus a fixed-size sample for the remaining 0.4. For that sample, each document draws a uniform
random number and is ranked by the odds ratio of the draw to its inclusion probability. Documents are
selected in rank order until the target is reached. The running total is computed in slices, so a large source
is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.llm.batches import materialize_low_resource
from offerline.llm.documents import WORD_PATTERN, document_key, with_document_key
from offerline.operators.joins import lookup_join
from offerline.operators.ordered import (
    sum_after,
    sum_before,
    with_row_number,
    with_running_aggregates,
)

# A function that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get no weight."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(source_weights)).cast("array<string>"),
            F.lit(list(source_weights.values())),
        )
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
            weight_map[F.col("source")]
        )
        return sources.withColumn("weight", weight.cast("double"))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights to sources round-robin, in code point order with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place")
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("place") - 1) % len(weights)).cast("int"),
        )
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    fraction: float = 1.0,
    max_copies: int = 3,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix. ``docs`` must also have a ``source`` column.

    A budget of ``fraction`` times the total word count is split across sources by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed to the others by weight. The result has
    ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``copies``, ``taken`` (words selected)
    and the join ``key`` for :func:`apply_mix`. A source misses its target by at most half a document.

    The probability of the extra sampled copy is proportional to ``importance``, an expression over ``docs`` such
    as a quality score. It defaults to the square root of the size, which slightly favours long documents.
    Rows with null, negative or non-finite importance are sampled last.

    Draws are hashes of the seed, id, source and text, so results are deterministic. A null source is treated as its
    own source. Documents without words and sources without a positive weight get no copies. Duplicate rows are all
    counted and tie in rank; the cutoff may fall between them. Other columns are ignored, and empty input
    gives an empty plan.
    """
    if fraction < 0 or max_copies < 1:
        raise ValueError(
            "The share may not be negative, and at least one copy must be allowed."
        )
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    importance_col = (
        (F.lit(None) if importance is None else importance)
        .cast("double")
        .alias("importance")
    )
    doc_stats = materialize_low_resource(
        docs.select(
            document_key("source"),
            F.col("source").cast("string"),
            word_count.alias("size"),
            importance_col,
        )
    )
    score = F.sqrt("size") if importance is None else F.col("importance")
    doc_stats = doc_stats.withColumn(
        "importance", F.when((score > 0) & (score < float("inf")), score).otherwise(0.0)
    )

    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("importance") * F.col("size")).alias("mass"),
    )
    targets = _with_targets(
        weighting(materialize_low_resource(sources)), fraction, max_copies
    )
    ranked = (
        lookup_join(doc_stats, targets, ["source"])
        .withColumn("rank", _pareto_rank(seed))
        .drop("importance", "mass")
    )
    running_totals = with_running_aggregates(
        ranked, ["source"], ["rank", "key"], ahead=sum_before(F.col("size"))
    )

    sampled = (F.col("ahead") + F.col("size") / 2 < F.col("remainder")).cast("int")
    copies = F.when(F.col("size") > 0, F.col("certain") + sampled).otherwise(0)
    return running_totals.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as the plan specifies, preserving all columns.

    Rows with the same id, source and text are deduplicated, and the remaining row gets the sum of their copies.
    """
    copy_counts = (
        plan.filter("copies > 0").groupBy("key").agg(F.sum("copies").alias("copies"))
    )
    selected = (
        with_document_key(docs, "source")
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``, split into full copies (``certain``) and leftover words (``remainder``).

    Uses water-filling: sources reach their caps in order of cap divided by weight. Assuming that only the sources
    before a given one are capped gives a candidate number of words per unit weight. The true value is the maximum.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_running_aggregates(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source"],
        full=sum_before(cap),
        later=sum_after(weight),
    )
    words_per_weight = (
        running_totals.agg(
            F.max((budget - F.col("full")) / (weight + F.col("later")))
        ).first()[0]
        or 0.0
    )

    target = F.when(weight > 0, F.least(cap, weight * words_per_weight)).otherwise(0.0)
    full_copies = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    ).cast("int")
    allocation = {
        "target": target,
        "certain": full_copies,
        "remainder": target - full_copies * F.col("source_size"),
    }
    return materialize_low_resource(sources.withColumns(allocation).drop("weight"))


def _pareto_rank(seed: int) -> Column:
    """Return the odds ratio of a row's draw to its inclusion probability: 0 if certain, infinity if impossible."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / float(
        2**52
    )
    # Cast ``mass`` to single precision to mask rounding differences caused by summation order.
    inclusion_prob = F.try_divide(
        F.col("remainder") * F.col("importance"), F.col("mass").cast("float")
    )
    odds_ratio = (draw / (1 - draw)) / (inclusion_prob / (1 - inclusion_prob))
    return (
        F.when(inclusion_prob >= 1, 0.0)
        .when(inclusion_prob > 0, odds_ratio)
        .otherwise(float("inf"))
    )
