"""Exact Jaccard similarity joins on word sets, using prefix filtering.

Each set is sorted by ascending word frequency. Two sets with at least ``n`` words in common must
then share two among the first ``size - n + 2`` words of each (Bayardo, Ma and Srikant, 2007; Wang,
Li and Feng, 2012), so only sets that share a pair of prefix words are compared. Frequent words
outside the prefix generate no candidates, and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.evaluation import with_pushdown_barrier, bind_once
from offerline.functions.numbers import null_to_zero
from offerline.operators.joins import fan_out_join, lookup_join
from offerline.scratch import materialize

# Larger sets are indexed by single words, because they would generate too many word pairs.
_MAX_PAIR_INDEXED_SIZE = 32
# Most pairs need only a cheap bitmap check, so tiles must be large to justify the shuffle cost.
_TILE_ROWS = 8192
# Widens bounds so that floating-point rounding never prunes a pair right at the threshold.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Bitmap:
    """A set hashed into the bits of ``width`` integer columns, giving a cheap upper bound on set overlap.

    In a joined pair of rows, the second row's columns have the ``other_`` prefix.
    """

    name: str
    width: int

    def added_to(self, df: DataFrame, elements: Column) -> DataFrame:
        """Add the bitmap columns for an array of distinct elements."""
        bit_positions = F.transform(
            elements, lambda element: F.pmod(F.hash(element), F.lit(64 * self.width))
        )

        def build_segment(index: int) -> Column:
            def set_bit(acc: Column, position: Column) -> Column:
                in_segment = (F.shiftright(position, 6) == index).cast("bigint")
                return acc.bitwiseOR(
                    F.call_function("shiftleft", in_segment, position % 64)
                )

            return null_to_zero(
                F.aggregate("_places", F.lit(0).cast("bigint"), set_bit)
            )

        segment_cols = {
            f"{self.name}_{index}": build_segment(index) for index in range(self.width)
        }
        size = null_to_zero(F.array_size("_places"))
        bits_set = reduce(add, map(F.bit_count, segment_cols))
        count_cols = {f"{self.name}_size": size, f"{self.name}_hidden": size - bits_set}
        return (
            df.withColumn("_places", bit_positions)
            .withColumns(segment_cols)
            .withColumns(count_cols)
            .drop("_places")
        )

    def overlap_ceiling(self) -> Column:
        """Return an upper bound on a pair's overlap: the common bits plus an allowance for hash collisions."""
        common_bit_counts = (
            F.bit_count(left.bitwiseAND(right))
            for left, right in map(self._of_both, range(self.width))
        )
        # Summing as doubles avoids overflow checks.
        return reduce(
            add, common_bit_counts, F.least(*self._of_both("hidden")).cast("double")
        )

    def total_size(self) -> Column:
        """Return the sum of a pair's set sizes."""
        left_size, right_size = self._of_both("size")
        return left_size.cast("double") + right_size

    def jaccard_ceiling(self) -> Column:
        """Return an upper bound on a pair's Jaccard similarity."""
        total = self.total_size()
        return null_to_zero(
            F.try_divide(total, total - self.overlap_ceiling()) - (1 - FLOAT_TOLERANCE)
        )

    def _of_both(self, suffix: int | str) -> tuple[Column, Column]:
        return F.col(f"{self.name}_{suffix}"), F.col(f"other_{self.name}_{suffix}")


_WORD_BITMAP = Bitmap("_word_bits", 6)


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (intersection over union) of two sets, or null if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.try_divide(overlap, F.size(left) + F.size(right) - overlap)


def similarity_self_join(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of distinct sets with a similarity of at least ``threshold``, which must exceed 1/2.

    ``sets_df`` has one row per distinct set of ``words``, identified by ``set_id``. The result has
    one row per pair, with columns ``set_a``, ``set_b`` and ``similarity``.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("The threshold must be above 1/2 and at most 1.")
    # Each set is shuffled many times, so use a compact numeric id to reduce shuffle size.
    sets_df = materialize(sets_df.withColumn("id", F.monotonically_increasing_id()))
    signatures_df = materialize(
        _signatures(_sort_words_by_frequency(sets_df), threshold)
    )

    def select_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            "signature",
            *(
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("id", "size", "reach")
            ),
        )

    # The smaller set of each pair is indexed, and the larger one probes the index.
    min_overlap = _ceil_fraction(
        F.col("size_a") + F.col("size_b"), threshold / (1 + threshold)
    )
    candidates_df = (
        fan_out_join(
            select_with_suffix(signatures_df, "b"),
            select_with_suffix(signatures_df.filter("filed"), "a"),
            ["signature"],
        )
        .filter(F.struct("size_a", "id_a") < F.struct("size_b", "id_b"))
        .filter(F.least("reach_a", "reach_b") >= min_overlap)
        .select("id_a", "id_b")
        .distinct()
    )
    for suffix in "ab":
        words_df = sets_df.select("id", "set_id", "words").toDF(
            f"id_{suffix}", f"set_{suffix}", f"words_{suffix}"
        )
        candidates_df = candidates_df.join(words_df, f"id_{suffix}")
    scored_df = candidates_df.select(
        "set_a",
        "set_b",
        jaccard(F.col("words_a"), F.col("words_b")).alias("similarity"),
    )
    return scored_df.filter(F.col("similarity") >= float(threshold))


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    row_threshold: Column | None = None,
    pair_threshold: Column | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join left and right rows whose similarity is at least ``threshold``, which can be any value in (0, 1].

    Both sides have sets of ``words``. The result has the left columns, the right columns prefixed with ``other_``,
    and ``similarity``. ``row_threshold`` raises the threshold per left row, and ``pair_threshold``, which should be
    cheap to evaluate, raises it per pair. Words are compared only if the bitmap upper bound meets the threshold.

    Similar sets may share just one word here, so the join key is a single word. If ``within`` names columns
    that must match, those are used as the join keys instead.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    left_cols = left.columns
    right_cols = [f"other_{name}" for name in right.columns]
    min_similarity = (
        F.lit(float(threshold))
        if row_threshold is None
        else F.greatest(F.lit(float(threshold)), row_threshold)
    )
    left, right = (
        _WORD_BITMAP.added_to(df.filter(F.size("words") > 0), F.col("words"))
        for df in (left, right)
    )
    left, right = left.withColumn("_least", min_similarity), right.toDF(
        *(f"other_{name}" for name in right.columns)
    )
    if within:
        left = left.withColumn("_rarer", F.slice("words", 1, 0))
        right = right.withColumns({name: F.col(f"other_{name}") for name in within})
    else:
        right = right.withColumn("_word", F.explode("other_words"))
        left = materialize(_prefix_probes(left, right))
        right = right.join(
            materialize(left.select("_word").distinct()), "_word", "left_semi"
        )

    def meets_threshold(similarity: Column) -> Column:
        meets_row_threshold = similarity >= F.col("_least")
        return (
            meets_row_threshold
            if pair_threshold is None
            else meets_row_threshold & (similarity >= pair_threshold)
        )

    total_size = F.size("words") + F.size("other_words")
    overlap = F.size(F.array_intersect("words", "other_words"))
    # Score each pair only on its rarest shared word to avoid duplicates.
    is_first_match = ~F.arrays_overlap("_rarer", "other_words")
    similarity = F.when(
        is_first_match,
        bind_once(
            overlap, lambda shared_count: shared_count / (total_size - shared_count)
        ),
    )
    left = left.withColumn(
        "_share", F.col("_least") / (1 + F.col("_least")) - FLOAT_TOLERANCE
    )
    bitmap_cols = [
        name for name in right.columns if name.startswith(f"other_{_WORD_BITMAP.name}")
    ]
    return (
        fan_out_join(
            left, right, within or ["_word"], _TILE_ROWS, sifted_by=bitmap_cols
        )
        .filter(
            _WORD_BITMAP.overlap_ceiling()
            >= F.col("_share") * _WORD_BITMAP.total_size()
        )
        .withColumn("_ceiling", with_pushdown_barrier(_WORD_BITMAP.jaccard_ceiling()))
        .filter(meets_threshold(F.col("_ceiling")))
        .withColumn("similarity", with_pushdown_barrier(similarity))
        .filter(meets_threshold(F.col("similarity")))
        .select(*left_cols, *right_cols, "similarity")
    )


def _prefix_probes(sets_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Explode each set into one row per prefix ``_word``, with the words ranked before it in ``_rarer``."""
    frequencies_df = materialize(index_df.groupBy("_word").count())
    exploded_df = materialize(sets_df.select("words").distinct()).withColumn(
        "_word", F.explode("words")
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("count", "_word")))["_word"]
    sorted_sets_df = (
        lookup_join(exploded_df, frequencies_df, ["_word"])
        .groupBy("words")
        .agg(sorted_words.alias("_shared"))
    )
    return (
        sets_df.join(sorted_sets_df, "words")
        .select("*", F.posexplode("_shared").alias("_place", "_word"))
        .filter(
            (F.size("_shared") - F.col("_place")) / F.size("words") >= F.col("_least")
        )
        .select(
            *sets_df.columns,
            "_word",
            F.slice("_shared", 1, F.col("_place")).alias("_rarer"),
        )
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ``size * fraction``, rounded up to an integer."""
    return F.ceil(size * fraction.numerator / fraction.denominator).cast("int")


def _sort_words_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Return each set's ``size`` and, in ``shared``, the hashes of its words found in other sets, rarest first."""
    exploded_df = sets_df.select(
        "id", F.size("words").alias("size"), F.explode("words").alias("word")
    )
    frequencies_df = materialize(
        exploded_df.groupBy("word").count().filter("count > 1")
    )
    sorted_words = F.sort_array(
        F.collect_list(F.struct("count", F.xxhash64("word").alias("code")))
    )
    return (
        lookup_join(exploded_df, frequencies_df, ["word"])
        .groupBy("id", "size")
        .agg(sorted_words["code"].alias("shared"))
    )


def _signatures(sorted_sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the word and word-pair signatures used to probe for smaller sets; ``filed`` marks those to index.

    ``reach`` is an upper bound on the overlap with a set whose first shared words are those of the signature.
    """
    size = F.col("size")
    position = F.col("place")
    word = F.col("word")
    min_probe_overlap = _ceil_fraction(size, threshold)
    min_index_overlap = _ceil_fraction(size, 2 * threshold / (1 + threshold))
    remaining = F.size("shared") - position
    exploded_df = sorted_sets_df.select(
        "*", F.posexplode("shared").alias("place", "word")
    )

    word_signatures_df = exploded_df.filter(
        (size > _MAX_PAIR_INDEXED_SIZE) & (remaining >= min_probe_overlap)
    ).select(
        "id",
        size,
        word.alias("signature"),
        remaining.alias("reach"),
        (remaining >= min_index_overlap).alias("filed"),
    )
    pair_signatures_df = (
        exploded_df.filter(
            (min_probe_overlap <= _MAX_PAIR_INDEXED_SIZE)
            & (remaining + 1 >= min_probe_overlap)
        )
        .withColumn("rarer", F.explode(F.slice("shared", 1, position)))
        .select(
            "id",
            size,
            F.xxhash64("rarer", word).alias("signature"),
            (remaining + 1).alias("reach"),
            (
                (size <= _MAX_PAIR_INDEXED_SIZE) & (remaining + 1 >= min_index_overlap)
            ).alias("filed"),
        )
    )
    return word_signatures_df.unionByName(pair_signatures_df)
