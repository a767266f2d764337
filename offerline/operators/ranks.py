"""Exact ranks and quantiles, computed from value counts.

Unlike Spark's exact ``percentile``, these do not hold all of a group's values in one task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.operators.ordered import sum_after, sum_before, with_running_aggregates


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows ``below``, ``at`` and ``above`` each distinct non-null value in each group."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("at"))
    )
    return with_running_aggregates(
        counts_df,
        keys,
        [value_col],
        below=sum_before(F.col("at")),
        above=sum_after(F.col("at")),
    )


def _group_size() -> Column:
    return F.col("below") + F.col("at") + F.col("above")


def _value_at(value_col: str, rank: Column) -> Column:
    contains_rank = rank.between(F.col("below") + 1, F.col("below") + F.col("at"))
    return F.max(F.when(contains_rank, F.col(value_col)))


def quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **probabilities: float
) -> DataFrame:
    """Compute each named quantile per group as the value at one-based rank ``ceil(probability * n)``."""
    quantile_cols = (
        _value_at(value_col, F.ceil(_group_size() * probability)).alias(name)
        for name, probability in probabilities.items()
    )
    return value_counts(df, keys, value_col).groupBy(*keys).agg(*quantile_cols)


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median per group, averaging the middle two values for even counts. Omit all-null groups."""
    middle_rank = (_group_size() + 1) / 2
    median = (
        _value_at(value_col, F.floor(middle_rank))
        + _value_at(value_col, F.ceil(middle_rank))
    ) / 2
    return (
        value_counts(df, keys, value_col).groupBy(*keys).agg(median.alias(output_col))
    )
