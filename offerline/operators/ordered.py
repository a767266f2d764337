"""Skew-tolerant row numbers, running aggregates and lag/lead values.

A standard window sends each group to one task, which fails when one item or one shard holds much of
the data. Large groups are therefore range-partitioned by (group, order) into slices of roughly equal
size. Windows run within each slice and are combined with the group's partial aggregates from other
slices, which take at most two rows per slice. All other groups use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerline.functions.numbers import null_to_zero
from offerline.operators.joins import null_safe_join, lookup_join
from offerline.scratch import materialize
from offerline.session import partition_bytes, shuffle_partitions

_SLICE, _PLACE = "_slice", "_place"
# monotonically_increasing_id stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
# Estimated row size, used to detect groups that exceed Spark's target partition size.
_ROW_BYTES = 64


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that strictly precede, or strictly follow, the current row."""

    value: Column
    after: bool
    # Aggregates a window frame of rows or of per-slice partial aggregates.
    over_frame: Callable[[Column], Column]
    # Computes a group's partial aggregate for one slice.
    over_slice: Callable[[Column], Column]
    # Merges the result from the current slice with the result from the other slices.
    combine: Callable[[Column, Column], Column]


def _running_sum(value: Column, after: bool) -> RunningAggregate:
    return RunningAggregate(
        value,
        after,
        F.sum,
        F.sum,
        lambda local, carry: null_to_zero(local) + null_to_zero(carry),
    )


def _nearest_non_null(value: Column, after: bool) -> RunningAggregate:
    boundary_agg = F.min_by if after else F.max_by
    return RunningAggregate(
        value,
        after,
        over_frame=lambda values: F.last(values, ignorenulls=True),
        over_slice=lambda values: boundary_agg(
            values, F.when(values.isNotNull(), F.col(_PLACE))
        ),
        combine=F.coalesce,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return _running_sum(value, after=False)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over all following rows, or 0 if there are none."""
    return _running_sum(value, after=True)


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum over all preceding rows."""
    return RunningAggregate(value, False, F.min, F.min, F.least)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over all preceding rows."""
    return RunningAggregate(value, False, F.max, F.max, F.greatest)


def last_non_null_before(value: Column) -> RunningAggregate:
    """Return the previous non-null value. Wrap it in a struct to get the previous row's value, even if null."""
    return _nearest_non_null(value, after=False)


def following(value: Column) -> RunningAggregate:
    """Return the next non-null value."""
    return _nearest_non_null(value, after=True)


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows, add their partition id and index, and materialize to keep the boundaries stable."""
    position_cols = {_SLICE: F.spark_partition_id(), _PLACE: row_index_in_partition()}
    return materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )


def _window_spec(
    partition_cols: Sequence[str], order_col: str, after: bool
) -> WindowSpec:
    # Reverse the sort for following rows, because an expanding frame is evaluated in linear time.
    order = F.desc(order_col) if after else F.asc(order_col)
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, partitioned by ``keys`` and sorted by ``order``.

    Without keys, all rows form one group. Ties in ``order`` are ordered nondeterministically,
    so end it with a unique column or aggregate the ties first.
    """
    if not keys:
        return _running_over_range_partitions(
            df.withColumn("_group", F.lit(0)), ["_group"], order, aggregates
        ).drop("_group")
    max_group_rows = partition_bytes(df.sparkSession) // _ROW_BYTES
    skewed_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_group_rows)
        .select(*keys)
    )
    if skewed_keys.isEmpty():
        return _running_over_window(df, keys, order, aggregates)
    skewed_keys = materialize(skewed_keys)
    non_skewed_df = _running_over_window(
        lookup_join(df, skewed_keys, keys, "left_anti"), keys, order, aggregates
    )
    return non_skewed_df.unionByName(
        _running_over_range_partitions(
            lookup_join(df, skewed_keys, keys, "left_semi"), keys, order, aggregates
        )
    )


def _running_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    numbered_df = df.withColumn(
        _PLACE, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    result_cols = {
        name: agg.combine(
            agg.over_frame(agg.value).over(_window_spec(keys, _PLACE, agg.after)),
            F.lit(None),
        )
        for name, agg in aggregates.items()
    }
    return numbered_df.withColumns(result_cols).drop(_PLACE)


def _running_over_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    partitioned_df = _range_partition(df, [*keys, *order])

    # A group that spans multiple slices must be the first group of a later slice.
    boundary_keys = partitioned_df.filter(
        (F.col(_PLACE) == 0) & (F.col(_SLICE) > 0)
    ).select(*keys)
    spanning_df = null_safe_join(
        partitioned_df, F.broadcast(boundary_keys), keys, "left_semi"
    )
    partials_df = spanning_df.groupBy(*keys, _SLICE).agg(
        *(agg.over_slice(agg.value).alias(name) for name, agg in aggregates.items())
    )

    carry_cols, result_cols = {}, {}
    for name, agg in aggregates.items():
        carry_cols[f"_far_{name}"] = agg.over_frame(F.col(name)).over(
            _window_spec(keys, _SLICE, agg.after)
        )
        local = agg.over_frame(agg.value).over(
            _window_spec([*keys, _SLICE], _PLACE, agg.after)
        )
        result_cols[name] = agg.combine(local, F.col(f"_far_{name}"))
    carry_df = partials_df.withColumns(carry_cols).drop(*aggregates)
    # Hash partitioning could reintroduce skew by sending several slices of a large group to one task.
    repartitioned_df = partitioned_df.repartitionById(
        shuffle_partitions(df.sparkSession), _SLICE
    )
    joined_df = null_safe_join(
        repartitioned_df, F.broadcast(carry_df), [*keys, _SLICE], "left"
    )
    return joined_df.withColumns(result_cols).drop(_SLICE, _PLACE, *carry_cols)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive global row number starting at 1, collecting only per-partition counts to the driver."""
    partitioned_df = _range_partition(df, order)
    row_counts = dict(partitioned_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = F.get(F.lit(list(offsets)).cast("array<bigint>"), F.col(_SLICE))
    return partitioned_df.select(
        *df.columns, (offset + F.col(_PLACE)).alias(output_col)
    )
