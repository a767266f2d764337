"""Incremental load helpers: cursor filtering, pagination, load timestamps and routing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerline.functions.times import format_load_time
from offerline.operators.ordered import with_row_number


def filter_after_cursor(df: DataFrame, cursor: int | None) -> DataFrame:
    """Return rows with ``row_seq`` greater than ``cursor``, or all rows if ``cursor`` is None."""
    return df if cursor is None else df.filter(F.col("row_seq") > cursor)


def get_high_water_mark(df: DataFrame, max_rows: int | None = None) -> int | None:
    """Return the maximum ``row_seq``, optionally within the first ``max_rows`` rows, or None if there are no rows."""
    if max_rows is not None:
        df = with_row_number(df.select("row_seq"), ["row_seq"], "number").filter(
            F.col("number") <= max_rows
        )
    return df.agg(F.max("row_seq")).first()[0]


def paginate(df: DataFrame, page_size: int) -> DataFrame:
    """Add ``page_no``, ``page_pos`` and ``next_cursor``, the cursor to save once the page is delivered.

    Pages are filled in ``row_seq`` order; only the last page may be partial.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one row.")
    row_index = F.col("_number") - 1
    page_columns = {
        "page_no": F.call_function("div", row_index, F.lit(page_size)) + 1,
        "page_pos": (row_index % page_size + 1).cast("int"),
    }
    return (
        with_row_number(df, ["row_seq"], "_number")
        .withColumns(page_columns)
        .withColumn("next_cursor", F.max("row_seq").over(Window.partitionBy("page_no")))
        .drop("_number")
    )


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load time as the constant string column ``current_datetime``."""
    return df.withColumn("current_datetime", F.lit(format_load_time(load_time)))


def route(df: DataFrame, weights: Mapping[str, int]) -> dict[str, DataFrame]:
    """Split rows across targets in proportion to ``weights``, assigning each row to exactly one target.

    Routing depends only on ``row_seq``, so it is deterministic across retries.
    """
    if not weights or min(weights.values()) < 1:
        raise ValueError("Every target needs a share of at least one.")
    bucket = F.pmod("row_seq", F.lit(sum(weights.values())))
    range_ends = dict(zip(weights, accumulate(weights.values()), strict=True))
    return {
        target: df.filter(bucket.between(end - weights[target], end - 1))
        for target, end in range_ends.items()
    }
