"""Helpers that stop Spark from evaluating an expensive expression, such as a parse, more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a value for use in a select, so that downstream filters on it are not pushed down.

    Spark inlines a projected expression into each filter on it, but does not inline generator output.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating the value once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
