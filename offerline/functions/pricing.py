"""Price range parsing and derived business metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerline.functions.numbers import null_to_zero, to_number

RANGE_SEPARATOR = " - "
# Inclusive upper bound on stock value for each price tier, in ascending order. Higher values get TOP_TIER.
TIER_THRESHOLDS = {"Low": 50, "Medium": 200}
TOP_TIER = "High"
# Days in transit after dispatch.
TRANSIT_DAYS = 3


def parse_range_bounds(text: Column) -> tuple[Column, Column]:
    """Parse the lower and upper bounds of a range such as '4.10 - 9.35'.

    A missing or non-numeric part is null, so a single price has no upper bound. Parts
    after the second are ignored.
    """
    low, high = (
        F.split_part(text, F.lit(RANGE_SEPARATOR), F.lit(part_number))
        for part_number in (1, 2)
    )
    return to_number(low), to_number(high)


def stock_value(quantity: Column, min_price: Column, max_price: Column) -> Column:
    """Compute the value of the units in stock at the midpoint of the price range."""
    return quantity * (max_price + min_price) / 2


def discount_percent(price: Column, discounted_price: Column) -> Column:
    """Compute the discount as a percentage of ``price``: negative for a markup, 0 if there is no price."""
    return null_to_zero(F.try_divide(price - discounted_price, price) * 100)


def price_tier(
    value: Column, limits: Mapping[str, float] = TIER_THRESHOLDS, top: str = TOP_TIER
) -> Column:
    """Return the first tier whose limit the value does not exceed, falling back to ``top``."""
    return F.coalesce(
        *(F.when(value <= limit, tier) for tier, limit in limits.items()), F.lit(top)
    )


def delivery_days(dispatch_days: Column, transit_days: float = TRANSIT_DAYS) -> Column:
    """Compute the number of days from order to delivery."""
    return dispatch_days + transit_days
