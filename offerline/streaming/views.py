"""Registry of live views by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from offerline.operators.offers import get_latest_offers
from offerline.schemas import DIMENSIONS
from offerline.sources.dataset import read_table
from offerline.streaming.alerts import PriceDrops, RestockWaits
from offerline.streaming.bursts import DeduplicatedMessages, SellerSessions
from offerline.streaming.catalog import HistoryComparison, LiveCatalog
from offerline.streaming.dashboards import (
    CategoryWindows,
    FrequentKeys,
    TierWindows,
    TrendingItems,
)
from offerline.streaming.live import LiveView
from offerline.streaming.warehouse import LiveWarehouse

LIVE_VIEWS: dict[str, type[LiveView]] = {
    "catalog": LiveCatalog,
    "category-windows": CategoryWindows,
    "frequent-keys": FrequentKeys,
    "history-comparison": HistoryComparison,
    "price-drops": PriceDrops,
    "restock-waits": RestockWaits,
    "seller-sessions": SellerSessions,
    "tier-windows": TierWindows,
    "trending-items": TrendingItems,
    "warehouse": LiveWarehouse,
    "without-retries": DeduplicatedMessages,
}


def open_view(
    spark: SparkSession, name: str, path: str, history: str | None = None
) -> LiveView:
    """Open the named view at ``path``, reusing any state from a previous run.

    ``history`` is a directory of tables used to seed the catalog and warehouse views, and as the
    baseline for the history comparison view.
    """
    view_class = LIVE_VIEWS[name]
    if view_class is HistoryComparison:
        if history is None:
            raise ValueError(
                f"The view {name} needs the folder with the warehouse's tables."
            )
        tables = (
            read_table(spark, history, table)
            for table in ("wh_fact", "wh_product", "wh_seller")
        )
        return HistoryComparison(spark, path, *tables)

    view = view_class(spark, path)
    if history and isinstance(view, LiveCatalog):
        view.seed(get_latest_offers(read_table(spark, history, "listings")))
    if history and isinstance(view, LiveWarehouse):
        view.seed(
            {
                dimension: read_table(spark, history, f"wh_{dimension.name}")
                for dimension in DIMENSIONS
            }
        )
    return view
