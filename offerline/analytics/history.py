"""Time series reports on sales, stock, prices and retention, built from daily item snapshots.

All windows run over days or weeks, so their size is bounded by the date range rather than the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerline.functions.numbers import null_to_zero, positive
from offerline.functions.times import week_start
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.offers import item_day_window
from offerline.operators.ordered import last_non_null_before, with_running_aggregates
from offerline.schemas import MESSAGE_ORDER, MESSAGE_POSITION
from offerline.scratch import materialize


def compute_seller_daily_units(snapshots: DataFrame) -> DataFrame:
    """Compute units sold and estimated revenue per seller and day, with a rolling 7-day sum of units.

    ``sales`` is cumulative. Only increases over an item's previous maximum are counted, which avoids
    double counting when the total drops and then recovers.
    """
    prev_max = F.max("sales").over(
        item_day_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = snapshots.filter(F.col("sales") > 0).withColumn(
        "gain", F.greatest(F.col("sales") - prev_max, F.lit(0.0))
    )
    window_7d = (
        Window.partitionBy("seller_sellerid")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(-6, 0)
    )
    return (
        drop_missing_required(deltas, ["seller_sellerid"])
        .groupBy("seller_sellerid", "snapshot_date")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("gain").alias("units_sold"),
            F.sum(F.col("gain") * null_to_zero(F.col("min_promotionprice"))).alias(
                "revenue"
            ),
        )
        .withColumn("units_7d", F.sum("units_sold").over(window_7d))
    )


def find_stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Find each item's runs of consecutive out-of-stock snapshots and the date it was next seen in stock."""
    # Gaps and islands: a stockout and the snapshot that ends it have the same count of preceding in-stock snapshots.
    period_id = F.count_if("available").over(
        item_day_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    stockout_date = F.when(~F.col("available"), F.col("snapshot_date"))
    return (
        drop_missing_required(snapshots, ["available"])
        .withColumn("spell", period_id)
        .groupBy("itemid", "spell")
        .agg(
            F.min(stockout_date).alias("start_date"),
            F.max(stockout_date).alias("last_date"),
            F.count(stockout_date).alias("snapshots"),
            F.min_by("seller_sellerid", stockout_date).alias("seller_sellerid"),
            F.max(F.when(F.col("available"), F.col("snapshot_date"))).alias(
                "back_date"
            ),
        )
        .filter(F.col("snapshots") > 0)
        .withColumn("days_out", F.datediff("back_date", "start_date"))
        .drop("spell")
    )


def _get_latest_per_week(snapshots: DataFrame, column: str) -> DataFrame:
    by_week = snapshots.groupBy(
        "itemid", week_start(F.col("snapshot_date")).alias("week_start")
    )
    return by_week.agg(F.max_by(column, "snapshot_date").alias(column))


def _item_week_window() -> WindowSpec:
    return Window.partitionBy("itemid").orderBy("week_start")


def compute_chained_price_index(snapshots: DataFrame) -> DataFrame:
    """Compute a weekly chained Jevons price index from items priced in both the current and previous week."""
    prices = _get_latest_per_week(
        snapshots.filter(F.col("min_promotionprice") > 0), "min_promotionprice"
    )
    log_price = F.log("min_promotionprice")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(_item_week_window())) == 7
    )
    weekly_ratios = (
        prices.withColumn(
            "change",
            F.when(
                is_consecutive, log_price - F.lag(log_price).over(_item_week_window())
            ),
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("priced_items"),
            F.count("change").alias("matched_items"),
            F.exp(null_to_zero(F.avg("change"))).alias("link_ratio"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per week.
    return weekly_ratios.withColumn(
        "price_index", 100 * F.product("link_ratio").over(Window.orderBy("week_start"))
    )


def build_weekly_cohorts(snapshots: DataFrame) -> DataFrame:
    """Group items into cohorts by first week seen, and count seen and available items in that and each later week."""
    cohort_counts = materialize(
        _get_latest_per_week(snapshots, "available")
        .withColumn("cohort_week", F.min("week_start").over(_item_week_window()))
        .groupBy("cohort_week", "week_start")
        .agg(
            F.count("*").alias("seen_items"),
            F.count_if("available").alias("available_items"),
        )
    )
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    date_spine = (
        cohort_counts.filter(F.col("cohort_week") == F.col("week_start"))
        .withColumn("last_week", cohort_counts.select(F.max("week_start")).scalar())
        .select(
            "cohort_week",
            F.posexplode(weeks).alias("weeks_after", "week_start"),
            F.col("seen_items").alias("cohort_items"),
        )
    )
    return (
        date_spine.join(cohort_counts, ["cohort_week", "week_start"], "left")
        .fillna(0, ["seen_items", "available_items"])
        .withColumn("retention", F.col("seen_items") / F.col("cohort_items"))
        .drop("week_start")
    )


def asof_join_snapshots(enriched: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each accepted message to its item's latest priced snapshot as of the send time.

    Messages and snapshots are unioned into one timeline per item, which avoids join fan-out:
    each message is paired with at most one snapshot.
    """
    messages = enriched.select(
        *MESSAGE_ORDER,
        "itemid",
        F.col("promotionprice_min").alias("live_price"),
        "sales",
    )
    priced_snapshots = snapshots.filter(F.col("min_promotionprice") > 0).select(
        "itemid",
        F.col("loaded_at").alias("sent_at"),
        F.struct(
            "loaded_at", F.col("min_promotionprice").alias("staged_price"), "sales"
        ).alias("snapshot"),
    )
    timeline = messages.distinct().unionByName(
        priced_snapshots, allowMissingColumns=True
    )
    # Snapshots have null position columns, so they sort before messages with the same timestamp.
    matched = with_running_aggregates(
        timeline,
        ["itemid"],
        MESSAGE_ORDER,
        known=last_non_null_before(F.col("snapshot")),
    )
    return matched.filter(F.isnull("snapshot")).select(
        *MESSAGE_POSITION,
        "itemid",
        "sent_at",
        "live_price",
        "known.loaded_at",
        "known.staged_price",
        (F.col("live_price") / F.col("known.staged_price")).alias("price_ratio"),
        (F.col("sales") - positive(F.col("known.sales"))).alias("units_since"),
    )
