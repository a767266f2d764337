"""Demand models built on daily snapshots: sales forecasts, stockout risk and price elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerline.functions.numbers import finite, null_to_zero, positive
from offerline.models.fitting import fit_logistic_regression, held_out, safe_log
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.offers import item_day_window
from offerline.scratch import materialize

HORIZON_DAYS = 7
# Minimum sum of squared log-price deviations needed to estimate a category's elasticity.
MIN_PRICE_SPREAD = 1e-9


def predict_stockout_risk(snapshots: DataFrame) -> DataFrame:
    """For each in-stock snapshot, predict the probability that the item is unavailable when next seen within a week.

    The features are the stock level, its change and the item's historical stockout rate, all computed
    as of the snapshot date.
    """
    day_window = item_day_window()
    within_horizon = (
        F.datediff(F.lead("snapshot_date").over(day_window), "snapshot_date")
        <= HORIZON_DAYS
    )
    log_stock = safe_log(F.col("sku_quantity"))
    features = {
        "stock": log_stock,
        "scarcity": 1 / (1 + positive(F.col("sku_quantity"))),
        "stock_change": log_stock - F.lag(log_stock).over(day_window),
        "share_out": F.avg((~F.col("available")).cast("int")).over(day_window),
    }
    features_df = materialize(
        drop_missing_required(snapshots, ["available"])
        .withColumns(
            {
                "ran_out": F.when(
                    within_horizon, ~F.lead("available").over(day_window)
                ),
                **features,
            }
        )
        .filter("available")
        .select(
            "itemid",
            "snapshot_date",
            "ran_out",
            held_out().alias("held_out"),
            *features,
        )
    )
    risk = fit_logistic_regression(
        features_df.filter(~F.col("held_out")),
        "ran_out",
        [F.col(name) for name in features],
    )
    return features_df.withColumn("risk", risk).drop(*features)


def forecast_sales(snapshots: DataFrame) -> DataFrame:
    """Forecast each item's units sold over the next week, and backtest the method on its latest snapshot.

    The forecast extrapolates the item's average daily sales rate. The rate uses peak cumulative sales,
    since late-arriving rows can make the total appear to decrease. An item with a single snapshot uses
    the marketplace's relative rate, scaled by its own sales. The backtest uses only the item's earlier snapshots.
    """
    sales = F.col("sales")
    snapshot_date = F.col("snapshot_date")
    is_earlier = F.col("is_earlier")
    item_stats = materialize(
        snapshots.filter(sales > 0)
        .withColumn(
            "is_earlier", F.lead(snapshot_date).over(item_day_window()).isNotNull()
        )
        .groupBy("itemid")
        .agg(
            F.count("*").alias("snapshots"),
            F.max(snapshot_date).alias("last_date"),
            F.max_by(sales, snapshot_date).alias("last_sales"),
            F.min(snapshot_date).alias("first_date"),
            F.min_by(sales, snapshot_date).alias("first_sales"),
            F.max(finite(sales)).alias("peak"),
            F.max(F.when(is_earlier, snapshot_date)).alias("earlier_date"),
            F.max(F.when(is_earlier, finite(sales))).alias("earlier_peak"),
        )
    )
    sales_delta = finite(F.col("peak") - F.col("first_sales"))
    elapsed_days = F.datediff("last_date", "first_date")
    market_rate = item_stats.select(
        F.try_divide(F.sum(sales_delta / F.col("peak")), F.sum(elapsed_days))
    ).scalar()
    daily_rate = F.coalesce(
        F.try_divide(sales_delta, elapsed_days), market_rate * F.col("peak")
    )

    earlier_peak = F.col("earlier_peak")
    earlier_rate = F.try_divide(
        earlier_peak - F.col("first_sales"), F.datediff("earlier_date", "first_date")
    )
    backtest = finite(
        earlier_peak + earlier_rate * F.datediff("last_date", "earlier_date")
    )
    return item_stats.select(
        "itemid",
        "snapshots",
        "last_date",
        "last_sales",
        F.when(F.col("snapshots") >= 3, F.coalesce(backtest, earlier_peak)).alias(
            "backtest_sales"
        ),
        null_to_zero(finite(daily_rate * HORIZON_DAYS)).alias("forecast_units"),
    )


def estimate_category_elasticity(snapshots: DataFrame, offers: DataFrame) -> DataFrame:
    """Estimate price elasticity per category: the percent change in daily sales for a 1% price increase.

    The log-log regression uses item fixed effects to control for expensive items selling less overall.
    """
    day_window = item_day_window()
    item_window = Window.partitionBy("itemid")
    sales_delta = F.col("sales") - F.lag("sales").over(day_window)
    log_columns = {
        "x": F.log(positive(F.lag("min_promotionprice").over(day_window))),
        "y": F.log(
            positive(sales_delta)
            / F.datediff("snapshot_date", F.lag("snapshot_date").over(day_window))
        ),
    }
    x, y = F.col("x"), F.col("y")
    item_stats = (
        drop_missing_required(
            snapshots.filter(F.col("sales") > 0).withColumns(log_columns), ["x", "y"]
        )
        .withColumns(
            {"x": x - F.avg(x).over(item_window), "y": y - F.avg(y).over(item_window)}
        )
        .groupBy("itemid")
        .agg(
            F.count("*").alias("intervals"),
            F.sum(x * y).alias("xy"),
            F.sum(x * x).alias("xx"),
        )
        .filter(F.col("intervals") >= 2)
    )
    return (
        item_stats.join(
            drop_missing_required(offers.select("itemid", "catid"), ["catid"]), "itemid"
        )
        .groupBy("catid")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("intervals").alias("intervals"),
            F.when(
                F.sum("xx") >= MIN_PRICE_SPREAD, F.try_divide(F.sum("xy"), F.sum("xx"))
            ).alias("elasticity"),
        )
    )
