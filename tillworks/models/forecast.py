"""Forecast each category's daily revenue.

The smoothed forecast multiplies the category's level by the shop-wide weekly seasonality and trend.
All three are fitted on the full history using medians with exponentially decaying weights, so they are
robust to outliers such as a promotion or a bad price. The smoothed forecast performs better on noisy
data; a seasonal naive baseline (repeating last week) performs better when noise is low and categories
drift. The two are blended using the weight that backtests best on the days just before the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.analytics.sales import compute_category_daily_revenue
from tillworks.functions.money import to_money
from tillworks.storage.scratch import checkpoint

SMOOTH_WEIGHTS = (1.0, 0.75, 0.5, 0.25, 0.0)
# The trend is estimated from the median change over this lag, a whole number of weeks so that weekdays match.
TREND_LAG_DAYS = 21


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return (
        float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
        if weights.any()
        else 0.0
    )


def fit_seasonal_trend(daily_totals: dict[int, float], half_life: float) -> Column:
    """Fit weekly seasonality times linear trend, as a multiplier around 1 for each ``day_no`` (negative in the past)."""
    days = np.array(list(daily_totals), int)
    totals = np.array(list(daily_totals.values()), float)
    weights = np.exp2(days / half_life)
    weekday_medians = np.array(
        [
            _weighted_median(totals[days % 7 == n], weights[days % 7 == n])
            for n in range(7)
        ]
    )
    if weekday_medians.min() <= 0:
        return F.lit(1.0)
    levels = totals / weekday_medians[days % 7]
    _, current_idx, lagged_idx = np.intersect1d(
        days, days + TREND_LAG_DAYS, return_indices=True
    )
    slope = (
        _weighted_median(levels[current_idx] - levels[lagged_idx], weights[current_idx])
        / TREND_LAG_DAYS
    )
    trend = F.greatest(
        1 + slope * (F.col("day_no") - _weighted_median(days, weights)), F.lit(0.1)
    )
    return (
        F.get(
            F.lit((weekday_medians / weekday_medians.mean()).tolist()),
            F.pmod("day_no", F.lit(7)),
        )
        * trend
    )


def _candidate_forecasts(
    daily_revenue: DataFrame, start: date, horizon: int, half_life: float
) -> DataFrame:
    """Return actual revenue and both forecasts for each day of the horizon and each category seen before ``start``."""
    indexed_revenue = daily_revenue.withColumn(
        "day_no", F.datediff("day", F.lit(start))
    )
    history = indexed_revenue.filter("day_no < 0").withColumn(
        "amount", F.expr("coalesce(double(revenue), 0)")
    )
    # Only one row per day with sales is collected to the driver.
    daily_totals = dict(
        history.groupBy("day_no")
        .agg(F.zeroifnull(F.sum("revenue")))
        .orderBy("day_no")
        .collect()
    )
    seasonal_trend = fit_seasonal_trend(daily_totals, half_life)

    # Compute the weighted median in descending order: days without sales have no rows and are implicit trailing zeros.
    descending_window = Window.partitionBy("category").orderBy(
        F.desc("adjusted"), "day_no"
    )
    levels = (
        history.withColumn("adjusted", F.col("amount") / seasonal_trend)
        .withColumn(
            "weight_above",
            F.sum(F.pow(2, F.col("day_no") / half_life)).over(descending_window),
        )
        .filter(
            F.col("weight_above")
            >= sum(2 ** (day / half_life) for day in daily_totals) / 2
        )
        .groupBy("category")
        .agg(F.max("adjusted").alias("level"))
    )
    revenue_entry = F.when(
        F.col("day_no").between(-7, horizon - 1), F.struct("day_no", "revenue")
    )
    return (
        indexed_revenue.groupBy("category")
        .agg(
            F.min("day").alias("first_day"),
            F.map_from_entries(F.collect_list(revenue_entry)).alias("revenues"),
        )
        .filter(F.col("first_day") < start)
        .join(levels, "category", "left")
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .select(
            "category",
            F.date_add(F.lit(start), "day_no").alias("order_date"),
            to_money(F.expr("coalesce(revenues[day_no], 0)")).alias("actual_revenue"),
            to_money(F.expr("coalesce(revenues[day_no % 7 - 7], 0)")).alias(
                "baseline_revenue"
            ),
            (F.zeroifnull("level") * seasonal_trend).alias("smooth"),
        )
    )


def forecast_revenue(
    items: DataFrame,
    products: DataFrame,
    start: date,
    horizon: int = 14,
    half_life_days: float = 21,
) -> DataFrame:
    """Forecast ``horizon`` days from ``start`` using only earlier sales, alongside actuals and the last-week baseline."""
    daily_revenue = checkpoint(compute_category_daily_revenue(items, products))
    blends = [
        F.expr(f"greatest({w}D * smooth + {1 - w}D * baseline_revenue, 0D)")
        for w in SMOOTH_WEIGHTS
    ]
    backtest = _candidate_forecasts(
        daily_revenue, start - timedelta(days=horizon), horizon, half_life_days
    )
    errors = backtest.agg(
        *(
            F.zeroifnull(F.sum(F.abs(blend - F.col("actual_revenue"))))
            for blend in blends
        )
    ).first()
    best_blend = blends[int(np.argmin(errors))]
    return (
        _candidate_forecasts(daily_revenue, start, horizon, half_life_days)
        .withColumn("forecast_revenue", best_blend)
        .drop("smooth")
    )
