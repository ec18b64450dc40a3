"""Forecast each location's weekly delivery subtotal.

Weekly revenue is noisy per location but stable across the network, so the forecast is top-down: it
fits a network-wide linear trend and allocates it by each location's share of recent revenue.
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyhaul.defaults import TRAINED_THROUGH
from tallyhaul.functions.aggregates import cast_total, coalesce_zero
from tallyhaul.models.common import new_model_directory, report_metrics
from tallyhaul.periods import Weeks
from tallyhaul.plans.billing.feeds import InvoiceScope
from tallyhaul.plans.billing.revenue import compute_weekly_revenue
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder
from tallyhaul.sources.stored import publish

# Weekly exponential decay factors for the trend fit and for each location's revenue share.
_TREND_DECAY = 0.9
_SHARE_DECAY = 0.8


def location_revenue_forecast(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    trained_through: date = TRAINED_THROUGH,
    weeks_ahead: int = 4,
    scope: InvoiceScope = InvoiceScope(),
) -> DataFrame:
    """Return forecast and actual revenue per location for the weeks after `trained_through`.

    `trained_through` must be a Saturday, and only locations seen by then are included. Total
    absolute error is reported against a naive baseline that repeats the last training week.
    """
    if weeks_ahead < 1:
        raise ValueError("a forecast must reach at least one week ahead")
    week_range = Weeks(
        scope.weeks.first, trained_through + timedelta(weeks=weeks_ahead)
    )
    weekly_df = materialize(
        compute_weekly_revenue(
            Tables.of(spark, source), replace(scope, weeks=week_range)
        )
    )
    history_df = weekly_df.where(col("week_end") <= trained_through).select(
        "location",
        (datediff("week_end", lit(trained_through)) / 7).alias("week"),
        col("delivery_subtotal").cast("double").alias("revenue"),
    )
    with_actuals_df = (
        _forecast(history_df, weeks_ahead)
        .withColumn("week_end", date_add(lit(trained_through), col("week") * 7))
        .join(weekly_df, ["location", "week_end"], "left")
        .withColumn("actual", cast_total(coalesce_zero("delivery_subtotal")))
    )
    folder = new_model_directory(
        resolve_output_folder(spark, output), "revenue_forecast"
    )
    output_df = with_actuals_df.select(
        "location", "week_end", "actual", "forecast", "last_week"
    )
    scored_df = publish(output_df, folder / "scores")
    metrics_df = scored_df.agg(
        count("*").alias("rows"),
        F.sum(F.abs(col("actual") - col("forecast"))).alias("model"),
        F.sum(F.abs(col("actual") - col("last_week"))).alias("baseline"),
    )
    report_metrics(folder, "total absolute error", metrics_df)
    return scored_df.drop("last_week")


def _forecast(history_df: DataFrame, weeks_ahead: int) -> DataFrame:
    """Compute the revenue `forecast` per location and `week`. Week 0 is the last training week."""
    week, revenue = col("week"), col("revenue")
    # Safe to collect: only one row per calendar week.
    weekly_totals = dict(history_df.groupBy("week").agg(F.sum("revenue")).collect())
    latest_week, (intercept, slope) = max(weekly_totals, default=0), _fit_trend(
        weekly_totals
    )
    weighted_revenue = F.sum(revenue * F.pow(lit(_SHARE_DECAY), latest_week - week))
    network_revenue = sum(
        total * _SHARE_DECAY ** (latest_week - w) for w, total in weekly_totals.items()
    )
    shares_df = history_df.groupBy("location").agg(
        coalesce_zero(try_divide(weighted_revenue, lit(network_revenue))).alias(
            "share"
        ),
        coalesce_zero(F.sum(when(week == 0, revenue))).alias("last_week"),
    )
    horizon_df = shares_df.withColumn(
        "week", explode(sequence(lit(1), lit(weeks_ahead)))
    )
    forecast = col("share") * (intercept + slope * week)
    return horizon_df.withColumn("forecast", greatest(forecast, lit(0.0)))


def _fit_trend(revenue_by_week: dict[float, float]) -> tuple[float, float]:
    """Fit a recency-weighted linear trend and return its intercept at week 0 and its slope."""
    if not revenue_by_week:
        return 0.0, 0.0
    weeks, revenue = np.array(list(revenue_by_week.items())).T
    weighted_mean = partial(np.average, weights=_TREND_DECAY ** (weeks.max() - weeks))
    centered_weeks = weeks - weighted_mean(weeks)
    variance = weighted_mean(centered_weeks**2)
    slope = (
        weighted_mean(centered_weeks * (revenue - weighted_mean(revenue))) / variance
        if variance
        else 0.0
    )
    return float(weighted_mean(revenue) - slope * weighted_mean(weeks)), float(slope)
