"""Forecast next week's hourly pickups per zone.

The forecast is the zone's average count for that hour of the week, with three adjustments. Outliers
from events and outages are clipped toward the median across weeks. Noisy, low-volume zones are
shrunk toward the citywide weekly seasonality. All values are then scaled by the citywide trend.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import array_literal
from tripyard.functions.temporal import HOURS_PER_WEEK, midnight, whole_seconds_between
from tripyard.periods import WEEK, DateRange
from tripyard.reports.demand import hourly_pickups
from tripyard.runtime import checkpoint

# Weight of the citywide seasonality prior, as a pseudo-count of trips per hour of the week.
_PRIOR_TRIPS = 8


def forecast_next_week(trips: DataFrame, history: DateRange) -> DataFrame:
    """Return hourly ``predicted_trips`` per zone for the week after ``history``'s full weeks."""
    num_weeks = len(history.weeks())
    if num_weeks == 0:
        raise ValueError("A forecast needs at least one complete week of history.")
    history = history.whole_weeks()
    hour = whole_seconds_between(midnight(history.start), "hour_start") / 3600
    hourly = hourly_pickups(trips, history).withColumn("hour", hour.cast("int"))
    counts = checkpoint(hourly.drop("hour_start"))
    seasonality, growth = _estimate_city_seasonality(counts, num_weeks)

    # Expected trips for this hour, summed over all weeks, under the citywide seasonality.
    expected = F.col("zone_total") * F.col("share")
    observed = F.zeroifnull(F.try_element_at("per_slot", "slot"))
    smoothed_ratio = (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    return (
        _totals_without_outliers(counts, num_weeks)
        .select("*", F.posexplode(array_literal(seasonality)).alias("slot", "share"))
        .select(
            "zone_id",
            (midnight(history.end) + F.make_dt_interval(hours="slot")).alias(
                "hour_start"
            ),
            (expected * smoothed_ratio * (growth / num_weeks)).alias("predicted_trips"),
        )
    )


def backtest_forecast(trips: DataFrame, start: date, test_week: date) -> DataFrame:
    """Forecast the week starting at ``test_week`` from earlier trips and join the actual counts."""
    forecast = forecast_next_week(trips, DateRange(start, test_week))
    actual = hourly_pickups(trips, DateRange(test_week, test_week + WEEK))
    return forecast.join(actual, ["zone_id", "hour_start"], "left").selectExpr(
        "zone_id",
        "hour_start",
        "coalesce(num_trips, 0) as actual_trips",
        "predicted_trips",
    )


def _totals_without_outliers(counts: DataFrame, num_weeks: int) -> DataFrame:
    """Sum each zone's trips across weeks with outliers clipped, overall and by hour of the week."""
    median = F.get("series", num_weeks // 2)
    tolerance = 3 * F.sqrt(median + 1) + median / 10

    def add_clipped(acc: Column, count: Column) -> Column:
        return acc + F.least(F.greatest(count, median - tolerance), median + tolerance)

    return (
        counts.groupBy("zone_id", (F.col("hour") % HOURS_PER_WEEK).alias("slot"))
        .agg(F.sort_array(F.collect_list("num_trips")).alias("seen"))
        .withColumn(
            "series",
            F.expr(f"concat(array_repeat(0L, {num_weeks} - size(seen)), seen)"),
        )
        .withColumn("usual", F.aggregate("series", F.lit(0.0), add_clipped))
        .groupBy("zone_id")
        .agg(
            F.sum("usual").alias("zone_total"),
            F.map_from_entries(F.collect_list(F.struct("slot", "usual"))).alias(
                "per_slot"
            ),
        )
    )


def _estimate_city_seasonality(
    counts: DataFrame, num_weeks: int
) -> tuple[list[float], float]:
    """Return each hour's share of citywide weekly trips, and next week's ratio to the mean week."""
    city_counts = np.zeros((num_weeks, 7, 24))
    for hour, total in counts.groupBy("hour").sum("num_trips").collect():
        city_counts.flat[hour] = total
    profile = np.median(city_counts, axis=0).ravel() + 0.5

    log_daily_counts = np.log1p(city_counts.sum(axis=2))
    earlier, later = np.triu_indices(num_weeks, 1)
    # The median slope over all same-weekday pairs (Theil-Sen) is robust to isolated outlier days.
    slopes = (log_daily_counts[later] - log_daily_counts[earlier]) / (later - earlier)[
        :, None
    ]
    weekly_growth = np.median(slopes) if num_weeks > 1 else 0.0
    return (profile / profile.sum()).tolist(), float(
        np.exp(weekly_growth * (num_weeks + 1) / 2)
    )
