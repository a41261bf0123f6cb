"""Intraday demand reports: net flow, peak concurrency, spikes and hourly profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.temporal import floor_time, hour_of_week, midnight
from tripyard.operators.clustering import k_means
from tripyard.periods import DateRange, calendar_table
from tripyard.runtime import checkpoint


def hourly_pickups(trips: DataFrame, dates: DateRange) -> DataFrame:
    """Return ``num_trips`` per ``zone_id`` and ``hour_start``, omitting hours without pickups."""
    return (
        trips.filter(
            F.col("pickup_zone_id").isNotNull() & dates.contains("pickup_datetime")
        )
        .groupBy(
            F.col("pickup_zone_id").alias("zone_id"),
            floor_time("pickup_datetime", 60).alias("hour_start"),
        )
        .agg(F.count("*").alias("num_trips"))
    )


def net_flow(trips: DataFrame, dates: DateRange) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total for each day."""
    events = trips.selectExpr(
        "stack(2, pickup_zone_id, pickup_datetime, -1, dropoff_zone_id, dropoff_datetime, 1)"
        " as (zone_id, moment, change)"
    ).filter(F.col("zone_id").isNotNull() & dates.contains("moment"))
    zone_day_window = Window.partitionBy("zone_id", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        events.groupBy("zone_id", floor_time("moment", 60).alias("hour_start"))
        .agg(
            F.expr("count_if(change < 0) as departures"),
            F.expr("count_if(change > 0) as arrivals"),
            F.sum("change").alias("net_flow"),
        )
        .withColumn("day_balance", F.sum("net_flow").over(zone_day_window))
    )


def detect_spikes(
    trips: DataFrame, calendar: DateRange, min_trips: int = 10, factor: int = 3
) -> DataFrame:
    """Find hours with over ``factor`` times the zone's mean pickups for that hour in other weeks."""
    baseline_weeks = len(calendar.weeks()) - 1
    if baseline_weeks < 1:
        raise ValueError("Spikes need a calendar of at least two complete weeks.")
    hour_of_week_window = Window.partitionBy("zone_id", hour_of_week("hour_start"))
    num_trips = F.col("num_trips")
    baseline_total = F.col("others")
    return (
        hourly_pickups(trips, calendar.whole_weeks())
        .withColumn("others", F.sum(num_trips).over(hour_of_week_window) - num_trips)
        .filter(
            (num_trips >= min_trips)
            & (num_trips * baseline_weeks > baseline_total * factor)
        )
        .select(
            "zone_id",
            "hour_start",
            num_trips,
            (baseline_total / baseline_weeks).alias("usual_trips"),
        )
    )


def daily_peaks(trips: DataFrame, dates: DateRange) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    The running count is computed within each minute, then across the minutes of each day. Trips
    that span midnight are counted again at the start of the new day, so no window partition needs
    all days or a whole day's trips.
    """
    deltas = _concurrency_deltas(trips, dates).selectExpr(
        "moment", "change", "change as peak"
    )
    minute_peaks = _aggregate_deltas(deltas, floor_time("moment", 1))
    day_peaks = _aggregate_deltas(minute_peaks, F.to_date("moment"))
    return day_peaks.selectExpr(
        "span as day", "peak as peak_trips", "moment as peak_at"
    )


def _concurrency_deltas(trips: DataFrame, dates: DateRange) -> DataFrame:
    """Return the net ``change`` in active trips at each ``moment``, restarting from 0 each day."""
    range_start = midnight(dates.start)
    range_end = midnight(dates.end)
    clipped_start = F.greatest("pickup_datetime", range_start)
    clipped_end = F.least("dropoff_datetime", range_end)
    intervals = (
        trips.filter("pickup_datetime < dropoff_datetime")
        .select(clipped_start.alias("starts"), clipped_end.alias("ends"))
        .filter("starts < ends")
    )
    # Each event applies at `moment` and at the same time on each of the next `repeats` days.
    events = intervals.selectExpr("""stack(3,
            starts, 1, 0,
            ends, -1, 0,
            cast(date(starts) + 1 as timestamp_ntz), 1, datediff(date(ends), date(starts)) - 1
        ) as (moment, change, repeats)""").filter("repeats >= 0")
    midnight_events = calendar_table(
        trips.sparkSession, dates.days(), "day"
    ).selectExpr("cast(day as timestamp_ntz) as moment", "0 as change", "0 as repeats")
    return (
        events.unionByName(midnight_events)
        .groupBy("moment", "repeats")
        .agg(F.sum("change").alias("change"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "repeats")))
        .selectExpr("moment + make_dt_interval(later) as moment", "change")
        .filter(F.col("moment") < range_end)
    )


def _aggregate_deltas(deltas: DataFrame, time_bucket: Column) -> DataFrame:
    """Aggregate deltas per ``time_bucket`` into the net change, peak and earliest peak time."""
    running_total = F.sum("change").over(Window.partitionBy("span").orderBy("moment"))
    return (
        deltas.withColumn("span", time_bucket)
        .withColumn("level", running_total - F.col("change") + F.col("peak"))
        .groupBy("span")
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("peak"),
            F.expr("min(struct(-level, moment)).moment as moment"),
        )
    )


def cluster_hourly_profiles(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones by the share of their pickups in each hour of the day."""
    profiles = (
        trips.filter("pickup_zone_id is not null and pickup_datetime is not null")
        .groupBy(
            F.col("pickup_zone_id").alias("zone_id"),
            F.hour("pickup_datetime").alias("hour"),
        )
        .count()
        .groupBy("zone_id")
        .agg(
            F.sum("count").alias("num_trips"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "per_hour"
            ),
        )
        .filter(F.col("num_trips") >= min_trips)
        .selectExpr(
            "zone_id",
            "num_trips",
            "transform(sequence(0, 23), h -> coalesce(per_hour[h], 0) / num_trips) as vector",
        )
    )
    clustered = k_means(checkpoint(profiles), num_clusters)
    cluster_ids = clustered.groupBy("cluster").agg(F.min("zone_id").alias("cluster_id"))
    # `cluster_ids` has one row per cluster, so it is safe to broadcast.
    return clustered.join(F.broadcast(cluster_ids), "cluster").select(
        "zone_id", "num_trips", "cluster_id", "distance"
    )
