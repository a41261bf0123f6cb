"""Streaming jobs that load trips and maintain trip aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.measures import finite_sum, round_two_decimals
from tripyard.functions.temporal import floor_time, minutes, month_key
from tripyard.jobs.trips import create_trips_table, load_months
from tripyard.jobs.weekly import read_summary, build_summary_write
from tripyard.operators.merging import merge_intervals, upsert
from tripyard.periods import DateRange
from tripyard.reports.weekly import compute_weekly_totals, weekly_summary
from tripyard.reports.zones import (
    aggregate_pickups_by_geometry,
    count_pickups_per_zone,
    build_borough_lookup,
)
from tripyard.runtime import checkpoint, create_empty_dataframe
from tripyard.sinks.dataset import Dataset, Replace, ReplacePartitions, Write
from tripyard.sources.landing import Landing
from tripyard.streaming.runner import commit_batches, start_foreach_batch

LIVE_ZONE_STATS = "live_zone_stats"
DEMAND_WINDOWS = "demand_windows"
BUSY_SPELLS = "busy_spells"

_STATS_SCHEMA = "zone string, borough string, geometry string, num_trips bigint, last_pickup timestamp_ntz"
_WINDOW_SCHEMA = (
    "borough string, window_start timestamp_ntz, window_end timestamp_ntz, month string, "
    "num_trips bigint, total_amount double"
)
_BUSY_PERIOD_SCHEMA = (
    "zone_id bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, num_trips bigint, "
    "month string"
)


def stream_monthly_loads(
    landing: Landing,
    dataset: Dataset,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Overwrite each month in the trips table as soon as a new file for it arrives.

    A batch may contain only some part files of a large month. The whole month is loaded on its
    first part and skipped on the rest, so readers never see a partial month and replays are
    idempotent.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        months = {row.file_month for row in batch.distinct().collect()}
        # Files seen before their delivery was published are loaded when its marker file arrives.
        load_months(
            landing, dataset, landing.trip_files(None if None in months else months)
        )

    create_trips_table(dataset)
    arrivals = landing.arrivals(files_per_batch)
    return start_foreach_batch(
        arrivals, dataset, "monthly_load", process_batch, interval
    )


def stream_weekly_summary(
    trips: DataFrame,
    dataset: Dataset,
    date_range: DateRange,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the weeks that each batch changes. The state is one row of running totals per week."""
    weeks = date_range.weeks()
    zero_totals = weekly_summary(
        create_empty_dataframe(dataset.spark, trips.schema), weeks
    )

    def build_writes(updated_weeks: DataFrame) -> dict[str, Replace]:
        current_summary = upsert(zero_totals, read_summary(dataset), ["period"])
        return build_summary_write(upsert(current_summary, updated_weeks, ["period"]))

    totals = compute_weekly_totals(trips, weeks)
    return commit_batches(
        totals, dataset, "weekly_summary", build_writes, interval, "update"
    )


def stream_zone_stats(
    trips: DataFrame, zones: DataFrame, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Maintain trip counts per zone for all boroughs. The state is one row per zone ID."""

    def build_writes(pickup_counts: DataFrame) -> dict[str, Write]:
        return {
            LIVE_ZONE_STATS: Replace(
                aggregate_pickups_by_geometry(pickup_counts, zones)
            )
        }

    pickup_counts = count_pickups_per_zone(trips)
    return commit_batches(
        pickup_counts, dataset, LIVE_ZONE_STATS, build_writes, interval, "complete"
    )


def read_zone_stats(dataset: Dataset) -> DataFrame:
    """Read the table maintained by :func:`stream_zone_stats`."""
    return dataset.read(LIVE_ZONE_STATS, _STATS_SCHEMA)


def stream_demand_windows(
    trips: DataFrame,
    zones: DataFrame,
    dataset: Dataset,
    date_range: DateRange,
    interval: str | None = None,
    window_minutes: int = 60,
    slide_minutes: int = 15,
) -> StreamingQuery:
    """Maintain trip counts and revenue per borough over sliding windows.

    Windows never close, so their totals are kept in the table instead of executor memory, and a
    batch rewrites only the affected month partitions. Trips are pre-aggregated per slide interval
    before being expanded into the overlapping windows.
    """
    if window_minutes % slide_minutes or 24 * 60 % slide_minutes:
        raise ValueError("The slide must divide both the window and a day.")
    borough_lookup = build_borough_lookup(zones).filter("borough is not null")
    amount_sum = finite_sum("total_amount").alias("total_amount")
    window = F.window("slide", f"{window_minutes} minutes", f"{slide_minutes} minutes")

    def aggregate_windows(windows: DataFrame) -> DataFrame:
        return windows.groupBy("borough", "window_start", "window_end", "month").agg(
            F.sum("num_trips").alias("num_trips"), amount_sum
        )

    def build_writes(batch: DataFrame) -> dict[str, Write]:
        slide_totals = batch.groupBy("zone_id", "slide").agg(
            F.count("*").alias("num_trips"), amount_sum
        )
        windowed = slide_totals.join(borough_lookup, "zone_id").withColumn(
            "window", window
        )
        window_columns = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "month": month_key("window.start"),
        }
        batch_totals = checkpoint(
            aggregate_windows(windowed.withColumns(window_columns))
        )
        months = [
            row.month for row in batch_totals.select("month").distinct().collect()
        ]
        existing = dataset.read(DEMAND_WINDOWS, _WINDOW_SCHEMA).filter(
            F.col("month").isin(months)
        )
        return {
            DEMAND_WINDOWS: ReplacePartitions(
                aggregate_windows(batch_totals.unionByName(existing)), "month"
            )
        }

    pickups = trips.filter(date_range.contains("pickup_datetime")).select(
        F.col("pickup_zone_id").alias("zone_id"),
        floor_time("pickup_datetime", slide_minutes).alias("slide"),
        "total_amount",
    )
    return commit_batches(pickups, dataset, DEMAND_WINDOWS, build_writes, interval)


def read_demand(dataset: Dataset) -> DataFrame:
    """Read the :func:`stream_demand_windows` table, with amounts rounded to two decimals."""
    windows = dataset.read(DEMAND_WINDOWS, _WINDOW_SCHEMA).drop("month")
    return windows.withColumn("total_amount", round_two_decimals("total_amount"))


def stream_busy_periods(
    trips: DataFrame,
    dataset: Dataset,
    date_range: DateRange,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each zone's pickups into busy periods with no gap above ``gap_minutes``.

    All pickups in a time bucket of that length belong to the same period, so each bucket is
    pre-aggregated to one row before the shuffle, however busy the zone. These rows are merged with
    the existing periods, which lets a late trip bridge two of them. Periods are partitioned by end
    month, and a batch rewrites only the partitions that contain a period near its trips.
    """
    gap = minutes(gap_minutes)
    end_month = month_key("last_pickup")

    def build_writes(batch: DataFrame) -> dict[str, Write]:
        batch_periods = checkpoint(
            batch.groupBy(
                "zone_id", floor_time("pickup_datetime", gap_minutes).alias("slot")
            )
            .agg(
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
                F.count("*").alias("num_trips"),
            )
            .drop("slot")
            .withColumn("month", end_month)
        )
        existing = dataset.read(BUSY_SPELLS, _BUSY_PERIOD_SCHEMA)
        months = _find_affected_months(batch_periods, existing, gap)
        combined = batch_periods.unionByName(
            existing.filter(F.col("month").isin(months))
        )
        merged = merge_intervals(
            combined, "zone_id", "first_pickup", "last_pickup", "num_trips", gap
        )
        merged_with_month = merged.withColumn("month", end_month)
        return {
            BUSY_SPELLS: ReplacePartitions(
                merged_with_month, "month", partitions=months
            )
        }

    pickups = (
        trips.filter(date_range.contains("pickup_datetime"))
        .selectExpr("pickup_zone_id as zone_id", "pickup_datetime")
        .filter("zone_id is not null")
    )
    return commit_batches(pickups, dataset, BUSY_SPELLS, build_writes, interval)


def read_busy_spells(dataset: Dataset) -> DataFrame:
    """Read the table maintained by :func:`stream_busy_periods`."""
    return dataset.read(BUSY_SPELLS, _BUSY_PERIOD_SCHEMA).drop("month")


def _find_affected_months(
    batch_periods: DataFrame, existing: DataFrame, gap: Column
) -> list[str]:
    """Return the months of the batch and of existing periods within ``gap`` of its time range."""
    bounds = (F.min("first_pickup") - gap, F.max("last_pickup") + gap)
    start, end = (
        F.lit(timestamp).cast("timestamp_ntz")
        for timestamp in batch_periods.agg(
            *(bound.cast("string") for bound in bounds)
        ).first()
    )
    overlapping = existing.filter(
        (F.col("last_pickup") >= start) & (F.col("first_pickup") <= end)
    )
    return [
        month
        for (month,) in overlapping.unionByName(batch_periods)
        .select("month")
        .distinct()
        .collect()
    ]
