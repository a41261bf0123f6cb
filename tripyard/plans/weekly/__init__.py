"""Query plans for the weekly summary and its breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.jobs.weekly import (
    read_summary,
    build_summary_write,
    update_changed_weeks,
    update_weeks,
)
from tripyard.plans import CALENDAR, new_dataset
from tripyard.reports import weekly
from tripyard.sources.exports import Exports
from tripyard.streaming.runner import create_small_state_session
from tripyard.streaming.trips import stream_weekly_summary


def weekly_trip_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the summary CSV with every complete week of the calendar."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "weeks")
    return update_weeks(reader.trips(), dataset, CALENDAR.weeks())


def weekly_summary_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the calendar's weeks into the summary written by a previous run."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "weeks")
    dataset.commit(build_summary_write(reader.table("prior_weeks")))
    return update_weeks(reader.trips(), dataset, CALENDAR.weeks())


def refresh_changed_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the summary, then recompute only the weeks changed by reissued monthly data."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "weeks")
    weeks = CALENDAR.weeks()
    trips = reader.trips()
    update_weeks(trips, dataset, weeks)
    changed_weeks = update_changed_weeks(
        trips, reader.trips("reissued_trips"), dataset, weeks
    )
    is_recomputed = F.col("period").isin([week.isoformat() for week in changed_weeks])
    return read_summary(dataset).withColumn("recomputed", is_recomputed)


def stream_weekly_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the summary from the trip stream, revising weeks that receive late-arriving trips."""
    reader = Exports(create_small_state_session(spark), sf_dir)
    dataset = new_dataset(spark, "weeks")
    stream_weekly_summary(reader.trip_stream(), dataset, CALENDAR).awaitTermination()
    return read_summary(dataset)


def weekly_net_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly revenue net of duplicate rows and refunds."""
    return weekly.compute_net_revenue(Exports(spark, sf_dir).trips(), CALENDAR)


def borough_week_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips by week and pickup borough, with subtotals and a grand total."""
    reader = Exports(spark, sf_dir)
    return weekly.compute_borough_subtotals(reader.trips(), reader.zones(), CALENDAR)


def zone_weekly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the week-over-week pickup trend for each zone."""
    return weekly.compute_zone_trend(Exports(spark, sf_dir).trips(), CALENDAR)


def partition_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the months and weeks with and without trips for each zone."""
    reader = Exports(spark, sf_dir)
    return weekly.compute_calendar_coverage(reader.trips(), reader.zones(), CALENDAR)
