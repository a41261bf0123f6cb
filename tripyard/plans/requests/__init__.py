"""Plans that process report requests and build the requested hour-by-weekday profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs import requests
from tripyard.jobs.trips import TRIPS
from tripyard.jobs.zones import ZONES
from tripyard.operators.merging import union_all
from tripyard.periods import DateRange
from tripyard.plans import CALENDAR, new_dataset
from tripyard.reports import profiles, request_files
from tripyard.runtime import checkpoint, new_scratch_path
from tripyard.schemas import BOROUGHS
from tripyard.sinks.dataset import Dataset, Replace
from tripyard.sources.exports import Exports
from tripyard.streaming.requests import (
    stream_answers,
    queue_requests,
    read_answers,
    read_queue,
)


def hourly_weekday_profile(
    spark: SparkSession,
    sf_dir: str,
    borough: str = "Staten Island",
    dates: DateRange = DateRange(date(2023, 1, 10), date(2023, 1, 25)),
) -> DataFrame:
    """Serve a single request for a borough's trips by hour and weekday over a date range."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "profile")
    return requests.publish_profile(
        reader.trips(), reader.zones(), dataset, borough, dates
    )


def profile_weekday_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each borough's profile to one column per weekday."""
    return profiles.weekday_pivot(_calendar_profiles(spark, sf_dir))


def profile_stack_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the bounds of each weekday segment in every borough's stacked bar chart."""
    return profiles.stack_offsets(_calendar_profiles(spark, sf_dir))


def changed_file_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the new or modified request files detected by each poll."""
    polls_df = Exports(spark, sf_dir).table("request_polls")
    return requests.update_change_feed(polls_df, new_dataset(spark, "requests"))


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store valid and rejected requests separately, and list their fields or rejection reasons."""
    dataset = new_dataset(spark, "requests")
    requests.validate_and_store_requests(
        Exports(spark, sf_dir).table("request_polls"), dataset
    )
    requests_df = union_all(
        map(dataset.read, (requests.REJECTED_REQUESTS, requests.VALID_REQUESTS))
    )
    return requests_df.drop("poll_id", "body", "output_name")


def request_output_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the requested outputs with their titles and any name collisions."""
    requests_df = request_files.get_first_seen_requests(
        Exports(spark, sf_dir).table("request_polls")
    )
    valid_df = checkpoint(
        request_files.valid_requests(request_files.validate(requests_df))
    )
    return request_files.build_output_catalog(valid_df)


def serve_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve every new or modified request file and return the rows of all resulting profiles."""
    dataset, _ = _serve_polls(Exports(spark, sf_dir))
    return requests.read_served_profiles(dataset)


def publish_request_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each report under its request's name and list the output directory's contents."""
    _, output_dir = _serve_polls(Exports(spark, sf_dir))
    return requests.list_reports(spark, output_dir)


def refresh_stale_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve all requests, refresh their reports for reissued months and list the changed values."""
    reader = Exports(spark, sf_dir)
    trips_df = reader.trips()
    reissued_df = reader.trips("reissued_trips")
    return requests.refresh_reports(
        trips_df, reissued_df, reader.zones(), *_serve_polls(reader)
    )


def stream_dedup_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate a stream of file listings, queuing each request file version once."""
    dataset = new_dataset(spark, "queue")
    queue_requests(
        Exports(spark, sf_dir).stream("request_polls"), dataset
    ).awaitTermination()
    return read_queue(dataset)


def stream_serve_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep each request file's result up to date from a stream of file listings."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "answers")
    source_dataset = new_dataset(spark, "taxi")
    source_dataset.commit(
        {TRIPS: Replace(reader.trips()), ZONES: Replace(reader.zones())}
    )
    stream_answers(
        reader.stream("request_polls"), source_dataset, dataset
    ).awaitTermination()
    return read_answers(dataset).drop("day_of_week")


def _serve_polls(reader: Exports) -> tuple[Dataset, str]:
    """Serve the requests from all exported polls and return the dataset and output directory."""
    spark = reader.spark
    polls_df = reader.table("request_polls")
    dataset = new_dataset(spark, "requests")
    output_dir = new_scratch_path(spark, "outputs")
    requests.serve(polls_df, reader.trips(), reader.zones(), dataset, output_dir)
    return dataset, output_dir


def _calendar_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    reader = Exports(spark, sf_dir)
    return profiles.borough_profiles(reader.trips(), reader.zones(), BOROUGHS, CALENDAR)
