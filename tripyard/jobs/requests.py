"""Request job that processes polled directory listings and writes one JSON report per request."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.filesystem import HadoopDirectory
from tripyard.functions import array_literal
from tripyard.functions.text import is_valid_filename
from tripyard.jobs.weekly import split_by_reissue
from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import find_changed_groups, upsert
from tripyard.operators.ordering import first_per_group
from tripyard.periods import DateRange
from tripyard.reports import profiles
from tripyard.reports.request_files import (
    REQUEST_KEY,
    REQUEST_KEY_SCHEMA,
    detect_changed_files,
    get_first_seen_requests,
    build_output_catalog,
    rejected_requests,
    filter_request_files,
    title,
    valid_requests,
    validate,
)
from tripyard.runtime import checkpoint
from tripyard.schemas import BOROUGHS
from tripyard.sinks.dataset import Append, Dataset, Replace, Write
from tripyard.sinks.files import write_files
from tripyard.sources.request_folder import poll_folder

PROFILE = "profile"
FILE_CHANGES = "file_changes"
CHANGE_CURSOR = "change_cursor"
REQUEST_CURSOR = "request_cursor"
VALID_REQUESTS = "valid_requests"
REJECTED_REQUESTS = "rejected_requests"
SERVED_REQUESTS = "served_requests"
OUTPUT_COLLISIONS = "output_collisions"
REJECTED_REPORTS = "rejected_reports"
CHANGED_METRICS = "changed_figures"

POLLS_PER_BATCH = 500

_SERVED_SCHEMA = (
    f"poll_id bigint, {REQUEST_KEY_SCHEMA}, request_filename string, output_name string, "
    "borough string, start_date date, end_date date, profile array<bigint>"
)
_REPORT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class PollCursor:
    """Tracks a job's last committed poll and the request files listed in that poll."""

    def __init__(self, polls: DataFrame, dataset: Dataset, name: str) -> None:
        self._polls = polls
        self._dataset = dataset
        self._name = name

    def pending(self, polls_per_pass: int) -> Iterator[list[int]]:
        """Yield batches of pending poll ids, oldest first. Commit each before fetching the next."""
        while True:
            last_poll_id = self._dataset.marks.get(self._name)
            pending_polls = (
                self._polls
                if last_poll_id is None
                else self._polls.filter(F.col("poll_id") > last_poll_id)
            )
            batch = (
                pending_polls.select("poll_id")
                .distinct()
                .orderBy("poll_id")
                .limit(polls_per_pass)
            )
            poll_ids = [row.poll_id for row in batch.collect()]
            if poll_ids:
                yield poll_ids
            if len(poll_ids) < polls_per_pass:
                return

    def changes(self, poll_ids: list[int], seen: DataFrame) -> DataFrame:
        """Return the files that are new or modified in the given polls."""
        cursor = self._dataset.read(self._name, REQUEST_KEY_SCHEMA)
        return detect_changed_files(self._polls, poll_ids, cursor, seen)

    def commit(self, poll_ids: list[int], writes: dict[str, Write]) -> None:
        """Commit the batch's writes. The cursor advances only after all of them succeed."""
        listing = filter_request_files(
            self._polls.filter(F.col("poll_id") == poll_ids[-1])
        )
        cursor_write = {self._name: Replace(listing.select(*REQUEST_KEY))}
        self._dataset.commit(writes | cursor_write, {self._name: poll_ids[-1]})


def publish_profile(
    trips: DataFrame,
    zones: DataFrame,
    dataset: Dataset,
    borough: str,
    date_range: DateRange,
) -> DataFrame:
    """Write and return the profile for a single request, sorted by hour and weekday."""
    profile = profiles.borough_profiles(trips, zones, [borough], date_range).drop(
        "borough"
    )
    sorted_profile = profile.orderBy("hour_of_day", "day_of_week_num")
    dataset.commit({PROFILE: Replace(sorted_profile, file_format="json")})
    return dataset.read(PROFILE)


def update_change_feed(
    polls: DataFrame, dataset: Dataset, polls_per_pass: int = POLLS_PER_BATCH
) -> DataFrame:
    """Append the changes from all pending polls to the change feed, and return the full feed."""
    cursor = PollCursor(polls, dataset, CHANGE_CURSOR)
    schema = (
        f"poll_id bigint, {REQUEST_KEY_SCHEMA}, change string, previous_mtime timestamp_ntz, "
        "seen_before boolean"
    )
    for poll_ids in cursor.pending(polls_per_pass):
        seen = dataset.read(FILE_CHANGES, schema).filter("not seen_before")
        cursor.commit(
            poll_ids,
            {FILE_CHANGES: Append(cursor.changes(poll_ids, seen).drop("body"))},
        )
    return dataset.read(FILE_CHANGES, schema)


def validate_and_store_requests(
    polls: DataFrame, dataset: Dataset, boroughs: Sequence[str] = BOROUGHS
) -> None:
    """Store every polled request as either valid or rejected, without serving it."""
    validated = checkpoint(validate(get_first_seen_requests(polls), boroughs))
    dataset.commit(
        {
            VALID_REQUESTS: Replace(valid_requests(validated)),
            REJECTED_REQUESTS: Replace(rejected_requests(validated)),
        }
    )


def serve(
    polls: DataFrame,
    trips: DataFrame,
    zones: DataFrame,
    dataset: Dataset,
    output_dir: str,
    boroughs: Sequence[str] = BOROUGHS,
    polls_per_pass: int = POLLS_PER_BATCH,
) -> None:
    """Serve each new request once to ``<output_dir>/<output_name>.json``, and reject invalid ones.

    All requests in a batch share one scan of the trips. Reports are written before the requests
    are marked as served, so a retry after a failure in between rewrites the same files. Reports
    with an invalid file name go to the ``rejected_reports`` table instead.
    """
    HadoopDirectory(dataset.spark, output_dir).create()
    cursor = PollCursor(polls, dataset, REQUEST_CURSOR)
    for poll_ids in cursor.pending(polls_per_pass):
        served, rejected = (
            dataset.read(name, REQUEST_KEY_SCHEMA).select(*REQUEST_KEY)
            for name in (SERVED_REQUESTS, REJECTED_REQUESTS)
        )
        new_requests = cursor.changes(poll_ids, served.union(rejected)).filter(
            "not seen_before"
        )
        validated = checkpoint(validate(new_requests, boroughs))
        if validated.isEmpty():
            cursor.commit(poll_ids, {})
            continue

        requests = valid_requests(validated)
        results = profiles.answer_requests(requests, trips, zones)
        rejected_reports = _write_reports(results, output_dir)
        writes = {
            SERVED_REQUESTS: Append(results),
            REJECTED_REQUESTS: Append(rejected_requests(validated)),
            REJECTED_REPORTS: Append(rejected_reports),
            OUTPUT_COLLISIONS: Replace(_find_output_collisions(requests, dataset)),
        }
        cursor.commit(poll_ids, writes)


def refresh_reports(
    trips: DataFrame,
    reissued: DataFrame,
    zones: DataFrame,
    dataset: Dataset,
    output_dir: str,
) -> DataFrame:
    """Update the stored results and report files after ``reissued`` replaces months of ``trips``.

    Only requests that cover a day with changed trips are recomputed. That day can fall in any
    month, because files also contain late-arriving trips. Returns each changed metric with its
    ``old_trips`` and ``new_trips``. The ``changed_figures`` table holds the latest run's changes.
    """
    replaced, retained = split_by_reissue(trips, reissued)
    served = dataset.read(SERVED_REQUESTS, _SERVED_SCHEMA)
    affected = served.filter(_covers_changed_day(replaced, reissued))
    stale = checkpoint(affected.withColumnRenamed("profile", "old_profile"))
    recomputed = profiles.answer_requests(stale, retained.unionByName(reissued), zones)
    changed = checkpoint(recomputed.filter("profile != old_profile"))
    current = upsert(served, changed.drop("old_profile"), REQUEST_KEY)
    _write_reports(_filter_by_shared_outputs(current, changed), output_dir)
    changed_metrics = profiles.changed_cells(changed, REQUEST_KEY)
    dataset.commit(
        {SERVED_REQUESTS: Replace(current), CHANGED_METRICS: Replace(changed_metrics)}
    )
    return dataset.read(CHANGED_METRICS)


def list_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """List each ``report_file`` in ``output_dir`` with its request key and total trip count."""
    schema = f"{REQUEST_KEY_SCHEMA}, rows array<struct<num_trips bigint>>"
    files = poll_folder(spark, output_dir, poll_id=0).filter("is_file")
    return files.withColumn(
        "report", F.from_json("body", schema, _REPORT_OPTIONS)
    ).selectExpr(
        "filename as report_file",
        "report.filename",
        "report.mtime",
        "aggregate(report.rows.num_trips, 0L, (total, trips) -> total + trips) as num_trips",
    )


def last_served_poll(dataset: Dataset) -> int:
    """Return the id of the last poll committed by :func:`serve`, or 0 if there is none."""
    return dataset.marks.get(REQUEST_CURSOR, 0)


def read_served_profiles(dataset: Dataset) -> DataFrame:
    """Return the profile rows of every request served so far."""
    results = dataset.read(SERVED_REQUESTS, _SERVED_SCHEMA)
    return profiles.profile_rows(results, [*REQUEST_KEY, "output_name"])


def _write_reports(results: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest report for each output name, and return those with invalid file names."""
    report = F.struct(
        title().alias("title"), *REQUEST_KEY, profiles.profile_cells().alias("rows")
    )
    content = F.to_json(report, _REPORT_OPTIONS).alias("content")
    with_target = results.withColumn("target", F.concat("output_name", F.lit(".json")))
    order_by = [F.desc("poll_id"), F.desc("filename")]
    latest = first_per_group(
        with_target.filter(is_valid_filename("target")), ["target"], order_by
    )
    write_files(latest.select("target", content), output_dir)
    return with_target.filter(~is_valid_filename("target")).select(
        *REQUEST_KEY, "output_name", F.lit("bad_report_name").alias("reason"), content
    )


def _filter_by_shared_outputs(
    requests: DataFrame, other_requests: DataFrame
) -> DataFrame:
    output_names = other_requests.select("output_name").distinct()
    return lookup_join(requests, output_names, "output_name", "left_semi")


def _find_output_collisions(requests: DataFrame, dataset: Dataset) -> DataFrame:
    """Return requests whose output name collides across files, with the latest file for each name.

    Only the output names used by the new ``requests`` are rechecked.
    """
    candidates = requests
    if SERVED_REQUESTS in dataset.tables:
        served = dataset.read(SERVED_REQUESTS).select(requests.columns)
        candidates = candidates.unionByName(_filter_by_shared_outputs(served, requests))
    colliding_outputs = build_output_catalog(candidates).filter("num_files > 1")
    last_writers = checkpoint(colliding_outputs.select("output_name", "last_filename"))
    collisions = lookup_join(
        candidates.select("output_name", *REQUEST_KEY), last_writers, "output_name"
    )
    existing = dataset.read(OUTPUT_COLLISIONS, collisions.schema)
    return existing.join(last_writers, "output_name", "left_anti").unionByName(
        collisions
    )


def _covers_changed_day(old_trips: DataFrame, new_trips: DataFrame) -> Column:
    """Build a predicate for requests whose date range includes a day with changed pickups."""
    columns = ("to_date(pickup_datetime) as day", "pickup_datetime", "pickup_zone_id")
    changed = find_changed_groups(
        old_trips.selectExpr(*columns), new_trips.selectExpr(*columns), "day"
    ).dropna()
    days = array_literal(
        [float(day) for (day,) in changed.select(F.unix_date("day")).collect()]
    )
    start = F.unix_date("start_date")
    end = F.unix_date("end_date")
    return F.exists(days.cast("array<int>"), lambda day: (start <= day) & (day < end))
