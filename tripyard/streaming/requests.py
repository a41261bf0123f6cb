"""Streaming jobs that queue and answer requests from request folder listings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.jobs.trips import TRIPS
from tripyard.jobs.zones import ZONES
from tripyard.operators.merging import upsert
from tripyard.operators.ordering import first_per_group
from tripyard.reports.profiles import answer_requests, profile_rows
from tripyard.reports.request_files import (
    REQUEST_KEY,
    REQUEST_KEY_SCHEMA,
    get_first_seen_requests,
    rejected_requests,
    filter_request_files,
    run_key,
    valid_requests,
    validate,
)
from tripyard.runtime import checkpoint
from tripyard.schemas import BOROUGHS
from tripyard.sinks.buckets import merge_into_buckets
from tripyard.sinks.dataset import Append, Dataset, Write
from tripyard.streaming.runner import commit_batches

REQUEST_QUEUE = "request_queue"
CURRENT_ANSWERS = "current_answers"
HANDLED_REQUESTS = "handled_requests"
INVALID_REQUESTS = "invalid_requests"

_ANSWER_SCHEMA = f"{REQUEST_KEY_SCHEMA}, profile array<bigint>"


def queue_requests(
    polls: DataFrame, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate request file versions across polls and append each to the queue once."""
    versions = filter_request_files(polls).select(*REQUEST_KEY).dropDuplicates()

    def build_writes(new_versions: DataFrame) -> dict[str, Write]:
        return {REQUEST_QUEUE: Append(new_versions.withColumn("run_key", run_key()))}

    return commit_batches(
        versions, dataset, REQUEST_QUEUE, build_writes, interval, "append"
    )


def read_queue(dataset: Dataset) -> DataFrame:
    """Read all requests queued by :func:`queue_requests`."""
    return dataset.read(REQUEST_QUEUE, f"{REQUEST_KEY_SCHEMA}, run_key string")


def stream_answers(
    polls: DataFrame,
    source: Dataset,
    dataset: Dataset,
    interval: str | None = None,
    boroughs: Sequence[str] = BOROUGHS,
) -> StreamingQuery:
    """Upsert the answer to each request file's latest valid version. Polls must arrive in order.

    Each batch reads the latest trips and zones from ``source`` and rewrites only the buckets of
    the files that it answers.
    """
    upsert_answers = partial(upsert, keys=["filename"])

    def build_writes(batch: DataFrame) -> dict[str, Write]:
        handled = dataset.read(HANDLED_REQUESTS, REQUEST_KEY_SCHEMA)
        new_requests = get_first_seen_requests(batch).join(
            handled, REQUEST_KEY, "left_anti"
        )
        validated = checkpoint(validate(new_requests, boroughs))
        latest_requests = first_per_group(
            valid_requests(validated), ["filename"], [F.desc("poll_id")]
        )
        snapshot = Dataset(source.spark, source.root)
        answers = answer_requests(
            latest_requests, snapshot.read(TRIPS), snapshot.read(ZONES)
        )
        answers = checkpoint(answers.select(*REQUEST_KEY, "profile"))
        return {
            CURRENT_ANSWERS: merge_into_buckets(
                dataset, CURRENT_ANSWERS, answers, "filename", upsert_answers
            ),
            HANDLED_REQUESTS: Append(validated.select(*REQUEST_KEY)),
            INVALID_REQUESTS: Append(rejected_requests(validated)),
        }

    return commit_batches(polls, dataset, CURRENT_ANSWERS, build_writes, interval)


def read_answers(dataset: Dataset) -> DataFrame:
    """Read each request file's current answer as profile rows."""
    return profile_rows(dataset.read(CURRENT_ANSWERS, _ANSWER_SCHEMA), REQUEST_KEY)
