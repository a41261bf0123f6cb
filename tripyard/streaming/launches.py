"""Streaming ingestion of launches and payloads from HTTP responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripyard.jobs.launches import PAYLOADS
from tripyard.reports.changes import parse_launch_fields
from tripyard.reports.launches import payloads
from tripyard.runtime import stage
from tripyard.sinks.dataset import Append, Dataset, Write
from tripyard.sources.pages import (
    PAGE_KEY,
    deduplicate_valid_pages,
    explode_page_records,
    parse_pages,
    split_response_bodies,
)
from tripyard.streaming.runner import commit_batches

LAUNCHES = "launches"
INGESTED_PAGES = "ingested_pages"
QUARANTINED_RESPONSES = "quarantined_responses"


def ingest_launch_pages(
    responses: DataFrame, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Append each page's launches and payloads once. Responses must arrive in fetch order."""

    def build_writes(batch: DataFrame) -> dict[str, Write]:
        ingested = dataset.read(INGESTED_PAGES, "load_id bigint, url string")
        split_responses = stage(split_response_bodies(batch))
        new_pages = stage(
            parse_pages(
                deduplicate_valid_pages(split_responses).join(
                    ingested, PAGE_KEY, "left_anti"
                )
            )
        )
        launches = parse_launch_fields(explode_page_records(new_pages))
        return {
            LAUNCHES: Append(launches.drop("record", "key_order", "payloads")),
            PAYLOADS: Append(payloads(launches, "load_id")),
            INGESTED_PAGES: Append(new_pages.select(*PAGE_KEY, "unparsed")),
            QUARANTINED_RESPONSES: Append(
                split_responses.filter("fault is not null").drop("objects")
            ),
        }

    return commit_batches(responses, dataset, "launch_pages", build_writes, interval)


def read_payloads(dataset: Dataset) -> DataFrame:
    """Read the payloads appended by :func:`ingest_launch_pages`."""
    schema = "load_id bigint, id string, launch_id string, flight_number bigint"
    return dataset.read(PAYLOADS, schema)
