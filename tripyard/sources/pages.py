"""Extract pages and their records from a log of HTTP attempts.

A *page* is the first response per load and URL that has status 200 and a well-formed JSON array
as its body. The objects in that array are its *records*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.ordering import first_per_group
from tripyard.sources.json_text import as_variant, list_objects, with_parsed_json

PAGE_KEY = ["load_id", "url"]
PAGE_COLUMNS = ["load_id", "url", "resource", "response_id"]
PARSED_PAGES_SCHEMA = (
    "load_id bigint, url string, resource string, response_id bigint, records array<struct<"
    "record_index int, record variant, record_json string, key_order array<array<string>>>>, "
    "unparsed array<int>"
)
# Record fields with and without the raw JSON text.
ALL_RECORD_FIELDS = ("record", "record_json", "key_order")
PARSED_RECORD_FIELDS = ("record", "key_order")


def split_response_bodies(responses: DataFrame) -> DataFrame:
    """Split each body into ``objects`` and set ``fault`` to the reason a response is invalid."""
    body = F.when(F.col("status") == 200, F.col("body"))
    failure_reason = (
        F.when(F.isnull("status"), "no_response")
        .when(F.col("status") != 200, "http_error")
        .when(F.isnull("objects"), "malformed_body")
    )
    return with_parsed_json(responses, "objects", list_objects, body).withColumn(
        "fault", failure_reason
    )


def deduplicate_valid_pages(split_responses: DataFrame) -> DataFrame:
    """Keep the first valid response per load and URL from :func:`split_response_bodies`."""
    valid_responses = split_responses.filter("fault is null").select(
        *PAGE_COLUMNS, "objects"
    )
    return first_per_group(valid_responses, PAGE_KEY, ["response_id"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse valid pages to :data:`PARSED_PAGES_SCHEMA`, with a variant and raw JSON per record.

    A record that exceeds the variant depth or size limit keeps only its raw JSON, and its index is
    listed in ``unparsed``.
    """

    def parse_record(json_object: Column) -> Column:
        return F.struct(
            json_object["position"].alias("record_index"),
            as_variant(json_object).alias("record"),
            json_object["source"].alias("record_json"),
            json_object["key_order"].alias("key_order"),
        )

    unparsed_indices = F.filter("records", lambda item: item["record"].isNull())[
        "record_index"
    ]
    records = F.transform("objects", parse_record).alias("records")
    return pages.select(*PAGE_COLUMNS, records).withColumn("unparsed", unparsed_indices)


def explode_page_records(
    parsed_pages: DataFrame, fields: Sequence[str] = ALL_RECORD_FIELDS
) -> DataFrame:
    """Return one row per record, with its ``record_index`` in the page and the given ``fields``.

    Spark reads every field of an exploded array, so pruning columns afterwards saves nothing.
    """
    records = F.col("records")
    if fields != ALL_RECORD_FIELDS:
        records = F.arrays_zip(
            *(records[name].alias(name) for name in ("record_index", *fields))
        )
    return parsed_pages.select("load_id", "resource", "response_id", F.inline(records))


def extract_response_records(responses: DataFrame) -> DataFrame:
    """Extract the records of all pages. Each action reparses them, so materialize before reuse."""
    return explode_page_records(
        parse_pages(deduplicate_valid_pages(split_response_bodies(responses)))
    )


def summarize_url_outcomes(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the attempt count, last status and success flag per load, resource and URL.

    A URL succeeded if it has a page. All columns of ``pages`` are joined in, so pass only those
    that are needed.
    """
    attempts = responses.groupBy("load_id", "resource", "url").agg(
        F.count("*").alias("num_attempts"),
        F.max_by("status", "response_id").alias("last_status"),
    )
    successful_pages = pages.withColumn("succeeded", F.lit(True))
    return attempts.join(successful_pages, PAGE_KEY, "left").fillna(
        False, ["succeeded"]
    )
