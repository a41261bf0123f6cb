"""Change detection, validation and the output catalog for request files.

``polls`` holds successive request directory listings: ``(poll_id, filename, mtime, is_file, body)``.
A *request* is one version of a file, identified by its filename and mtime.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import evaluate_once
from tripyard.functions import json_values as J
from tripyard.functions.temporal import epoch_seconds, parse_iso_date
from tripyard.functions.text import file_stem
from tripyard.operators.ordering import first_per_group
from tripyard.schemas import BOROUGHS
from tripyard.sources.json_text import as_variant, sole_object, with_parsed_json

REQUEST_KEY = ["filename", "mtime"]
REQUEST_KEY_SCHEMA = "filename string, mtime timestamp_ntz"

# Format strings for the report title and the run key used to queue a request.
TITLE_FORMAT = "Number of trips by hour of day in %s, from %s to %s"
RUN_KEY_FORMAT = "adhoc_request_%s_%s"


def filter_request_files(polls: DataFrame) -> DataFrame:
    """Filter the listings to files with a ``.json`` extension (case-sensitive)."""
    return polls.filter(F.col("is_file") & F.col("filename").endswith(".json")).drop(
        "is_file"
    )


def get_first_seen_requests(polls: DataFrame) -> DataFrame:
    """Deduplicate requests, keeping the poll ID and body of the first occurrence."""
    return first_per_group(filter_request_files(polls), REQUEST_KEY, ["poll_id"])


def run_key() -> Column:
    """Build a run key from the filename and mtime in epoch seconds, trimming extra zero decimals."""
    seconds = F.regexp_replace(epoch_seconds("mtime").cast("string"), r"0{1,5}\z", "")
    return F.format_string(RUN_KEY_FORMAT, "filename", seconds)


def detect_changed_files(
    polls: DataFrame, poll_ids: Sequence[int], cursor: DataFrame, seen: DataFrame
) -> DataFrame:
    """Return the files in each poll that are ``new`` or ``modified`` since the previous poll.

    ``cursor`` holds the requests from the poll preceding ``poll_ids``, and ``seen`` holds the
    distinct requests from all earlier polls. All polls are compared in one pass.
    """
    poll_id_array = F.lit(list(poll_ids)).cast("array<bigint>")
    files = filter_request_files(polls.filter(F.col("poll_id").isin(poll_ids)))
    snapshots = files.withColumn(
        "step", F.array_position(poll_id_array, F.col("poll_id"))
    ).unionByName(cursor.withColumn("step", F.lit(0)), allowMissingColumns=True)
    # A file has one row per poll, so the window partitions stay small.
    file_window = Window.partitionBy("filename").orderBy("step")
    step = F.col("step")
    previous_mtime = F.col("previous_mtime")
    return (
        snapshots.withColumns(
            {
                "previous_mtime": F.when(
                    F.lag(step).over(file_window) >= step - 1,
                    F.lag("mtime").over(file_window),
                ),
                "seen_in_pass": F.min(step).over(Window.partitionBy(*REQUEST_KEY))
                < step,
            }
        )
        .filter((step > 0) & ~previous_mtime.eqNullSafe(F.col("mtime")))
        .join(
            seen.select(*REQUEST_KEY, F.lit(True).alias("seen_earlier")),
            REQUEST_KEY,
            "left",
        )
        .selectExpr(
            "poll_id",
            *REQUEST_KEY,
            "if(previous_mtime is null, 'new', 'modified') as change",
            "previous_mtime",
            "seen_in_pass or seen_earlier is true as seen_before",
            "body",
        )
    )


def validate(requests: DataFrame, boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """Parse each request ``body`` and add its fields, or a rejection ``reason`` if it is invalid.

    ``request_filename`` is the body's ``filename`` if present, and otherwise the file's name.
    No fields can be read from a body that exceeds the depth or length limits of Spark's parser.
    """

    def get_string_field(key: str) -> Column:
        return J.as_string("document", key).alias(key)

    has_filename = J.get_variant("document", "filename").isNotNull()
    filename = F.when(has_filename, get_string_field("filename")).otherwise(
        F.col("filename")
    )
    raw_fields = F.struct(
        filename.alias("request_filename"),
        get_string_field("borough"),
        get_string_field("start_date"),
        get_string_field("end_date"),
    )
    parsed = (
        with_parsed_json(requests, "object", sole_object, "body")
        .withColumn("document", evaluate_once(as_variant(F.col("object"))))
        .withColumn("written", evaluate_once(raw_fields))
        .select("*", "written.*")
    )
    fields = {
        "request_filename": F.col("request_filename"),
        "borough": F.col("borough"),
        "start_date": parse_iso_date("start_date"),
        "end_date": parse_iso_date("end_date"),
    }
    reason = (
        F.when(F.isnull("object"), "bad_json")
        .when(F.concat(*fields).isNull(), "bad_field")
        .when(fields["start_date"].isNull() | fields["end_date"].isNull(), "bad_date")
        .when(~fields["borough"].isin(list(boroughs)), "bad_borough")
    )
    return parsed.withColumn("reason", reason).select(
        *requests.columns,
        "reason",
        *(
            F.when(F.isnull("reason"), value).alias(key)
            for key, value in fields.items()
        ),
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation, each with its target ``output_name``."""
    return validated.filter("reason is null").select(
        "poll_id",
        *REQUEST_KEY,
        "request_filename",
        file_stem("request_filename").alias("output_name"),
        "borough",
        "start_date",
        "end_date",
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their rejection reason and raw body."""
    return validated.filter("reason is not null").select(
        "poll_id", *REQUEST_KEY, "reason", "body"
    )


def title() -> Column:
    """Build the report title for a valid request."""
    dates = (F.col(name).cast("string") for name in ("start_date", "end_date"))
    return F.format_string(TITLE_FORMAT, "borough", *dates)


def build_output_catalog(requests: DataFrame) -> DataFrame:
    """Aggregate valid requests by output name. ``num_files`` above 1 indicates a name collision."""
    latest_request = F.max(F.struct("poll_id", "filename", title().alias("title")))
    return requests.groupBy("output_name").agg(
        F.count("*").alias("num_requests"),
        F.count_distinct("filename").alias("num_files"),
        latest_request["filename"].alias("last_filename"),
        latest_request["title"].alias("title"),
    )
