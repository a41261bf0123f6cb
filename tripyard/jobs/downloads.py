"""Log requests to a REST service and land downloaded files from a response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.filesystem import HadoopDirectory
from tripyard.operators.per_record import flat_map_records
from tripyard.schemas import RESPONSE_LOG_SCHEMA
from tripyard.sinks.dataset import Append, Dataset, Replace
from tripyard.sinks.files import TaskFolder
from tripyard.sources.http import HttpClient, fetch_pages

RESPONSES = "responses"
DOWNLOADS = "downloads"
FAILED_DOWNLOADS = "failed_downloads"

_REPORT_SCHEMA = (
    "url string, target string, num_attempts bigint, num_failures bigint, last_status int, "
    "landed_response_id bigint, num_bytes bigint, sha256 string"
)


def fetch_load(
    manifest_df: DataFrame, dataset: Dataset, client: HttpClient = HttpClient()
) -> DataFrame:
    """Fetch each ``(resource, url)`` under the next load ID and return the updated response log."""
    log_df = dataset.read(RESPONSES, RESPONSE_LOG_SCHEMA)
    max_load_id, max_response_id = log_df.agg(
        F.max("load_id"), F.max("response_id")
    ).first()
    responses_df = fetch_pages(
        manifest_df, (max_load_id or 0) + 1, (max_response_id or 0) + 1, client
    )
    dataset.commit({RESPONSES: Append(responses_df, "load_id")})
    return dataset.read(RESPONSES)


def land_files(
    manifest_df: DataFrame, responses_df: DataFrame, output_dir: str, dataset: Dataset
) -> DataFrame:
    """Write each manifest URL's latest successful response to its ``target`` in ``output_dir``.

    Earlier responses are skipped because they would be overwritten. If a URL never succeeded, any
    existing file is left unchanged. Stores the failed attempts and a download report, and returns
    the report.
    """
    is_success = F.expr("status <=> 200 and body is not null")
    success_id = F.when(is_success, F.col("response_id"))
    url_summary_df = responses_df.groupBy("url").agg(
        F.count("*").alias("num_attempts"),
        F.count_if(~is_success).alias("num_failures"),
        F.max_by("status", "response_id").alias("last_status"),
        F.max(success_id).alias("landed_response_id"),
        F.max_by("body", success_id).cast("binary").alias("content"),
    )
    destination = HadoopDirectory(dataset.spark, output_dir)
    uri, path = destination.uri, destination.path

    def write_file(download: dict) -> list[dict]:
        folder = TaskFolder(uri)
        target = download["target"]
        content = download.pop("content")
        if content is not None:
            folder.write(target, [content])
        return [download | folder.describe(target) | {"target": f"{path}/{target}"}]

    downloads_df = manifest_df.join(url_summary_df, "url", "left").fillna(
        0, ["num_attempts", "num_failures"]
    )
    failures_df = responses_df.filter(~is_success).select(
        "url", "response_id", "fetched_at", "status"
    )
    dataset.commit(
        {
            DOWNLOADS: Replace(
                flat_map_records(downloads_df, write_file, _REPORT_SCHEMA)
            ),
            FAILED_DOWNLOADS: Replace(failures_df),
        }
    )
    return dataset.read(DOWNLOADS)
