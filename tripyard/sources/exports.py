"""Read source tables from an export directory, each a file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.schemas import (
    RESPONSE_LOG_SCHEMA,
    SOURCE_TO_STORED_NAMES,
    TRIP_FILE_SCHEMA,
)

SCHEMAS = {
    "raw_trips": f"file_month string, {TRIP_FILE_SCHEMA}",
    "reissued_trips": f"file_month string, {TRIP_FILE_SCHEMA}",
    "raw_zones": "objectid bigint, locationid bigint, zone string, borough string, the_geom string",
    "zone_csv_lines": "line_no bigint, line string",
    "prior_weeks": (
        "period string, num_trips bigint, total_amount double, trip_distance double, "
        "passenger_count bigint"
    ),
    "request_polls": (
        "filename string, poll_id bigint, mtime timestamp_ntz, is_file boolean, body string"
    ),
    "api_responses": RESPONSE_LOG_SCHEMA,
    "launches": (
        "id string, flight_number bigint, name string, date_utc string, upcoming boolean, "
        "success boolean, rocket string, launchpad string, details string, "
        "payloads array<string>, crew array<string>, "
        "cores array<struct<core string, reused boolean, landing_type string, "
        "landing_success boolean>>, "
        "failures array<struct<seconds bigint, reason string, tags array<string>>>, "
        "fairings struct<recovered boolean, ships array<string>>, "
        "links struct<patch struct<small string, large string>, webcast string>"
    ),
    "rockets": (
        "id string, name string, active boolean, cost_per_launch bigint, "
        "height struct<meters double, feet double>, mass struct<kg bigint, lb bigint>, "
        "stages array<struct<engines bigint, tags array<string>>>, description string"
    ),
    "crew": "id string, name string, agency string, status string, launches array<string>",
    "load_runs": (
        "run_index bigint, sweep_id bigint, extract_workers bigint, normalize_workers bigint, "
        "load_workers bigint, buffer_max_items bigint, execution_time double"
    ),
}


class Exports:
    """Reads exported tables with explicit schemas to avoid a schema inference job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an exported table with its source column names."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams require a directory or glob. This glob matches the table's file or directory.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def trips(self, name: str = "raw_trips") -> DataFrame:
        """Read exported trips, renaming columns to match the trips table."""
        return self.table(name).withColumnsRenamed(SOURCE_TO_STORED_NAMES)

    def trip_stream(self, files_per_batch: int = 10_000) -> DataFrame:
        """Stream :meth:`trips` in micro-batches so a long backfill can checkpoint its progress."""
        return self.stream("raw_trips", files_per_batch).withColumnsRenamed(
            SOURCE_TO_STORED_NAMES
        )

    def zones(self) -> DataFrame:
        """Read exported zones, renaming columns to match the zones table."""
        column_mapping = {"locationid": "zone_id", "the_geom": "geometry"}
        return self.table("raw_zones").withColumnsRenamed(column_mapping)

    def responses(self) -> DataFrame:
        """Read the log of HTTP request attempts."""
        return self.table("api_responses")

    def collections(self) -> dict[str, DataFrame]:
        """Read the decoded launch, rocket and crew collections."""
        return {name: self.table(name) for name in ("launches", "rockets", "crew")}
