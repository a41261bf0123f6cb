"""Plans that ingest a log of HTTP responses into files and relational tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.jobs import ingest, inventory
from tripyard.jobs.downloads import land_files
from tripyard.jobs.extract import export_records
from tripyard.jobs.frozen import load_with_frozen_schema
from tripyard.jobs.launches import DERIVED_FROM_RECORDS, RESOURCES
from tripyard.plans import landed_responses, new_dataset
from tripyard.reports import changes, fields
from tripyard.reports.attempts import summarize_reliability
from tripyard.runtime import new_scratch_path
from tripyard.sources.exports import Exports

# Launch fields with type drift: the stored type, followed by the types that get a variant column.
DRIFTING_FIELDS = {
    "flight_number": ("bigint", "double", "text", "bool"),
    "success": ("bool", "text"),
    "date_utc": ("timestamp", "text"),
}


def fetch_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each URL's latest successful response to a file and report which files landed."""
    attempts_df = Exports(spark, sf_dir).table("api_responses")
    manifest_df = (
        attempts_df.select("url").distinct().withColumn("target", F.sha2("url", 256))
    )
    output_dir = new_scratch_path(spark, "files")
    dataset = new_dataset(spark, "downloads")
    return land_files(manifest_df, attempts_df, output_dir, dataset)


def extract_rest_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the raw records of each page, deduplicating retries and redeliveries."""
    return export_records(
        Exports(spark, sf_dir).responses(), new_dataset(spark, "records")
    )


def endpoint_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize failure causes and retry recoveries per load, to tune timeouts and retries."""
    return summarize_reliability(Exports(spark, sf_dir).responses())


def load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that every load has rows for each expected table and no missing pages."""
    return landed_responses(spark, sf_dir).audit(RESOURCES, DERIVED_FROM_RECORDS)


def ingest_nested_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append every complete load to root, child and derived tables, and count their rows."""
    dataset = new_dataset(spark, "collections")
    ingest.append_loads(landed_responses(spark, sf_dir), dataset, DERIVED_FROM_RECORDS)
    return inventory.row_counts(dataset)


def ingest_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite all tables with the latest complete load and return the collection sizes."""
    dataset = new_dataset(spark, "collections")
    ingest.replace_with_latest(
        landed_responses(spark, sf_dir), dataset, DERIVED_FROM_RECORDS
    )
    return inventory.collection_sizes(dataset)


def ingest_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each complete load as a separate snapshot dataset and list all their records."""
    extractions = landed_responses(spark, sf_dir)
    root_dir = new_scratch_path(spark, "snapshots")
    datasets = ingest.snapshot_loads(
        extractions, root_dir, "launch_data", DERIVED_FROM_RECORDS
    )
    records_df = inventory.read_root_strings(spark, datasets, ["id", "name"])
    return records_df.withColumnRenamed("id", "record_id")


def evolve_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all loads, complete or not, and report when columns appeared or stopped appearing."""
    extractions = landed_responses(spark, sf_dir)
    dataset = new_dataset(spark, "collections")
    for load in extractions.loads(complete_only=False):
        ingest.append_loads(extractions, dataset, loads=[load])
    return inventory.column_history(dataset)


def enforce_frozen_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Freeze each schema after its first load, load conforming records and quarantine the rest."""
    return load_with_frozen_schema(
        landed_responses(spark, sf_dir), new_dataset(spark, "collections")
    )


def normalize_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map every scalar in the records to its relational table, row and column."""
    return fields.locate_scalars(_load_records(spark, sf_dir))


def infer_json_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a type for every field and count its values by type."""
    return fields.field_types(_load_records(spark, sf_dir))


def split_variant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the stored types of drifting launch fields, moving mismatches to variant columns."""
    launches_df = _load_records(spark, sf_dir).filter("resource = 'launches'")
    return fields.split_by_type(launches_df, DRIFTING_FIELDS)


def approx_field_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each text field to find candidate merge keys."""
    return fields.text_cardinality(_load_records(spark, sf_dir))


def snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff successive complete extractions into a feed of added, removed and changed records."""
    extractions = landed_responses(spark, sf_dir)
    return changes.change_feed(extractions.records(), extractions.urls())


def _load_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landed_responses(spark, sf_dir).records()
