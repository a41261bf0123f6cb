"""Plans that build tables, histories and statistics for launches, rockets and crew."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs import launches as jobs
from tripyard.jobs.extract import DerivedTable
from tripyard.jobs.ingest import load_collections
from tripyard.jobs.inventory import child_rows, column_catalog
from tripyard.plans import landed_responses, new_dataset
from tripyard.plans.launches import custom_tables
from tripyard.reports import changes, launches
from tripyard.sources.exports import Exports
from tripyard.streaming.launches import ingest_launch_pages, read_payloads


def flatten_launches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each nested launch into one relational row."""
    return launches.flatten_launch_records(Exports(spark, sf_dir).table("launches"))


def launch_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the launches and their derived payloads table, and return the payloads."""
    dataset = new_dataset(spark, "launches")
    collections = {"launches": Exports(spark, sf_dir).table("launches")}
    load_collections(collections, dataset, jobs.DERIVED_FROM_COLLECTIONS)
    return dataset.read(jobs.PAYLOADS).select("id", "launch_id", "flight_number")


def split_child_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the collections as root and child tables, and list the rows of all child tables."""
    dataset = new_dataset(spark, "collections")
    load_collections(Exports(spark, sf_dir).collections(), dataset)
    return child_rows(dataset)


def rebuild_launch_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the normalized collections, then rebuild launch documents with names resolved."""
    dataset = new_dataset(spark, "collections")
    load_collections(Exports(spark, sf_dir).collections(), dataset)
    return jobs.rebuild_documents(dataset)


def derive_custom_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the collections with custom derived tables and return the column catalog.

    Demonstrates both styles of table function: the DataFrame API and row-wise Python.
    """
    derived_tables = jobs.DERIVED_FROM_COLLECTIONS | {
        "agencies": DerivedTable("crew", custom_tables.agencies),
        "rocket_stacks": DerivedTable("rockets", custom_tables.rocket_stacks),
    }
    dataset = new_dataset(spark, "collections")
    load_collections(Exports(spark, sf_dir).collections(), dataset, derived_tables)
    return column_catalog(dataset)


def merge_launch_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert later extractions into the stored launches, keeping one current row per ID."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "launches")
    jobs.seed_launches(reader.table("launches"), dataset)
    return jobs.upsert_launches(landed_responses(spark, sf_dir).records(), dataset)


def stream_payload_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append payloads from a stream of launch page responses."""
    dataset = new_dataset(spark, "launches")
    ingest_launch_pages(
        Exports(spark, sf_dir).stream("api_responses"), dataset
    ).awaitTermination()
    return read_payloads(dataset)


def launch_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each launch version with the range of loads in which it was valid (SCD Type 2)."""
    return changes.launch_versions(landed_responses(spark, sf_dir).records())


def check_launch_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dangling and one-way references between launches, rockets and crew."""
    return launches.find_integrity_violations(**Exports(spark, sf_dir).collections())


def rocket_launch_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize flights, success, payloads and landings per rocket and year."""
    reader = Exports(spark, sf_dir)
    return launches.yearly_rocket_stats(
        reader.table("launches"), reader.table("rockets")
    )


def core_turnaround(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each booster's flights with the turnaround time in days between them."""
    return launches.core_flights(Exports(spark, sf_dir).table("launches"))


def launch_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group launches into connected components linked by shared boosters or payloads."""
    return launches.find_launch_families(Exports(spark, sf_dir).table("launches"))
