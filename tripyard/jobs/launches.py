"""Jobs for the launch service: its payloads table, current launches and rebuilt documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.jobs.extract import DerivedTable
from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import union_all
from tripyard.operators.nested import LIST_INDEX, ROOT_KEY
from tripyard.operators.ordering import first_per_group
from tripyard.reports.changes import parse_launch_fields
from tripyard.reports.launches import payloads
from tripyard.runtime import stage
from tripyard.sinks.buckets import BUCKET_COLUMN, merge_into_buckets, with_bucket
from tripyard.sinks.dataset import Dataset, Replace, ReplacePartitions

# Collections exposed by the launch service.
RESOURCES = ("launches", "rockets", "crew")

PAYLOADS = "payloads"
CURRENT_LAUNCHES = "current_launches"
REJECTED_LAUNCHES = "rejected_launches"
LAUNCH_DOCUMENTS = "launch_documents"

_CURRENT_COLUMNS = ["id", "flight_number", "name", "date_utc", "upcoming", "success"]
_LINEAGE_COLUMNS = ["load_id", "response_id", "record_index"]


def record_payloads(records: DataFrame) -> DataFrame:
    """Build the payloads table from raw launch records."""
    return payloads(parse_launch_fields(records), "load_id")


DERIVED_FROM_RECORDS = {PAYLOADS: DerivedTable("launches", record_payloads)}
DERIVED_FROM_COLLECTIONS = {PAYLOADS: DerivedTable("launches", payloads)}


def seed_launches(launches: DataFrame, dataset: Dataset) -> None:
    """Initialize the current launches table from a decoded collection."""
    seed_df = launches.selectExpr(
        *_CURRENT_COLUMNS, "array_size(payloads) as num_payloads"
    )
    dataset.commit(
        {CURRENT_LAUNCHES: Replace(with_bucket(seed_df, "id"), BUCKET_COLUMN)}
    )


def upsert_launches(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Upsert launch records from complete loads by id, and return the current launches.

    Each row stores its lineage and is overwritten only by a later record, so loads can be merged
    together, individually or repeatedly. Records without an id go to the rejects table. Only
    buckets that contain an updated id are rewritten.
    """
    updates = stage(
        parse_launch_fields(records).selectExpr(
            *_CURRENT_COLUMNS,
            "array_size(payloads) as num_payloads",
            *_LINEAGE_COLUMNS,
            "if(id is null, record_json, null) as record_json",
        )
    )

    def get_latest_records(*versions: DataFrame) -> DataFrame:
        return first_per_group(
            union_all(versions), ["id"], [*map(F.desc_nulls_last, _LINEAGE_COLUMNS)]
        )

    valid = updates.filter("id is not null").drop("record_json")
    rejected = updates.filter("id is null").select(*_LINEAGE_COLUMNS, "record_json")
    dataset.commit(
        {
            CURRENT_LAUNCHES: merge_into_buckets(
                dataset, CURRENT_LAUNCHES, valid, "id", get_latest_records
            ),
            REJECTED_LAUNCHES: ReplacePartitions(rejected, "load_id"),
        }
    )
    return dataset.read(CURRENT_LAUNCHES).drop(
        "response_id", "record_index", BUCKET_COLUMN
    )


def rebuild_documents(dataset: Dataset) -> DataFrame:
    """Write and return one JSON document per launch, assembled from root and child tables."""
    child_dfs = {
        "payload_ids": dataset.read("launches__payloads").withColumnRenamed(
            "value", "item"
        ),
        "crew_names": lookup_join(
            dataset.read("launches__crew"),
            dataset.read("crew").selectExpr("id as value", "name as item"),
            "value",
            "left",
        ),
        "core_ids": dataset.read("launches__cores").withColumnRenamed("core", "item"),
    }
    elements = union_all(
        df.select(F.col(ROOT_KEY).alias("id"), F.struct(LIST_INDEX, "item").alias(name))
        for name, df in child_dfs.items()
    )
    # Group size is bounded: each group holds one launch's lists, which came from a single row.
    launch_arrays = elements.groupBy("id").agg(
        *(F.sort_array(F.collect_list(name))["item"].alias(name) for name in child_dfs)
    )
    rocket_names = dataset.read("rockets").selectExpr(
        "id as rocket", "name as rocket_name"
    )
    documents = (
        lookup_join(dataset.read("launches"), rocket_names, "rocket", "left")
        .join(launch_arrays, "id", "left")
        .selectExpr(
            "id",
            "name",
            "rocket_name",
            *(f"coalesce({n}, array()) as {n}" for n in child_dfs),
        )
    )
    dataset.commit({LAUNCH_DOCUMENTS: Replace(documents, file_format="json")})
    return dataset.read(LAUNCH_DOCUMENTS)
