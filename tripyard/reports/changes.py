"""Change detection and version history for records across extractions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import evaluate_once
from tripyard.functions import json_values as J
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import first_per_group
from tripyard.runtime import checkpoint

TRACKED_FIELDS = ("name", "date_utc", "upcoming")


def parse_launch_fields(records: DataFrame) -> DataFrame:
    """Parse the main launch fields into typed columns. Values of the wrong type become null."""
    parsers = {
        "id": J.as_string,
        "flight_number": J.as_bigint,
        "name": J.as_string,
        "date_utc": J.as_string,
        "upcoming": J.as_bool,
        "success": J.as_bool,
        "payloads": _as_strings,
    }
    return records.filter("resource = 'launches'").withColumns(
        {name: parse("record", name) for name, parse in parsers.items()}
    )


def launch_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each launch's name, date and upcoming flag across loads."""
    latest_per_load = first_per_group(
        parse_launch_fields(records).filter("id is not null"),
        ["id", "load_id"],
        [F.desc("response_id"), F.desc("record_index")],
    )
    # After deduplication, each launch has at most one row per load.
    launch_window = Window.partitionBy("id").orderBy("load_id")
    tracked = F.struct(*TRACKED_FIELDS)
    return (
        latest_per_load.withColumn(
            "is_repeat", F.lag(tracked).over(launch_window).eqNullSafe(tracked)
        )
        .filter("not is_repeat")
        .select(
            "id",
            F.row_number().over(launch_window).alias("version"),
            *TRACKED_FIELDS,
            F.col("load_id").alias("valid_from_load"),
            F.lead("load_id").over(launch_window).alias("valid_to_load"),
        )
    )


def change_feed(records: DataFrame, url_outcomes: DataFrame) -> DataFrame:
    """Return records added, removed or changed between a resource's successive complete snapshots.

    ``url_outcomes`` holds the outcome of every requested URL. Snapshots with a failed page are
    skipped, since their missing records would be reported as removals.
    """
    resource_window = Window.partitionBy("resource").orderBy("load_id")
    snapshots = (
        url_outcomes.groupBy("resource", "load_id")
        .agg(F.bool_and("succeeded").alias("is_complete"))
        .filter("is_complete")
        .withColumn("previous_load_id", F.lag("load_id").over(resource_window))
    )
    # Each snapshot is the new side of its own diff and the old side of the next.
    diff_sides = snapshots.filter("previous_load_id is not null").selectExpr(
        "resource",
        "load_id as new_load_id",
        "previous_load_id",
        "stack(2, load_id, true, previous_load_id, false) as (load_id, is_new)",
    )
    keyed_records = records.withColumn("id", J.as_string("record", "id")).filter(
        "id is not null"
    )
    record_order = F.struct("response_id", "record_index")
    record_pairs = (
        lookup_join(keyed_records, checkpoint(diff_sides), ["resource", "load_id"])
        .groupBy(
            "resource", F.col("new_load_id").alias("load_id"), "previous_load_id", "id"
        )
        .agg(
            F.max_by("record", F.when(~F.col("is_new"), record_order)).alias("old"),
            F.max_by("record", F.when(F.col("is_new"), record_order)).alias("new"),
        )
    )
    key_columns = ["resource", "load_id", "previous_load_id", "id"]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_fields = F.array_join(F.sort_array("keys"), ",")
    return (
        record_pairs.withColumn(
            "keys", evaluate_once(_changed_keys(F.col("old"), F.col("new")))
        )
        .filter("keys is null or size(keys) > 0")
        .select(
            *key_columns,
            change_type.alias("change"),
            changed_fields.alias("changed_fields"),
        )
    )


def _as_strings(value: str, key: str) -> Column:
    return F.transform(J.as_list(value, key), lambda item: J.as_string(item))


def _changed_keys(old: Column, new: Column) -> Column:
    """Return the top-level keys whose values differ, or null if either record is null.

    A missing key is treated as a null value.
    """

    def serialize_fields(record: Column) -> Column:
        return F.transform_values(J.as_map(record), lambda _, value: F.to_json(value))

    def values_differ(_: Column, before: Column, after: Column) -> Column:
        before, after = (F.coalesce(text, F.lit("null")) for text in (before, after))
        return (before != after) & (
            J.normalize_numbers(before) != J.normalize_numbers(after)
        )

    change_flags = F.map_zip_with(
        serialize_fields(old), serialize_fields(new), values_differ
    )
    return F.map_keys(F.map_filter(change_flags, lambda _, is_different: is_different))
