"""Enforce a frozen schema on load to protect downstream consumers from schema drift.

A resource's schema consists of every scalar path in its first load, with the JSON type of the first
value at that path. If a record has an unknown path or a type mismatch, the entire record is
quarantined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.json_values import json_type
from tripyard.jobs.extract import Extractions
from tripyard.jobs.ingest import append_records, read_stored_load_ids
from tripyard.operators.joins import lookup_join
from tripyard.operators.json_walk import PATH, explode_leaves
from tripyard.reports.fields import field_types
from tripyard.runtime import checkpoint
from tripyard.sinks.dataset import Append, Dataset, Replace
from tripyard.sources.pages import PARSED_RECORD_FIELDS

FROZEN_SCHEMA = "_frozen_schema"
SCHEMA_CHECKS = "_schema_checks"
QUARANTINED_RECORDS = "_quarantined_records"

_LINEAGE_COLUMNS = ["load_id", "resource", "response_id", "record_index"]
_RECORD_KEY_COLUMNS = ["response_id", "record_index"]
_FROZEN_FIELDS_SCHEMA = "resource string, path string, frozen_type string"
_CHECKS_SCHEMA = (
    "load_id bigint, resource string, response_id bigint, record_index int, new_paths int, "
    "mistyped_paths int, accepted boolean, first_violation string"
)


def load_with_frozen_schema(extractions: Extractions, dataset: Dataset) -> DataFrame:
    """Validate all pending loads, including incomplete ones, and append the valid records.

    Returns the validation results for all records processed so far. Records that were too large to
    parse cannot be validated and are quarantined.
    """
    pending_loads = sorted(
        set(extractions.loads(complete_only=False)) - set(read_stored_load_ids(dataset))
    )
    if pending_loads:
        lineage_df = extractions.records(pending_loads, parts=())
        records_df = extractions.records(pending_loads, PARSED_RECORD_FIELDS)
        schema = checkpoint(
            _freeze_schemas(
                dataset.read(FROZEN_SCHEMA, _FROZEN_FIELDS_SCHEMA),
                lineage_df,
                records_df,
            )
        )
        violations_df = checkpoint(_find_violations(records_df, schema))
        # Checkpoint this join: every table reads it, and with many violations it shuffles all records.
        validated_df = checkpoint(
            _with_validation_results(extractions.records(pending_loads), violations_df)
        )
        results_df = validated_df.selectExpr(
            *_LINEAGE_COLUMNS,
            "size(new) as new_paths",
            "size(mistyped) as mistyped_paths",
            "accepted",
            "array_min(new || mistyped) as first_violation",
        )
        quarantined_df = validated_df.filter("not accepted").selectExpr(
            *_LINEAGE_COLUMNS,
            "new as new_paths",
            "mistyped as mistyped_paths",
            "record_json",
        )
        extra_writes = {
            FROZEN_SCHEMA: Replace(schema),
            SCHEMA_CHECKS: Append(results_df),
            QUARANTINED_RECORDS: Append(quarantined_df),
        }
        append_records(
            validated_df.filter("accepted").select(records_df.columns),
            pending_loads,
            dataset,
            also=extra_writes,
        )
    return dataset.read(SCHEMA_CHECKS, _CHECKS_SCHEMA)


def _freeze_schemas(
    stored_schema_df: DataFrame, lineage_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the stored schemas plus inferred schemas for resources seen for the first time.

    ``lineage_df`` has the same rows as ``records_df``, without the payload.
    """
    first_loads_df = checkpoint(
        lineage_df.groupBy("resource").agg(F.min("load_id").alias("load_id"))
    )
    first_loads_df = first_loads_df.join(
        stored_schema_df.select("resource").distinct(), "resource", "left_anti"
    )
    # The lookup has one row per resource, so it is small and cannot duplicate records.
    initial_records_df = lookup_join(
        records_df, first_loads_df, ["resource", "load_id"], small=True
    )
    new_schema_df = field_types(initial_records_df).selectExpr(
        "resource",
        "path",
        "case when column_type in ('bigint', 'double') then 'number'"
        " when column_type = 'bool' then 'boolean' else 'string' end as frozen_type",
    )
    # A null-path marker row freezes the schema even if a resource's first records have no scalars.
    return stored_schema_df.union(new_schema_df).unionByName(
        first_loads_df.select("resource"), allowMissingColumns=True
    )


def _find_violations(records_df: DataFrame, schema: DataFrame) -> DataFrame:
    """Return the ``new`` and ``mistyped`` paths of each record that violates the schema."""
    leaves_df = explode_leaves(
        records_df.select(*_LINEAGE_COLUMNS, "record"),
        "record",
        {"path": PATH},
        json_type,
    )
    scalars_df = leaves_df.withColumnRenamed("leaf", "type").filter("type is not null")
    return (
        lookup_join(scalars_df, schema, ["resource", "path"], "left")
        .filter("type is distinct from frozen_type")
        .groupBy(*_RECORD_KEY_COLUMNS)
        .agg(
            F.expr("collect_set(path) filter (where frozen_type is null) as new"),
            F.expr(
                "collect_set(path) filter (where frozen_type is not null) as mistyped"
            ),
        )
    )


def _with_validation_results(
    records_df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    """Join records to their violations, keeping ``record`` if accepted and ``record_json`` if not."""
    return (
        lookup_join(records_df, violations_df, _RECORD_KEY_COLUMNS, "left")
        .withColumn("accepted", F.expr("new is null and record is not null"))
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("new", "mistyped")}
        )
        .withColumn("record", F.expr("if(accepted, record, null)"))
        .withColumn("record_json", F.expr("if(accepted, null, record_json)"))
    )
