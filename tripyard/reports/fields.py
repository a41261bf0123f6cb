"""Profiling of field values, types and cardinalities in schemaless JSON records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import json_values as J
from tripyard.functions.text import PATH_SEPARATOR, snake_case
from tripyard.operators.json_schema import typed_column_names, typed_columns
from tripyard.operators.json_walk import (
    PathAccumulator,
    count_field_occurrences,
    explode_leaves,
)
from tripyard.operators.nested import UNNAMED_LIST, UNNAMED_SCALAR
from tripyard.reports.estimates import SKETCH_BITS

# When traversal enters an array, the keys accumulated for the column name move to the table name.
_JOIN = f"concat_ws('{PATH_SEPARATOR}', %s, %s)"
_LOCATION_ACCUMULATORS = {
    "table_keys": PathAccumulator(
        start="string(null)",
        into_member="{table_keys}",
        into_element=_JOIN
        % ("{table_keys}", f"coalesce({{column_keys}}, '{UNNAMED_LIST}')"),
    ),
    "column_keys": PathAccumulator(
        start="string(null)",
        into_member=_JOIN % ("{column_keys}", "{key}"),
        into_element="string(null)",
    ),
    "positions": PathAccumulator(
        start="string(null)",
        into_member="{positions}",
        into_element="concat_ws('.', {positions}, {position})",
    ),
}


def locate_scalars(records: DataFrame) -> DataFrame:
    """Return each non-null scalar with its target table, array positions and column name."""

    def to_typed_value(leaf: Column) -> Column:
        text = F.try_variant_get(leaf, "$", "string")
        return F.struct(J.json_type(leaf).alias("type"), text.alias("text"))

    lineage_columns = ["resource", "response_id", "record_index"]
    leaves = explode_leaves(
        records.select(*lineage_columns, "record"),
        "record",
        _LOCATION_ACCUMULATORS,
        to_typed_value,
    )
    scalars = leaves.select("*", "leaf.*").filter("type is not null")
    return scalars.select(
        "response_id",
        "record_index",
        F.concat_ws(PATH_SEPARATOR, "resource", snake_case("table_keys")).alias(
            "table_name"
        ),
        F.coalesce("positions", F.lit("")).alias("list_path"),
        F.coalesce(snake_case("column_keys"), F.lit(UNNAMED_SCALAR)).alias(
            "column_name"
        ),
        F.expr("if(type = 'string', text, null) as text_value"),
        F.expr("if(type = 'number', double(text), null) as number_value"),
        F.expr("if(type = 'boolean', boolean(text), null) as bool_value"),
    )


def field_types(records: DataFrame) -> DataFrame:
    """Return the first observed type and the value counts by type for each resource and path."""
    segments = F.transform(
        "keys", lambda key: F.coalesce(F.concat(F.lit("."), key), F.lit("[]"))
    )
    path = F.regexp_replace(F.array_join(segments, ""), r"^\.", "")
    return (
        count_field_occurrences(records)
        .filter("kind is not null")
        .groupBy("resource", path.alias("path"))
        .agg(
            F.min_by("kind", "first_seen").alias("column_type"),
            *(
                F.expr(f"sum(if(kind = '{kind}', count, 0)) num_{kind}")
                for kind in J.SCALAR_KINDS
            ),
        )
    )


def split_by_type(
    records: DataFrame, types_by_field: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read each top-level field as its first listed type, adding a column for each other type."""
    columns = (
        column
        for name, types in types_by_field.items()
        for column in typed_columns("record", (name,), typed_column_names(name, types))
    )
    return records.select("response_id", "record_index", *columns)


def text_cardinality(records: DataFrame) -> DataFrame:
    """Estimate distinct string counts per top-level field and load to identify candidate keys."""
    fields = records.select(
        "resource",
        "load_id",
        F.posexplode_outer(J.as_map("record")).alias("position", "field_name", "value"),
    ).withColumn("text", J.as_string("value"))
    # Hash the values first, because HyperLogLog sketches ignore empty strings.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    load_window = Window.partitionBy("resource", "load_id")
    return (
        fields.groupBy("resource", "load_id", "field_name")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) as num_records"),
            F.count("text").alias("num_values"),
            F.hll_sketch_estimate(F.hll_sketch_agg(text_hash, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
        .withColumn("num_records", F.sum("num_records").over(load_window))
        .filter("num_values > 0")
    )
