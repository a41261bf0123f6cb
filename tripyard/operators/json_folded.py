"""Flatten JSON objects with too many keys for columns into one long-format overflow table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.json_values import scalar_kind
from tripyard.functions.text import PATH_SEPARATOR, snake_case
from tripyard.operators.joins import lookup_join
from tripyard.operators.json_walk import KEYS, PathAccumulator, explode_leaves
from tripyard.operators.nested import LOAD_ID, ROW_ID, UNNAMED_LIST, UNNAMED_SCALAR
from tripyard.runtime import stage

OVERFLOW_VALUES = "_folded_values"
OVERFLOW_VALUES_SCHEMA = (
    f"resource string, {ROW_ID} string, {LOAD_ID} bigint, keys array<string>, "
    "positions array<int>, kind string, value string, table_name string, column_name string"
)
# Overflow lists from replaced loads, which remain tracked just like emptied child tables.
EMPTIED_LISTS = "_emptied_lists"
EMPTIED_LISTS_SCHEMA = "resource string, keys array<string>"

_POSITIONS = PathAccumulator(
    "cast(array() as array<int>)",
    "{positions}",
    "array_append({positions}, {position})",
)


def extract_overflow_values(records: DataFrame, fields: Sequence[tuple]) -> DataFrame:
    """Extract the values in ``(resource, _row_id, _load_id, record)`` not covered by ``fields``.

    Each scalar and each list element produces a row with its path (``keys``, null for each list),
    its ``positions`` in those lists, and the ``table_name`` it belongs to. Only scalars have a
    ``column_name``, a ``kind`` and a string ``value``.
    """

    def parse_leaf(leaf: Column) -> Column:
        text = F.try_variant_get(leaf, "$", "string")
        return F.struct(scalar_kind(leaf).alias("kind"), text.alias("value"))

    id_cols = ["resource", ROW_ID, LOAD_ID]
    leaves = explode_leaves(
        records, "record", {"keys": KEYS, "positions": _POSITIONS}, parse_leaf
    )
    leaves = stage(leaves.select(*id_cols, "keys", "positions", "leaf.*"))
    fields_df = records.sparkSession.createDataFrame(
        fields, f"{EMPTIED_LISTS_SCHEMA}, kind string"
    )

    scalars = _unknown(leaves.filter("kind is not null"), fields_df)
    elements = _unknown(
        _explode_ancestor_lists(leaves),
        _explode_ancestor_lists(fields_df).select("resource", "keys"),
    )
    elements = elements.selectExpr(
        *id_cols, "keys", "slice(positions, 1, level + 1) as positions"
    )

    depth = F.coalesce(F.array_max(_list_depths()), F.lit(0))
    segment_expr = (
        f"if(key is null and get(keys, at - 1) is null, '{UNNAMED_LIST}', key)"
    )
    table = _name(
        F.slice(F.expr(f"transform(keys, (key, at) -> {segment_expr})"), 1, depth)
    )
    column = F.coalesce(
        _name(F.slice("keys", depth + 1, F.size("keys"))), F.lit(UNNAMED_SCALAR)
    )
    return scalars.unionByName(
        elements.distinct(), allowMissingColumns=True
    ).withColumns(
        {
            "table_name": F.concat_ws(PATH_SEPARATOR, "resource", table),
            "column_name": F.when(F.isnotnull("kind"), column),
        }
    )


def _list_depths() -> Column:
    return F.expr(
        "array_compact(transform(keys, (key, at) -> if(key is null, at + 1, null)))"
    )


def _explode_ancestor_lists(df: DataFrame) -> DataFrame:
    """Repeat each row once per enclosing list, with that list's ``keys`` and ``level``."""
    exploded = df.select("*", F.posexplode(_list_depths()).alias("level", "depth"))
    return exploded.withColumn("keys", F.expr("slice(keys, 1, depth)"))


def _unknown(df: DataFrame, known_fields: DataFrame) -> DataFrame:
    field = F.struct(*known_fields.columns).alias("field")
    unmatched = lookup_join(
        df.select("*", field), known_fields.select(field), "field", "left_anti"
    )
    return unmatched.drop("field")


def _name(keys: Column) -> Column:
    return F.when(F.size(keys) > 0, snake_case(F.array_join(keys, PATH_SEPARATOR)))
