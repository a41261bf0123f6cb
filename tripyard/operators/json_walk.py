"""Walking JSON of unknown shape and depth inside the JVM."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.json_values import as_map, scalar_kind
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import top_per_group
from tripyard.runtime import checkpoint

GENERATED_LEVELS = 6


class PathAccumulator(NamedTuple):
    """A column that records the way down to a leaf, as three SQL expressions.

    ``into_member`` may use ``{key}`` and ``into_element`` may use ``{position}``. Both may use the
    value of any trail so far, as ``{name}``.
    """

    start: str
    into_member: str
    into_element: str


# The keys on the way, with a null for each list entered.
KEYS = PathAccumulator(
    "cast(array() as array<string>)",
    "array_append({keys}, {key})",
    "array_append({keys}, null)",
)
# The keys joined by dots, with brackets for each list entered, as in cores[].core.
PATH = PathAccumulator(
    "string(null)", "concat_ws('.', {path}, {key})", "concat({path}, '[]')"
)


def explode_leaves(
    rows: DataFrame,
    column: str,
    trails: Mapping[str, PathAccumulator],
    read: Callable[[Column], Column],
) -> DataFrame:
    """One row per scalar, null, empty object or empty list within the variant ``column``.

    A row has the ``trails`` to the value, the other columns, and as ``leaf`` what ``read`` makes of
    the value. The value itself would bring along every key of its record. The elements of a list
    come in their written order.

    Each of the first levels is one ``variant_explode``, all fused into generated code; the rare
    values below them go through a slower loop. Nothing is shuffled.
    """
    kept = [name for name in rows.columns if name != column]
    starts = (f"{trail.start} as {name}" for name, trail in trails.items())
    nodes = rows.selectExpr(*kept, *starts, f"{column} as leaf")

    names = {"key": "key", "position": "pos", **{name: name for name in trails}}
    steps = [
        f"case when pos is null then {name}"
        f" when key is null then {trail.into_element.format(**names)}"
        f" else {trail.into_member.format(**names)} end as {name}"
        for name, trail in trails.items()
    ]
    moves = ("coalesce(value, leaf) as leaf", "pos is not null as has_moved")
    columns = ", ".join([*kept, *steps, *moves])
    levels = "{nodes}"
    for _ in range(GENERATED_LEVELS):
        levels = (
            f"(select {columns} from {levels}, lateral variant_explode_outer(leaf))"
        )
    nodes = rows.sparkSession.sql(levels, nodes=nodes)

    last_level = F.expr("if(has_moved, leaf, null) as leaf")
    deeper = f"if({_has_children('leaf')}, {_deep_leaves_sql(trails)}, null)"
    leaf = F.when(F.isnull("deep"), F.col("shallow")).otherwise(
        read(F.col("deep.leaf"))
    )
    return (
        nodes.select(*kept, *trails, read(F.col("leaf")).alias("shallow"), last_level)
        .selectExpr("*", f"explode_outer({deeper}) as deep")
        .withColumns(
            {name: F.expr(f"if(deep is null, {name}, deep.{name})") for name in trails}
        )
        .select(*kept, *trails, leaf.alias("leaf"))
    )


def count_field_occurrences(records: DataFrame) -> DataFrame:
    """Count the leaves of ``records`` per ``resource``, :data:`KEYS` and scalar ``kind``.

    ``first_seen`` sorts the groups by their first leaf: by load, response and place in the body.
    Within a record, keys are taken in sorted order unless it brings its ``key_order``.
    """
    # One number holds response, record and a count of the leaves. Unlike a struct, it keeps the
    # aggregation over all leaves in a hash table.
    start = f"cast(response_id * {2**63}BD + shiftleft(bigint(record_index), 32) as decimal(38))"
    numbered = records.selectExpr(
        "resource", "load_id", f"{start} as start", "key_order", "record"
    )
    found = explode_leaves(numbered, "record", {"keys": KEYS}, scalar_kind).withColumns(
        {
            "kind": F.col("leaf"),
            "place": F.col("start") + F.monotonically_increasing_id() % 2**32,
            "written": F.array_position("key_order", F.col("keys")),
        }
    )
    record = F.col("place") - F.pmod("place", F.lit(2**32))
    return (
        found.groupBy("resource", "keys", "kind", "load_id")
        .agg(
            F.count("*").alias("count"),
            F.min("place").alias("place"),
            F.min_by("written", "place").alias("written"),
        )
        .groupBy("resource", "keys", "kind")
        .agg(
            F.sum("count").alias("count"),
            F.min(F.struct("load_id", record, "written", "place")).alias("first_seen"),
        )
    )


def find_common_keys(records: DataFrame) -> DataFrame:
    """Each top-level ``key`` that all records of a ``resource`` have, if a load has several."""
    sizes = (
        records.filter("record is not null")
        .groupBy("resource", "load_id")
        .count()
        .groupBy("resource")
        .agg(F.expr("if(max(count) > 1, sum(count), null) as count"))
    )
    keys = records.select(
        "resource", F.explode(F.map_keys(as_map("record"))).alias("key")
    )
    holders = keys.groupBy("resource", "key").count()
    return lookup_join(holders, checkpoint(sizes), ["resource", "count"]).drop("count")


def collapse_sparse_keys(
    sightings: DataFrame, width: int, kept: DataFrame
) -> DataFrame:
    """Let objects that are keyed by data, such as ids, count as single values of the kind ``json``.

    That is any object with at least ``width`` different keys. Its keys that are more frequent than
    the one at that rank stay fields of their own as well, and so do the top-level keys ``kept``.
    """
    steps = sightings.selectExpr("*", "posexplode(keys) as (depth, key)").filter(
        "key is not null"
    )
    steps = steps.withColumn("parent", F.slice("keys", 1, F.col("depth")))
    owner = ["resource", "parent"]
    members = checkpoint(steps.groupBy(*owner, "key").agg(F.sum("count").alias("uses")))
    ranked = top_per_group(members, owner, [F.desc("uses")], width, "rank")
    bars = checkpoint(
        ranked.filter(F.col("rank") == width).selectExpr(*owner, "uses as bar")
    )
    sparse = (
        lookup_join(members, bars, owner).filter("uses <= bar").select(*owner, "key")
    )
    kept = kept.withColumn("parent", F.expr(KEYS.start))
    sparse = sparse.join(kept, [*owner, "key"], "left_anti")
    # Null kinds and the nulls among the keys are equal only inside a struct.
    field = F.struct("resource", "keys", "kind")
    cuts = (
        lookup_join(steps, checkpoint(sparse), [*owner, "key"], "left_semi")
        .groupBy(field.alias("field"))
        .agg(F.min("depth").alias("cut"))
    )
    return (
        sightings.withColumn("field", field)
        .join(cuts, "field", "left")
        .groupBy(
            "resource",
            F.expr("coalesce(slice(keys, 1, cut), keys) as keys"),
            F.expr("if(cut is null, kind, 'json') as kind"),
        )
        .agg(F.sum("count").alias("count"), F.min("first_seen").alias("first_seen"))
    )


def _members(value: str) -> str:
    return f"map_entries(try_cast({value} as map<string, variant>))"


def _elements(value: str) -> str:
    return f"try_cast({value} as array<variant>)"


def _has_children(value: str) -> str:
    return f"coalesce(array_size({_members(value)}), array_size({_elements(value)}), 0) > 0"


def _deep_leaves_sql(trails: Mapping[str, PathAccumulator]) -> str:
    """SQL for all leaves below ``leaf``: a loop that replaces the open nodes by their children.

    A value has no more levels than its text has opening brackets.
    """
    names = {
        "key": "child.key",
        "position": "place",
        **{name: f"node.{name}" for name in trails},
    }
    member = "".join(
        f"'{name}', {t.into_member.format(**names)}, " for name, t in trails.items()
    )
    element = "".join(
        f"'{name}', {t.into_element.format(**names)}, " for name, t in trails.items()
    )
    root = f"array(struct({', '.join(trails)}, leaf))"
    is_open = _has_children("node.leaf")
    return f"""
        aggregate(
            sequence(0, regexp_count(to_json(leaf), r'[\\[{{]')),
            named_struct('open', {root}, 'done', slice({root}, 1, 0)),
            (state, level) -> if(size(state.open) = 0, state, named_struct(
                'open', flatten(transform(state.open, node -> coalesce(
                    transform({_members("node.leaf")},
                              child -> named_struct({member}'leaf', child.value)),
                    transform({_elements("node.leaf")},
                              (child, place) -> named_struct({element}'leaf', child)),
                    array()))),
                'done', state.done || filter(state.open, node -> not {is_open}))),
            state -> state.done)
    """
