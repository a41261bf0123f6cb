"""Relational schema inference for JSON records, with additive schema evolution."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName
from tripyard.functions import json_values as J
from tripyard.functions.text import path_name
from tripyard.operators.json_folded import OVERFLOW_VALUES, extract_overflow_values
from tripyard.operators.json_walk import (
    count_field_occurrences,
    collapse_sparse_keys,
    find_common_keys,
)
from tripyard.operators.nested import (
    LOAD_ID,
    ROW_ID,
    SYSTEM_COLUMNS,
    FieldPath,
    Layout,
    child_table_name,
    column_name,
    split_tables,
)
from tripyard.runtime import checkpoint, map_concurrently, stage

# An object with at least this many distinct keys is treated as a map. It is stored as JSON text in
# one column, and its scalars and list elements become rows of the overflow table.
MAP_KEYS = 1_000

_READERS = {
    "bigint": J.as_bigint,
    "double": J.as_double,
    "bool": J.as_bool,
    "timestamp": J.as_timestamp,
    "text": J.as_string,
    "json": J.as_json,
}


class Field(NamedTuple):
    """A path in a resource's records and a scalar type observed at that path.

    ``keys`` has a None for each enclosing list. ``kind`` is None for nulls and empty containers.
    """

    resource: str
    keys: tuple[str | None, ...]
    kind: str | None

    def steps(self) -> list[FieldPath]:
        """Return the relative path to each enclosing list, then the path within the innermost."""
        segments: list[FieldPath] = [()]
        for key in self.keys:
            if key is None:
                segments.append(())
            else:
                segments[-1] += (key,)
        return segments


def typed_column_names(name: str, kinds: Iterable[str]) -> dict[str, str]:
    """Map types to column names: ``name`` for the first, ``<name>__v_<kind>`` for the rest."""
    return {
        kind: f"{name}__v_{kind}" if index else name for index, kind in enumerate(kinds)
    }


def typed_columns(
    value: ColumnOrName, keys: FieldPath, column_names: Mapping[str, str]
) -> Iterator[Column]:
    """Losslessly split a field of ``value`` into one column per type in ``column_names``."""
    for kind, name in column_names.items():
        column = _READERS[kind](value, *keys)
        if kind == "text" and "timestamp" in column_names:
            column = F.when(J.as_timestamp(value, *keys).isNull(), column)
        yield column.alias(name)


class JsonSchema:
    """Tables and columns for all fields observed so far.

    ``columns[table][keys][kind]`` is a stored column name. The first type observed at a path sets
    that column's type, and later types get sibling columns, so stored data is never rewritten.
    Name collisions, such as ``dry_mass`` and ``dryMass``, are resolved by appending ``_``.
    The schema is derived from the field list, which is the only state to persist between loads.
    """

    def __init__(self, fields: Iterable[Iterable] = ()) -> None:
        self.fields = list(
            dict.fromkeys(
                Field(resource, tuple(keys), kind) for resource, keys, kind in fields
            )
        )
        self.columns: dict[str, dict[FieldPath, dict[str, str]]] = {}
        used_names: dict[str, set[str]] = defaultdict(lambda: {"", *SYSTEM_COLUMNS})
        for field in self.fields:
            *list_paths, keys = field.steps()
            table = field.resource
            for list_path in list_paths:
                self.columns.setdefault(table, {})
                table = child_table_name(table, list_path)
            columns = self.columns.setdefault(table, {})
            if field.kind:
                _register_type(
                    columns.setdefault(keys, {}),
                    column_name(keys),
                    field.kind,
                    used_names[table],
                )

    @property
    def resources(self) -> list[str]:
        """The resources with at least one observed record, which are also the root tables."""
        return sorted({field.resource for field in self.fields})

    @property
    def top_level_lists(self) -> list[tuple[str, str]]:
        """The ``(resource, key)`` of each top-level list with at least one observed element."""
        return sorted(
            {(f.resource, f.keys[0]) for f in self.fields if f.keys[1:2] == (None,)}
        )

    @property
    def folded_resources(self) -> list[str]:
        """The resources in which an object had too many keys to flatten into columns."""
        return sorted({field.resource for field in self.fields if field.kind == "json"})

    def extended(self, records: DataFrame) -> "JsonSchema":
        """Return a copy of this schema extended with the new fields in ``records``."""
        field_counts = checkpoint(count_field_occurrences(records))
        rows = field_counts.limit(MAP_KEYS).collect()
        # With fewer than MAP_KEYS fields in total, no object can be a map.
        if len(rows) == MAP_KEYS:
            rows = collapse_sparse_keys(
                field_counts, MAP_KEYS, find_common_keys(records)
            ).collect()

        def sort_key(row: Row) -> tuple:
            """Order fields so that, within a load, already normalized keys win name collisions."""
            load_id, record, key_position, leaf_position = row.first_seen
            needs_normalization = any(
                key and path_name([key]) != key for key in row["keys"]
            )
            return (
                load_id,
                needs_normalization,
                record,
                key_position or 0,
                leaf_position,
            )

        new_fields = (
            (row.resource, row["keys"], row.kind) for row in sorted(rows, key=sort_key)
        )
        return JsonSchema([*self.fields, *new_fields])

    def unfilled_tables(self, batch: "JsonSchema") -> set[str]:
        """Return the tables that receive no rows from records whose own schema is ``batch``."""
        # An object collapsed to JSON may contain lists that have child tables from earlier loads.
        collapsed = batch.folded_resources
        possible = JsonSchema(
            [*batch.fields, *(f for f in self.fields if f.resource in collapsed)]
        )
        return self.columns.keys() - possible.columns.keys()

    def tables(
        self, records: DataFrame, empty_tables: Collection[str] = ()
    ) -> dict[str, DataFrame]:
        """Return every table in the schema, populated from ``records``.

        Each resource is parsed once into nested Parquet, from which a table reads only its columns.
        No data is read for ``empty_tables``, as returned by :meth:`unfilled_tables`.
        """

        def build_resource_tables(resource: str) -> dict[str, DataFrame]:
            fields = [
                (f.steps(), f.kind) for f in self.fields if f.resource == resource
            ]
            item, layout = self._typed(F.col("record"), resource, (), fields)
            items = records.filter(F.col("resource") == resource).select(
                _record_key().alias("key"),
                "load_id",
                item.alias("item"),
            )
            dfs = split_tables(
                items if resource in empty_tables else stage(items), layout
            )
            return {
                name: df.limit(0) if name in empty_tables else df
                for name, df in dfs.items()
            }

        table_groups = map_concurrently(
            records.sparkSession, build_resource_tables, self.resources
        )
        if self.folded_resources:
            table_groups.append({OVERFLOW_VALUES: self.folded(records)})
        tables = {name: df for group in table_groups for name, df in group.items()}
        if len(tables) < sum(map(len, table_groups)):
            raise ValueError(
                "A resource has the same name as a child table of another one."
            )
        return tables

    def folded(self, records: DataFrame) -> DataFrame:
        """Return the scalars and list elements of ``records`` with no column or child table."""
        root_records = records.filter(
            F.col("resource").isin(self.folded_resources)
        ).select(
            "resource",
            F.concat_ws("/", "resource", _record_key()).alias(ROW_ID),
            F.col("load_id").cast("bigint").alias(LOAD_ID),
            "record",
        )
        return extract_overflow_values(root_records, self.fields)

    def _typed(
        self,
        value: Column,
        table: str,
        source_keys: FieldPath,
        fields: list[tuple[list[FieldPath], str | None]],
    ) -> tuple[Column, Layout]:
        """Build the struct of typed columns and lists for one row of ``table``, and its layout."""
        scalars, list_fields = {}, defaultdict(list)
        for (keys, *nested_paths), kind in fields:
            if nested_paths:
                list_fields[keys].append((nested_paths, kind))
            elif kind:
                scalars[keys] = self.columns[table][keys]

        layout = Layout(table, {}, {}, source_keys)
        struct_cols = []
        for keys, column_names in scalars.items():
            struct_cols += typed_columns(value, keys, column_names)
            layout.columns.update(
                {column: (column,) for column in column_names.values()}
            )

        def parse_list(alias: str, keys: FieldPath) -> Column:
            def parse_element(element: Column) -> Column:
                child_table = child_table_name(table, keys)
                item, child_layout = self._typed(
                    element, child_table, keys, list_fields[keys]
                )
                layout.lists[(alias,)] = child_layout
                return item

            return F.transform(J.as_list(value, *keys), parse_element).alias(alias)

        struct_cols += [
            parse_list(f"list-{index}", keys) for index, keys in enumerate(list_fields)
        ]
        # Parquet cannot store an empty struct, which a list of nulls would produce.
        return F.struct(*struct_cols or [F.lit(True).alias("is-present")]), layout


def _record_key() -> Column:
    return F.concat_ws(".", "load_id", "response_id", "record_index")


def _register_type(
    column_names: dict[str, str], name: str, kind: str, used_names: set[str]
) -> None:
    if kind in column_names or (kind == "timestamp" and "text" in column_names):
        return
    stored_name = typed_column_names(name, [*column_names, kind])[kind]
    while stored_name in used_names:
        stored_name += "_"
    used_names.add(stored_name)
    column_names[kind] = stored_name
