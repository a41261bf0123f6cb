"""Load nested records into relational tables in append, overwrite or snapshot mode."""

from collections.abc import Collection, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.jobs.extract import DerivedTable, Extractions, build_derived_tables
from tripyard.operators.json_folded import (
    EMPTIED_LISTS,
    OVERFLOW_VALUES,
    EMPTIED_LISTS_SCHEMA,
    OVERFLOW_VALUES_SCHEMA,
)
from tripyard.operators.json_schema import JsonSchema
from tripyard.operators.nested import LOAD_ID, normalize
from tripyard.runtime import map_concurrently
from tripyard.sinks.dataset import Append, Dataset, Replace, Write
from tripyard.sources.pages import ALL_RECORD_FIELDS, PARSED_RECORD_FIELDS

DerivedTables = Mapping[str, DerivedTable]

NO_DERIVED_TABLES: DerivedTables = MappingProxyType({})

_JSON_FIELDS = "json_fields"
_LOADS = "loads"
_SOURCE_TABLES = "source_tables"


def read_stored_schema(dataset: Dataset) -> JsonSchema:
    """Return the schema accumulated across a dataset's loads."""
    return JsonSchema(dataset.marks.get(_JSON_FIELDS, ()))


def read_stored_load_ids(dataset: Dataset) -> list[int]:
    """Return the IDs of the loads stored in a dataset."""
    return dataset.marks.get(_LOADS, [])


def append_loads(
    extractions: Extractions,
    dataset: Dataset,
    derived: DerivedTables = NO_DERIVED_TABLES,
    loads: Sequence[int] | None = None,
) -> list[int]:
    """Append any ``loads`` (default: all complete loads) not yet stored and return their IDs.

    New fields become nullable columns and new arrays become child tables.
    """
    pending_loads = sorted(
        set(extractions.loads() if loads is None else loads)
        - set(read_stored_load_ids(dataset))
    )
    if pending_loads:
        # Only derived table transforms may need the raw JSON.
        records_df = extractions.records(
            pending_loads, ALL_RECORD_FIELDS if derived else PARSED_RECORD_FIELDS
        )
        append_records(records_df, pending_loads, dataset, derived)
    return pending_loads


def append_records(
    records_df: DataFrame,
    loads: Sequence[int],
    dataset: Dataset,
    derived: DerivedTables = NO_DERIVED_TABLES,
    also: Mapping[str, Write] | None = None,
) -> None:
    """Append records, mark ``loads`` as stored and apply the writes in ``also`` in a single commit.

    Existing tables with no data in this batch are left unchanged.
    """
    schema, empty_tables = _evolve_schema(dataset, records_df)
    tables = _build_json_tables(
        schema, records_df, empty_tables, build_derived_tables(records_df, derived)
    )
    writes = {name: Append(df) for name, df in tables.items()}
    _add_tables(writes, also or {})
    writes = {name: write for name, write in writes.items() if name not in empty_tables}
    dataset.commit(
        writes,
        {_JSON_FIELDS: schema.fields, _LOADS: [*read_stored_load_ids(dataset), *loads]},
    )


def replace_with_latest(
    extractions: Extractions,
    dataset: Dataset,
    derived: DerivedTables = NO_DERIVED_TABLES,
    loads: Sequence[int] | None = None,
) -> None:
    """Overwrite all tables with the latest of ``loads`` (default: all complete loads), truncating
    any tables missing from that load.

    Intermediate loads would be overwritten immediately, so they only contribute to schema evolution.
    """
    stored_loads = read_stored_load_ids(dataset)
    candidate_loads = extractions.loads() if loads is None else sorted(loads)
    pending_loads = [
        load_id
        for load_id in candidate_loads
        if not stored_loads or load_id > max(stored_loads)
    ]
    if pending_loads:
        schema, empty_tables = _evolve_schema(
            dataset, extractions.records(pending_loads, PARSED_RECORD_FIELDS)
        )
        latest_df = extractions.records(pending_loads[-1:], PARSED_RECORD_FIELDS)
        derived_dfs = build_derived_tables(
            extractions.records(pending_loads[-1:]), derived
        )
        tables = _build_json_tables(schema, latest_df, empty_tables, derived_dfs)
        if schema.folded_resources:
            old_overflow_df = dataset.read(OVERFLOW_VALUES, OVERFLOW_VALUES_SCHEMA)
            if pending_loads[:-1]:
                old_overflow_df = old_overflow_df.unionByName(
                    schema.folded(extractions.records(pending_loads[:-1]))
                )
            list_paths_df = old_overflow_df.filter("kind is null").select(
                "resource", "keys"
            )
            list_paths_df = list_paths_df.union(
                dataset.read(EMPTIED_LISTS, EMPTIED_LISTS_SCHEMA)
            ).distinct()
            _add_tables(tables, {EMPTIED_LISTS: list_paths_df})
        _replace_source_tables(
            dataset, tables, {_JSON_FIELDS: schema.fields, _LOADS: pending_loads[-1:]}
        )


def snapshot_loads(
    extractions: Extractions,
    root_dir: str,
    prefix: str,
    derived: DerivedTables = NO_DERIVED_TABLES,
    loads: Sequence[int] | None = None,
) -> dict[str, Dataset]:
    """Write each of ``loads`` (default: all complete loads) to its own snapshot dataset.

    Returns the datasets keyed by ``<prefix>_<load_id>``, their directory name under ``root_dir``.
    """
    spark = extractions.dataset.spark

    def write_snapshot(load_id: int) -> tuple[str, Dataset]:
        dataset = Dataset(spark, f"{root_dir}/{prefix}_{load_id}")
        append_loads(extractions, dataset, derived, [load_id])
        return f"{prefix}_{load_id}", dataset

    return dict(
        map_concurrently(
            spark, write_snapshot, extractions.loads() if loads is None else loads
        )
    )


def load_collections(
    collections: Mapping[str, DataFrame],
    dataset: Dataset,
    derived: DerivedTables = NO_DERIVED_TABLES,
    primary_key: str = "id",
) -> None:
    """Normalize typed collections and their derived tables, then overwrite the dataset's tables.

    ``primary_key`` must be unique within each collection. Derived tables need no key and may also
    be nested.
    """
    load_id = max(read_stored_load_ids(dataset), default=0) + 1
    tables: dict[str, DataFrame] = {}
    for name, df in collections.items():
        _add_tables(
            tables, normalize(name, df.withColumn(LOAD_ID, F.lit(load_id)), primary_key)
        )
    for name, (parent, transform) in derived.items():
        df = transform(collections[parent])
        _add_tables(tables, normalize(name, df.withColumn(LOAD_ID, F.lit(load_id))))
    _replace_source_tables(dataset, tables, {_LOADS: [load_id]})


def _evolve_schema(
    dataset: Dataset, records_df: DataFrame
) -> tuple[JsonSchema, set[str]]:
    """Return the stored schema merged with the batch schema, and the tables with no batch data."""
    batch_schema = JsonSchema().extended(records_df)
    merged_schema = JsonSchema(
        [*read_stored_schema(dataset).fields, *batch_schema.fields]
    )
    return merged_schema, merged_schema.unfilled_tables(batch_schema)


def _build_json_tables(
    schema: JsonSchema,
    records_df: DataFrame,
    empty_tables: Collection[str],
    derived_dfs: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    tables = schema.tables(records_df, empty_tables)
    for name, df in derived_dfs.items():
        _add_tables(tables, normalize(name, df.withColumnRenamed("load_id", LOAD_ID)))
    return tables


def _add_tables(tables: dict, new_tables: Mapping) -> None:
    duplicate_names = tables.keys() & new_tables.keys()
    if duplicate_names:
        raise ValueError(f"Two sources both give the tables {sorted(duplicate_names)}.")
    tables.update(new_tables)


def _replace_source_tables(
    dataset: Dataset, tables: dict[str, DataFrame], metadata: dict
) -> None:
    """Overwrite ``tables`` and truncate any previously loaded tables missing from this load."""
    truncated_tables = {
        name: dataset.read(name).limit(0)
        for name in dataset.marks.get(_SOURCE_TABLES, [])
    }
    writes = {name: Replace(df) for name, df in (truncated_tables | tables).items()}
    dataset.commit(writes, metadata | {_SOURCE_TABLES: list(writes)})
