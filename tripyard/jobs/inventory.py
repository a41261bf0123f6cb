"""Row counts and column statistics for ingested data, computed from the stored tables.

Scalars and list elements folded into the overflow table are attributed to their logical columns
and child tables.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.temporal import format_iso_instant
from tripyard.functions.text import quoted, sql_string
from tripyard.jobs.ingest import read_stored_load_ids, read_stored_schema
from tripyard.operators import nested
from tripyard.operators.json_folded import (
    EMPTIED_LISTS,
    OVERFLOW_VALUES,
    EMPTIED_LISTS_SCHEMA,
    OVERFLOW_VALUES_SCHEMA,
)
from tripyard.operators.merging import union_all
from tripyard.operators.nested import LOAD_ID, ROW_ID
from tripyard.runtime import checkpoint, create_empty_dataframe
from tripyard.sinks.dataset import Dataset


def row_counts(dataset: Dataset, tables: Collection[str] | None = None) -> DataFrame:
    """Count rows per load and table, optionally restricted to ``tables``."""
    selected_tables = [
        name for name in dataset.tables if tables is None or name in tables
    ]
    stored_counts = _stored_row_counts(dataset, selected_tables)
    if OVERFLOW_VALUES not in dataset.tables:
        return stored_counts
    elements = (
        _read_folded_values(dataset)
        .filter("kind is null")
        .selectExpr(LOAD_ID, "table_name", "1L")
    )
    if tables is not None:
        elements = elements.filter(F.col("table_name").isin(list(tables)))
    return (
        stored_counts.filter(F.col("table_name") != OVERFLOW_VALUES)
        .union(elements)
        .groupBy("load_id", "table_name")
        .agg(F.sum("num_rows").alias("num_rows"))
    )


def _stored_row_counts(dataset: Dataset, tables: Iterable[str]) -> DataFrame:
    """Count rows per load and table with a single scan of the tables' files."""
    table_by_folder = {
        folder: name for name in tables for folder in dataset.folders(name)
    }
    if not table_by_folder:
        return create_empty_dataframe(
            dataset.spark, "load_id bigint, table_name string, num_rows bigint"
        )
    # File paths end with <table directory>/<version>/<file name>.
    table_by_dir_name = {
        folder.split("/")[-2]: name for folder, name in table_by_folder.items()
    }
    map_entries = ", ".join(
        f"'{dir_name}', {sql_string(name)}"
        for dir_name, name in table_by_dir_name.items()
    )
    dir_name_expr = (
        "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1) as home"
    )
    return (
        dataset.spark.read.load(list(table_by_folder), "parquet", f"{LOAD_ID} bigint")
        .selectExpr(f"{LOAD_ID} as load_id", dir_name_expr)
        .filter("load_id is not null")
        .groupBy("load_id", "home")
        .count()
        .selectExpr(
            "load_id", f"map({map_entries})[home] as table_name", "count as num_rows"
        )
    )


def child_rows(dataset: Dataset) -> DataFrame:
    """Return the ids, list positions and string value (if any) of every child table row."""

    def select_child_columns(name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"{sql_string(name)} as table_name",
            f"{nested.ROOT_KEY} as root_id",
            f"{nested.PARENT_INDEX} as parent_idx",
            f"{nested.LIST_INDEX} as list_idx",
            "value" if ("value", "string") in df.dtypes else "null as value",
            f"{nested.ROW_ID} as row_id",
            f"{nested.PARENT_ID} as parent_id",
        )

    tables = {name: dataset.read(name) for name in dataset.tables}
    child_dfs = (
        select_child_columns(*table)
        for table in tables.items()
        if nested.PARENT_ID in table[1].columns
    )
    schema = (
        "table_name string, root_id string, parent_idx int, list_idx int, value string, "
        "row_id string, parent_id string"
    )
    return _union_all(dataset.spark, schema, child_dfs)


def column_catalog(dataset: Dataset) -> DataFrame:
    """List every data column with its type, table row count and non-null count."""

    def unpivot_columns(table: str) -> DataFrame:
        df = dataset.read(table)
        column_structs = ", ".join(
            f"named_struct('column_name', {sql_string(name)}, 'data_type', {sql_string(data_type)},"
            f" 'is_filled', {quoted(name)} is not null)"
            for name, data_type in df.dtypes
            if name not in nested.SYSTEM_COLUMNS or name == LOAD_ID
        )
        return df.selectExpr(
            f"{sql_string(table)} as table_name", f"inline(array({column_structs}))"
        )

    schema = (
        "table_name string, column_name string, data_type string, is_filled boolean"
    )
    return (
        _union_all(dataset.spark, schema, map(unpivot_columns, dataset.tables))
        .groupBy("table_name", "column_name", "data_type")
        .agg(
            F.count("*").alias("num_rows"), F.count_if("is_filled").alias("num_filled")
        )
    )


def collection_sizes(dataset: Dataset) -> DataFrame:
    """Count the rows in each root table and in the child tables of its top-level lists."""
    schema = read_stored_schema(dataset)

    def count_rows(resource: str, list_field: str | None = None) -> DataFrame:
        if list_field is None:
            df = dataset.read(resource)
        else:
            df = dataset.read(nested.child_table_name(resource, (list_field,)))
            df = df.filter(F.col(nested.LIST_PATH) == nested.list_path((list_field,)))
        return df.agg(
            F.lit(resource).alias("resource"),
            F.lit(list_field).alias("list_field"),
            F.lit(max(read_stored_load_ids(dataset))).alias("load_id"),
            F.count("*").alias("num_rows"),
        )

    counts = [
        *map(count_rows, schema.resources),
        *(count_rows(*entry) for entry in schema.top_level_lists),
    ]
    output_schema = (
        "resource string, list_field string, load_id bigint, num_rows bigint"
    )
    stored_counts = _union_all(dataset.spark, output_schema, counts)
    if not schema.folded_resources:
        return stored_counts
    elements = (
        _read_folded_values(dataset)
        .filter("kind is null")
        .selectExpr("resource", "keys", "1L as rows")
    )
    overflow_counts = (
        elements.union(
            dataset.read(EMPTIED_LISTS, EMPTIED_LISTS_SCHEMA).selectExpr("*", "0L")
        )
        .filter("size(keys) = 2")
        .select(
            "resource",
            F.col("keys")[0],
            F.lit(max(read_stored_load_ids(dataset))),
            "rows",
        )
    )
    grouped = stored_counts.union(overflow_counts).groupBy(
        "resource", "list_field", "load_id"
    )
    return grouped.agg(F.sum("num_rows").alias("num_rows"))


def column_history(dataset: Dataset) -> DataFrame:
    """Classify root columns per load as ``added``, ``kept`` or ``absent`` by non-null count."""
    schema = read_stored_schema(dataset)

    def name_if_populated(name: str, variants: Iterable[str]) -> str:
        is_populated = " or ".join(
            f"{quoted(variant)} is not null" for variant in variants
        )
        return f"if({is_populated}, {sql_string(name)}, null)"

    def list_populated_columns(resource: str) -> DataFrame:
        variants = defaultdict(list)
        for keys, kinds in schema.columns[resource].items():
            variants[nested.column_name(keys)] += (
                kinds[kind] for kind in kinds if kind != "json"
            )
        name_exprs = ", ".join(
            name_if_populated(name, variants[name])
            for name in variants
            if variants[name]
        )
        return dataset.read(resource).selectExpr(
            f"{sql_string(resource)} as resource",
            f"{LOAD_ID} as load_id",
            ROW_ID,
            f"array({name_exprs}) as names",
        )

    row_schema = (
        f"resource string, load_id bigint, {ROW_ID} string, names array<string>"
    )
    rows = _union_all(
        dataset.spark, row_schema, map(list_populated_columns, schema.resources)
    )
    # Keep null column names so that loads with no populated columns still appear in the counts.
    cells = rows.selectExpr("* except (names)", "explode_outer(names) as column_name")
    if schema.folded_resources:
        overflow = _read_folded_values(dataset).filter("size(positions) = 0")
        # Deduplicate, since several keys in a record can map to the same column name.
        # Each load needs only one row with a null column name.
        cells = cells.withColumn(
            ROW_ID, F.when(F.isnotnull("column_name"), F.col(ROW_ID))
        )
        cells = cells.union(
            overflow.select("resource", LOAD_ID, ROW_ID, "column_name")
        ).distinct()
    column_key = ["resource", "column_name"]
    counts = checkpoint(
        cells.groupBy(*column_key, "load_id").agg(F.count("*").alias("num_filled"))
    )
    return (
        counts.filter("column_name is not null")
        .groupBy(*column_key)
        .agg(F.min("load_id").alias("first_load_id"))
        .join(F.broadcast(counts.select("resource", "load_id").distinct()), "resource")
        .join(counts, [*column_key, "load_id"], "left")
        .fillna(0, ["num_filled"])
        .filter("load_id >= first_load_id")
        .selectExpr(
            "resource",
            "load_id",
            "column_name",
            "first_load_id",
            "num_filled",
            "case when load_id = first_load_id then 'added' when num_filled > 0 then 'kept'"
            " else 'absent' end as state",
        )
    )


def read_root_strings(
    spark: SparkSession, datasets: Mapping[str, Dataset], keys: Sequence[str]
) -> DataFrame:
    """Union the root rows of several datasets, selecting the string values of top-level ``keys``.

    Each dataset has its own schema, so a string may be stored in the base column, in a type
    variant column or in the overflow table.
    """

    def coalesce_strings(column_by_kind: Mapping[str, str]) -> Column:
        readers = {"text": F.col, "timestamp": format_iso_instant}
        candidates = [
            read(column_by_kind[kind])
            for kind, read in readers.items()
            if kind in column_by_kind
        ]
        return F.coalesce(*candidates, F.lit(None).cast("string"))

    def read_root_tables(name: str, dataset: Dataset) -> Iterable[DataFrame]:
        schema = read_stored_schema(dataset)
        for resource in schema.resources:
            df = dataset.read(resource)
            values = {
                key: coalesce_strings(schema.columns[resource].get((key,), {}))
                for key in keys
            }
            if resource in schema.folded_resources:
                df = df.join(_read_folded_strings(dataset, keys), ROW_ID, "left")
                values = {
                    key: F.coalesce(values[key], F.col("folded-texts")[key])
                    for key in keys
                }
            yield df.select(
                F.lit(name).alias("dataset"),
                F.col(LOAD_ID).alias("load_id"),
                F.lit(resource).alias("resource"),
                *(values[key].alias(key) for key in keys),
            )

    string_fields = "".join(f", {quoted(key)} string" for key in keys)
    tables = (table for item in datasets.items() for table in read_root_tables(*item))
    return _union_all(
        spark, f"dataset string, load_id bigint, resource string{string_fields}", tables
    )


def _read_folded_values(dataset: Dataset) -> DataFrame:
    return dataset.read(OVERFLOW_VALUES, OVERFLOW_VALUES_SCHEMA)


def _read_folded_strings(dataset: Dataset, keys: Sequence[str]) -> DataFrame:
    """Return a map from top-level ``keys`` to their overflow string values for each root row."""
    key = F.get("keys", 0)
    return (
        _read_folded_values(dataset)
        .filter("size(keys) = 1 and kind in ('text', 'timestamp')")
        .filter(key.isin(*keys))
        .groupBy(ROW_ID)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(key, "value"))).alias(
                "folded-texts"
            )
        )
    )


def _union_all(spark: SparkSession, schema: str, dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, returning an empty one with ``schema`` if there are none."""
    return union_all([create_empty_dataframe(spark, schema), *dfs])
