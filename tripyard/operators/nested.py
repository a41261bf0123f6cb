"""Normalize nested rows into relational tables: structs become columns, arrays child tables."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tripyard.functions.text import PATH_SEPARATOR, path_name, quoted, sql_string
from tripyard.operators.merging import union_all
from tripyard.runtime import stage

ROW_ID = "_row_id"
LOAD_ID = "_load_id"
ROOT_KEY = "_root_key"
PARENT_ID = "_parent_id"
PARENT_INDEX = "_parent_idx"
LIST_PATH = "_list_path"
LIST_INDEX = "_list_idx"
SYSTEM_COLUMNS = (
    ROW_ID,
    LOAD_ID,
    ROOT_KEY,
    PARENT_ID,
    PARENT_INDEX,
    LIST_PATH,
    LIST_INDEX,
)

# Default names for scalars and lists that are direct list elements and so have no field name.
UNNAMED_SCALAR = "value"
UNNAMED_LIST = "list"

FieldPath = tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """Mapping between a nested row's field paths and a table's columns and child tables.

    For a child table, ``source_keys`` is the path of its source list, using the original keys.
    """

    table: str
    columns: dict[str, FieldPath]
    lists: dict[FieldPath, "Layout"]
    source_keys: FieldPath = ()


def column_name(keys: FieldPath) -> str:
    """Return the column name for the scalar at the given path."""
    return path_name(keys) if keys else UNNAMED_SCALAR


def child_table_name(parent_table: str, keys: FieldPath) -> str:
    """Return the child table name for the list at the given path."""
    return parent_table + PATH_SEPARATOR + (path_name(keys) if keys else UNNAMED_LIST)


def list_path(keys: FieldPath) -> str:
    """Return a list's path as a JSON pointer, to distinguish lists that map to the same table."""
    return "".join("/" + key.replace("~", "~0").replace("/", "~1") for key in keys)


def infer_layout(table: str, row_type: DataType, source_keys: FieldPath = ()) -> Layout:
    """Infer a layout from a Spark type, raising ``ValueError`` on a column name collision."""
    columns: dict[str, FieldPath] = {}
    lists: dict[FieldPath, Layout] = {}
    for path, data_type in _flatten_fields(row_type):
        name = column_name(path)
        if isinstance(data_type, ArrayType):
            lists[path] = infer_layout(
                child_table_name(table, path), data_type.elementType, path
            )
        elif columns.setdefault(name, path) != path:
            raise ValueError(
                f"{quoted(*columns[name])} and {quoted(*path)} both give {name!r}."
            )
    return Layout(table, columns, lists, source_keys)


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs into one ``parent__child`` column per scalar field, dropping arrays."""
    columns = infer_layout("", df.schema).columns.items()
    return df.selectExpr(
        *(f"{quoted(*path)} as {quoted(name)}" for name, path in columns)
    )


def normalize(
    root_table: str, df: DataFrame, key_col: str | None = None
) -> dict[str, DataFrame]:
    """Split ``df``, which must have a ``_load_id`` column, into a root table and its child tables.

    ``key_col`` must hold unique values. If it is omitted, a surrogate key is generated.
    """
    data_schema = df.drop(LOAD_ID).schema
    layout = infer_layout(root_table, data_schema)
    items_df = df.select(
        (df[key_col] if key_col else F.monotonically_increasing_id()).alias("key"),
        df[LOAD_ID].alias("load_id"),
        F.struct(*map(quoted, data_schema.names)).alias("item"),
    )
    # Surrogate keys are nondeterministic, so materialize them before multiple tables use them.
    return split_tables(
        stage(items_df) if layout.lists and not key_col else items_df, layout
    )


def split_tables(items_df: DataFrame, layout: Layout) -> dict[str, DataFrame]:
    """Split ``(key, load_id, item)`` rows into the tables of ``layout`` without a shuffle.

    Each row ID encodes the row's path, e.g. ``rockets/r7/stages/0/tags/2``, so it is
    unique by construction and stable across runs.
    """
    root_key = items_df["key"].cast("string")
    root_df = items_df.select(
        F.concat(F.lit(f"{layout.table}/"), F.url_encode(root_key)).alias(ROW_ID),
        items_df["load_id"].cast("bigint").alias(LOAD_ID),
        root_key.alias(ROOT_KEY),
        "item",
    )
    dfs_by_table = defaultdict(list)
    for table, df in _iter_tables(root_df, layout):
        dfs_by_table[table].append(df)
    return {table: union_all(dfs) for table, dfs in dfs_by_table.items()}


def _iter_tables(df: DataFrame, layout: Layout) -> Iterator[tuple[str, DataFrame]]:
    reserved = set(layout.columns) & set(SYSTEM_COLUMNS)
    if reserved:
        raise ValueError(
            f"Table {layout.table!r} uses the reserved columns {sorted(reserved)}."
        )
    exprs = [
        f"{quoted('item', *path)} as {quoted(name)}"
        for name, path in layout.columns.items()
    ]
    yield layout.table, df.selectExpr(*exprs, "* except (item)")

    parent_index = LIST_INDEX if LIST_INDEX in df.columns else "int(null)"
    for path, child_layout in layout.lists.items():
        pointer = sql_string(list_path(child_layout.source_keys))
        exploded_df = df.selectExpr(
            "*", f"posexplode({quoted('item', *path)})"
        ).selectExpr(
            f"concat({ROW_ID}, {pointer}, '/', string(pos)) as {ROW_ID}",
            LOAD_ID,
            ROOT_KEY,
            f"{ROW_ID} as {PARENT_ID}",
            f"{parent_index} as {PARENT_INDEX}",
            f"{pointer} as {LIST_PATH}",
            f"pos as {LIST_INDEX}",
            "col as item",
        )
        yield from _iter_tables(exploded_df, child_layout)


def _flatten_fields(
    data_type: DataType, path: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_fields(field.dataType, (*path, field.name))
    else:
        yield path, data_type
