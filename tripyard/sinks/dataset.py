"""A directory of tables that are committed atomically.

Overwriting a Spark table in place deletes it first, so an interrupted job loses data, and a job
cannot read the table that it replaces. Here every write goes to a new directory, and a small commit
file then lists the directories that make up each table::

    <root>/_commits/00000002.json
    <root>/trips/_version=00000002-9f3c51d0/partition_date=2023-02/part-....parquet

A commit also stores ``marks``: checkpoint metadata such as the last completed poll or batch. Since
it is committed together with the data, a restarted job neither repeats nor skips work.

A dataset supports one writer at a time. Nothing is deleted; see :meth:`Dataset.unused_folders`.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from hashlib import sha256
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripyard.filesystem import HadoopDirectory
from tripyard.functions.text import quoted
from tripyard.runtime import create_empty_dataframe, map_concurrently
from tripyard.sinks.formats import FORMATS

logger = logging.getLogger(__name__)

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Write:
    """A pending write to one table in a commit. The subclass determines the write mode.

    The column ``partition_by`` must not contain nulls, since Spark stores them like empty strings.
    """

    rows: DataFrame
    partition_by: str | None = None
    file_format: str = "parquet"


class Replace(Write):
    """Overwrite the table's schema and data."""


class Append(Write):
    """Append rows. New columns are merged into the schema and read as null in existing rows."""


@dataclass(frozen=True)
class ReplacePartitions(Write):
    """Overwrite the partitions present in the data, and clear any others in ``partitions``."""

    partitions: Collection[Any] = ()


class Dataset:
    """The tables under ``root``, as of the latest commit when it was opened or last written."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = HadoopDirectory(spark, f"{self.root}/_commits")
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        initial_state = {"version": 0, "tables": {}, "marks": {}}
        self._state = (
            json.loads(self._commits.read_text(commit_files[-1]))
            if commit_files
            else initial_state
        )

    @property
    def tables(self) -> list[str]:
        """The names of the stored tables."""
        return sorted(self._state["tables"])

    @property
    def marks(self) -> Mapping[str, Any]:
        """The checkpoint metadata that jobs have saved with their commits."""
        return self._state["marks"]

    def folders(self, name: str) -> list[str]:
        """Return the directories containing a table's current data files."""
        return [
            f"{self._home(name)}/{data_dir}"
            for data_dir in self._state["tables"][name]["parts"]
        ]

    def partitions(self, name: str) -> set[str]:
        """Return the values of a table's non-empty partitions, as strings."""
        return set(self._state["tables"][name]["parts"].values())

    def read(
        self, name: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. A missing table raises, or reads as empty given a ``fallback_schema``."""
        table = self._state["tables"].get(name)
        if table is None:
            if fallback_schema is None:
                raise LookupError(f"{self.root} has no table {name!r}")
            return create_empty_dataframe(self.spark, fallback_schema)
        schema = StructType.fromJson(table["schema"])
        if not table["parts"]:
            return create_empty_dataframe(self.spark, schema)
        reader = FORMATS[table["format"]].reader(self.spark, schema)
        if table["partition_by"] is None:
            return reader.load(self.folders(name))
        df = reader.load(self.folders(name), basePath=self._home(name))
        if "" in self.partitions(name):
            df = df.fillna("", [table["partition_by"]])
        return df.selectExpr(*map(quoted, schema.names))

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(quoted(name))

    def commit(
        self, writes: Mapping[str, Write], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Write the tables, then commit them atomically with the checkpoint metadata ``marks``."""
        version = self._state["version"] + 1
        version_dir = f"_version={version:08d}-{uuid.uuid4().hex[:8]}"
        table_entries = map_concurrently(
            self.spark,
            lambda name: self._write(name, writes[name], version_dir),
            writes,
        )
        state = {
            "version": version,
            "tables": self._state["tables"] | dict(zip(writes, table_entries)),
            "marks": {**self.marks, **(marks or {})},
        }
        state_json = json.dumps(state)
        self._commits.create_text(f"{version:08d}.json", state_json)
        self._state = json.loads(state_json)
        logger.info("Commit %d of %s wrote %s", version, self.root, ", ".join(writes))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted data directories, for a retention job to delete."""
        unused = []
        for name, table in self._state["tables"].items():
            table_dir = HadoopDirectory(self.spark, self._home(name))
            active_versions = {data_dir.split("/")[0] for data_dir in table["parts"]}
            for version_dir in table_dir.names():
                partition_column = (
                    table["partition_by"] if version_dir in active_versions else None
                )
                data_dirs = self._parts(name, version_dir, partition_column)
                unused += [
                    f"{table_dir.path}/{path}"
                    for path in data_dirs
                    if path not in table["parts"]
                ]
        return unused

    def _home(self, name: str) -> str:
        """Return a table's directory. Names can come from the data, so unsafe ones are hashed."""
        is_safe = re.fullmatch(r"[a-z][a-z0-9_]{0,199}", name)
        return f"{self.root}/{name if is_safe else '~' + sha256(name.encode()).hexdigest()}"

    def _write(self, name: str, write: Write, version_dir: str) -> dict[str, Any]:
        """Write one table's files and return its entry for the commit file."""
        existing = (
            None if isinstance(write, Replace) else self._state["tables"].get(name)
        )
        layout = {"format": write.file_format, "partition_by": write.partition_by}
        schema = write.rows.schema.toNullable()
        if existing:
            if any(existing[key] != value for key, value in layout.items()):
                raise ValueError(
                    f"Table {name!r} is stored in another format or partitioning."
                )
            schema = _merge_schemas(StructType.fromJson(existing["schema"]), schema)

        writer = FORMATS[write.file_format].writer(write.rows)
        writer.save(f"{self._home(name)}/{version_dir}", partitionBy=write.partition_by)

        new_dirs = self._parts(name, version_dir, write.partition_by)
        retained_dirs = existing["parts"] if existing else {}
        if isinstance(write, ReplacePartitions):
            replaced = {*new_dirs.values(), *map(str, write.partitions)}
            retained_dirs = {
                path: value
                for path, value in retained_dirs.items()
                if value not in replaced
            }
        return {
            **layout,
            "schema": schema.jsonValue(),
            "parts": retained_dirs | new_dirs,
        }

    def _parts(
        self, name: str, version_dir: str, partition_column: str | None
    ) -> dict[str, str | None]:
        """Map each data directory of a table version to its partition value."""
        if partition_column is None:
            return {version_dir: None}
        partitions = list_partition_folders(
            HadoopDirectory(self.spark, f"{self._home(name)}/{version_dir}"),
            partition_column,
        )
        return {
            f"{version_dir}/{subdir}": value for subdir, value in partitions.items()
        }


def list_partition_folders(directory: HadoopDirectory, column: str) -> dict[str, str]:
    """Map each ``column=value`` subdirectory written by Spark to its partition value."""
    partitions = {
        name: unquote(name.removeprefix(f"{column}="))
        for name in directory.names()
        if name.startswith(f"{column}=")
    }
    return {
        name: "" if value == HIVE_DEFAULT_PARTITION else value
        for name, value in partitions.items()
    }


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, raising if a column's type has changed."""
    for field in incoming:
        if (
            field.name in existing.names
            and existing[field.name].dataType != field.dataType
        ):
            raise ValueError(
                f"Column {field.name!r} is stored as {existing[field.name].dataType.simpleString()} "
                f"and cannot take {field.dataType.simpleString()}."
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )
