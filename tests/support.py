"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.filesystem import HadoopDirectory
from tripyard.schemas import SOURCE_TO_STORED_NAMES
from tripyard.sinks.dataset import Dataset
from tripyard.sources.exports import SCHEMAS


def arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def write_export(export_dir, name: str, rows, part: int | None = None) -> None:
    """Write an exported table as a single Parquet file, or as a part file if ``part`` is set."""
    path = Path(export_dir) / f"{name}.parquet"
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[name]), path)


def read_export(export_dir, name: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()


def raw_trip(pickup: str | None, dropoff: str | None = None, **values) -> dict:
    """Build a raw trip record, overriding the defaults with ``values``."""
    return {
        "file_month": (pickup or "2023-01")[:7],
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "ratecodeid": 1.0,
        "payment_type": 1,
        "tpep_pickup_datetime": pickup and datetime.fromisoformat(pickup),
        "tpep_dropoff_datetime": dropoff and datetime.fromisoformat(dropoff),
        "trip_distance": 1.0,
        "passenger_count": 1.0,
        "total_amount": 10.0,
    } | values


def create_trips_df(spark, raw_trips) -> DataFrame:
    return create_df(spark, raw_trips, SCHEMAS["raw_trips"]).withColumnsRenamed(
        SOURCE_TO_STORED_NAMES
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_equal, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, export_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
        expected = connection.sql(sql)
        assert result.columns == list(expected.columns)
        assert_same_rows(result, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("explain formatted select * from {t}", t=df).first()[0]


def reopen_dataset(dataset: Dataset) -> Dataset:
    """Reopen the dataset from storage, as a new process would."""
    return Dataset(dataset.spark, dataset.root)


@contextmanager
def stopped_before_commit(after: int = 0):
    """Allow ``after`` commits, then fail the job with the next commit staged but unpublished."""
    create_text = HadoopDirectory.create_text
    allowed_commits = iter(range(after))

    def create_or_fail(*args):
        if next(allowed_commits, None) is None:
            raise RuntimeError("stopped by the test")
        create_text(*args)

    with mock.patch.object(HadoopDirectory, "create_text", create_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
