"""Row-wise Python table functions, for logic that cannot be written as column expressions."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 256 << 10


def flat_map_records(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Call ``func`` with each row as a dict and return the dicts it yields as rows of ``schema``.

    Rows are transferred as Arrow batches, and a task holds only one input and one output batch.
    Output is flushed as soon as it reaches ``rows_per_batch`` rows or :data:`BATCH_BYTES`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result for record in iter_records(batches) for result in func(record)
        )
        for chunk in _chunk_records(results, rows_per_batch):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting in slices to avoid holding a batch in memory twice."""
    for batch in batches:
        rows_per_slice = batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1) + 1
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _chunk_records(records: Iterable[dict], max_rows: int) -> Iterator[list[dict]]:
    chunk, chunk_bytes = [], 0
    for record in records:
        chunk.append(record)
        chunk_bytes += _estimate_bytes(record)
        if chunk_bytes >= BATCH_BYTES or len(chunk) >= max_rows:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _estimate_bytes(value: object) -> int:
    if isinstance(value, dict):
        return sum(map(_estimate_bytes, value.values()))
    if isinstance(value, list | tuple):
        return sum(map(_estimate_bytes, value))
    return len(value) if isinstance(value, str | bytes) else 8
