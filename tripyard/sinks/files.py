"""Write files with exact names and contents, which Spark's built-in writers do not support."""

import hashlib
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tripyard.filesystem import HadoopDirectory
from tripyard.functions import ColumnOrName
from tripyard.operators.per_record import iter_records
from tripyard.operators.pieces import split_into_chunks

CHUNK_BYTES = 1 << 20


class TaskFolder:
    """Executor-side access to a shared directory. Get ``uri`` from :attr:`HadoopDirectory.uri`."""

    def __init__(self, uri: str) -> None:
        self._fs, self._root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def _path(self, name: str) -> str:
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"The target {name!r} lies outside the folder.")
        return posixpath.join(self._root, name)

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write to a temporary file and then rename it, so task failures and retries are safe."""
        path = self._path(name)
        parent = posixpath.dirname(path)
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.draft")
        self._fs.create_dir(parent)
        stream = self._fs.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
        except Exception:
            self._fs.delete_file(temp_path)
            raise
        self._fs.move(temp_path, path)

    def open(self, name: str) -> io.BufferedReader:
        """Open a file for binary reading, without decompression."""
        stream = self._fs.open_input_stream(self._path(name), compression=None)
        return io.BufferedReader(stream, CHUNK_BYTES)

    def modification_times(self) -> dict[str, int]:
        """Map each top-level file name to its modification time in epoch nanoseconds."""
        entries = self._fs.get_file_info(fs.FileSelector(self._root))
        return {entry.base_name: entry.mtime_ns for entry in entries if entry.is_file}

    def describe(self, name: str) -> dict[str, int | str | None]:
        """Return a stored file's ``num_bytes`` and ``sha256``; both are None if it is missing."""
        info = self._fs.get_file_info(self._path(name))
        if not info.is_file:
            return {"num_bytes": None, "sha256": None}
        with self.open(name) as stream:
            digest = hashlib.file_digest(stream, "sha256")
        return {"num_bytes": info.size, "sha256": digest.hexdigest()}


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to the file ``target`` in ``output_dir``, from the executors."""
    uri = HadoopDirectory(files_df.sparkSession, output_dir).uri

    def write_partition(records: Iterator[dict]) -> None:
        destination, buffer = TaskFolder(uri), []
        for record in records:
            buffer.append(record["piece"])
            if record["row"]:
                destination.write(record["row"]["target"], [b"".join(buffer)])
                buffer = []

    _for_each_partition(
        split_into_chunks(files_df, "content", ["target"]), write_partition
    )


def write_single_file(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    path: str,
    head: str = "",
    separator: str = "",
    tail: str = "",
) -> None:
    """Atomically overwrite ``path`` with the ``text`` column, sorted by ``order_by``.

    A single task streams all the rows, so this suits summaries rather than fact tables.
    """
    output_dir, name = posixpath.split(path)
    uri = HadoopDirectory(df.sparkSession, output_dir or ".").uri

    def iter_chunks(records: Iterator[dict]) -> Iterator[str]:
        yield head
        for index, text in enumerate(
            row["text"] for row in records if row["text"] is not None
        ):
            yield separator + text if index else text
        yield tail

    # Add an all-null row so that a task writes the file even when the input is empty.
    padded_df = df.unionByName(
        df.sparkSession.range(1).select(), allowMissingColumns=True
    )
    _for_each_partition(
        padded_df.repartition(1).sortWithinPartitions(*order_by).select("text"),
        lambda records: TaskFolder(uri).write(
            name, map(str.encode, iter_chunks(records))
        ),
    )


def _for_each_partition(df: DataFrame, func: Callable[[Iterator[dict]], None]) -> None:
    """Apply ``func`` like ``foreachPartition``, but transfer the rows as Arrow batches."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func(iter_records(batches))
        return iter(())

    df.mapInArrow(process_batches, df.schema).write.format("noop").mode("append").save()
