"""Read and write WARC archives as DataFrames of record chunks.

Both paths represent a payload as ``(record_id, chunk_number, data)`` rows. Tasks compress,
decompress and hash one chunk at a time, so their memory usage is independent of record size.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.filesystem import HadoopDirectory
from tripyard.llm.documents import (
    document_key,
    drop_documents,
    first_document,
    null_to_empty,
)
from tripyard.llm.warc_format import base32, read_chunks, compress_record
from tripyard.operators.joins import lookup_join
from tripyard.runtime import checkpoint, get_shuffle_partitions
from tripyard.sinks.files import TaskFolder

CHUNK_BYTES = 1 << 20

CHUNK_SCHEMA = (
    "file string, record_id string, record_type string, page_id bigint, url string, "
    "refers_to_record string, declared_digest string, chunk_number int, data binary, "
    "payload_bytes bigint, payload_digest string, last boolean"
)

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1_000
_PAGE_ID_HEADER = "Tripyard-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to new archives under ``path``.

    Payloads are deduplicated: the page with the smallest id (nulls last) is written as a response,
    and the rest as revisits that refer to it. Null html is an empty payload. Rows with the same id
    and html map to the same record, which is written once per row. Other columns are ignored.
    A null url is written as ``about:blank``. Payloads are written in chunks of ``chunk_bytes`` and
    are never truncated. Empty input writes no files.

    Returns the name of each ``file``. Each task writes one file, which a retry fully overwrites.
    """
    docs = pages.select(
        F.col("page_id").alias("doc_id"), "url", null_to_empty("html").alias("text")
    )
    revisits = _find_revisits(docs)
    payload = F.col("text").cast("binary")
    responses = drop_documents(docs, revisits.select("doc")).select(
        "doc_id", "url", payload.alias("payload"), _identity()
    )
    num_chunks = F.greatest(
        F.ceil(F.col("identity.size") / chunk_bytes), F.lit(1)
    ).cast("int")
    chunk_data = F.substring(
        "payload", F.col("chunk_number") * chunk_bytes + 1, chunk_bytes
    )
    chunks = (
        responses.withColumn("chunks", num_chunks)
        .withColumn(
            "chunk_number", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
        )
        .withColumn("data", chunk_data)
        .unionByName(revisits.withColumn("chunks", F.lit(0)), allowMissingColumns=True)
        .select(
            _record_id("doc_id").alias("record_id"),
            F.when(F.col("chunks") == 0, _record_id("original.doc_id")).alias(
                "refers_to"
            ),
            *(
                "doc_id",
                "url",
                "identity.size",
                "identity.sha1",
                "chunks",
                "chunk_number",
                "data",
            ),
        )
    )
    write_partition = partial(
        _write_archive,
        uri=HadoopDirectory(pages.sparkSession, path).uri,
        prefix=uuid.uuid4().hex,
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    return checkpoint(chunks.mapInArrow(write_partition, "file string"))


def read_archives(
    files: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each plain or gzipped ``file`` under ``path`` into :data:`CHUNK_SCHEMA` rows.

    Every record has at least one chunk. ``payload_bytes`` and the SHA-1 ``payload_digest`` are
    cumulative, so on the ``last`` chunk they cover the entire stored payload. A truncated or
    invalid archive raises an error that includes the file name.
    """
    spark = files.sparkSession
    read_partition = partial(
        _read_archives,
        uri=HadoopDirectory(spark, path).uri,
        chunk_bytes=chunk_bytes,
        schema=to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA)),
    )
    file_names = files.select("file").repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    return file_names.mapInArrow(read_partition, CHUNK_SCHEMA)


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, giving each revisit the payload size and digest of its response.

    ``refers_to`` is that response's ``page_id``. ``intact`` indicates whether the stored payload's
    digest matches the one in the record header; it is null if either is missing.
    """
    records = checkpoint(
        chunks.where("last").drop("file", "chunk_number", "data", "last")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ("payload_bytes", "payload_digest")
    revisits = records.where(is_revisit).drop(*payload_cols)
    stored = records.where(~is_revisit)
    originals = (
        stored.selectExpr(
            "record_id as refers_to_record", "page_id as refers_to", *payload_cols
        )
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .distinct()
    )
    resolved = lookup_join(revisits, checkpoint(originals), "refers_to_record", "left")
    return stored.unionByName(resolved, allowMissingColumns=True).selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *(
            "record_id",
            "url",
            "declared_digest = concat('sha1:', payload_digest) as intact",
        ),
    )


def _identity() -> Column:
    """Build the payload dedup key, with a second hash because SHA-1 collisions can be crafted."""
    fields = (
        "octet_length(text) as size",
        "unhex(sha1(text)) as sha1",
        "xxhash64(text) as hash",
    )
    return F.struct(*map(F.expr, fields)).alias("identity")


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID that is deterministic across task retries."""
    digest = F.md5(F.concat_ws(":", id_col, F.hex("identity.sha1"), "identity.hash"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(docs: DataFrame) -> DataFrame:
    """Return rows that duplicate an ``original`` with a smaller id, omitting the shared payload."""
    captures = checkpoint(docs.select(document_key(), "doc_id", "url", _identity()))
    originals = captures.groupBy("identity").agg(
        first_document().alias("original"), F.count("*").alias("copies")
    )
    duplicated = checkpoint(originals.where("copies > 1").drop("copies"))
    return checkpoint(
        lookup_join(captures, duplicated, "identity").where("doc != original")
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], uri: str, prefix: str, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), 64)
        for row in batch.slice(offset, 64).to_pylist()
    )
    # A record's chunks are contiguous, so each record consumes its own from the shared iterator.
    content = chain.from_iterable(
        _serialize_record(first_row, rows, date) for first_row in rows
    )
    if (first_bytes := next(content, None)) is not None:
        name = f"{prefix}-{TaskContext.get().partitionId():05d}.warc.gz"
        TaskFolder(uri).write(name, filter(None, chain([first_bytes], content)))
        yield pa.record_batch({"file": [name]})


def _serialize_record(
    first_row: dict, next_rows: Iterator[dict], date: str
) -> Iterator[bytes]:
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {first_row['size']}\r\n\r\n"
    ).encode()
    is_revisit = first_row["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": first_row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(first_row["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base32(first_row['sha1'])}",
        "WARC-Refers-To": first_row["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        _PAGE_ID_HEADER: first_row["doc_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if is_revisit else first_row["size"]),
    }
    chunks = islice(chain([first_row], next_rows), first_row["chunks"])
    return compress_record(
        headers, chain([http_headers], (chunk["data"] for chunk in chunks))
    )


def _read_archives(
    batches: Iterator[pa.RecordBatch], uri: str, chunk_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    rows = []
    buffered_bytes = 0
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        for row in _chunk_rows(folder, name, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row["data"]) + _ROW_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _chunk_rows(folder: TaskFolder, name: str, chunk_bytes: int) -> Iterator[dict]:
    with folder.open(name) as stream:
        try:
            for chunk in read_chunks(stream, chunk_bytes):
                header = chunk.headers.get
                yield chunk._asdict() | {
                    "file": name,
                    "record_id": header("warc-record-id"),
                    "record_type": header("warc-type"),
                    "page_id": header(_PAGE_ID_HEADER.lower())
                    and int(header(_PAGE_ID_HEADER.lower())),
                    "url": header("warc-target-uri"),
                    "refers_to_record": header("warc-refers-to"),
                    "declared_digest": header("warc-payload-digest"),
                }
        except Exception as error:
            error.add_note(f"The archive is {name}.")
            raise
