"""WARC round-trip tests. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from itertools import repeat

import pytest
from pyspark import TaskContext

from tests.llm.corpora import edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, create_df, collect_tuples
from tripyard.llm import plans, warc
from tripyard.llm.plans import sql
from tripyard.llm.warc import read_archives, resolve_records, write_archives
from tripyard.llm.warc_format import read_chunks, compress_record

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archive_chunks(archive: bytes, chunk_bytes: int = 100):
    return read_chunks(io.BufferedReader(io.BytesIO(archive)), chunk_bytes)


def test_plan_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        plans.archived_pages(spark, corpus_dir), corpus_sql(sql.ARCHIVED_PAGES)
    )


def test_reads_payloads_in_chunks_with_cumulative_digests(spark, tmp_path):
    htmls = [
        "é" * 1_000,
        "",
        "x" * 700,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    pages = create_df(
        spark,
        [(n, "http://a/é b\r\nX: y", html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    files = write_archives(pages, str(tmp_path), chunk_bytes=7)
    payloads = defaultdict(bytes)
    for chunk in collect_dicts(
        read_archives(files, str(tmp_path), 350).orderBy("chunk_number")
    ):
        payloads[chunk["page_id"]] += chunk["data"]
        payload_prefix = payloads[chunk["page_id"]]
        assert (
            len(chunk["data"]) <= 350
            and chunk["url"] == "http://a/%C3%A9%20b%0D%0AX:%20y"
        )
        assert (chunk["payload_bytes"], chunk["payload_digest"]) == (
            len(payload_prefix),
            digest(payload_prefix),
        )
        assert chunk["last"] == (payload_prefix == htmls[chunk["page_id"]].encode())
    assert [payloads[n].decode() for n in range(4)] == htmls


def test_revisit_records_store_no_payload(spark, tmp_path, without_broadcasts):
    pages = create_df(
        spark, [(n, f"http://a/{n}", "<p>same") for n in (5, 3, 9)], PAGES_SCHEMA
    )
    records = resolve_records(
        read_archives(write_archives(pages, str(tmp_path)), str(tmp_path))
    )
    record_info = {3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3)}
    expected = [
        (n, 7, digest(b"<p>same"), *info, True) for n, info in record_info.items()
    ]
    assert_same_rows(records.drop("record_id", "url"), expected)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        archive_bytes.count(b"<p>same"),
        archive_bytes.count(b"WARC-Refers-To: <urn:uuid:"),
    ) == (1, 2)


def test_task_retry_does_not_duplicate_archives(spark, tmp_path, monkeypatch):
    write_archive = warc._write_archive

    def fail_once(*args, **kwargs):
        yield from write_archive(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    monkeypatch.setattr(warc, "_write_archive", fail_once)
    files = write_archives(
        create_df(spark, [(n, "u", str(n)) for n in range(9)], PAGES_SCHEMA),
        str(tmp_path),
    )
    assert_same_rows(files, [(file.name,) for file in tmp_path.iterdir()])
    assert read_archives(files, str(tmp_path)).count() == 9


def test_large_record_is_streamed_in_bounded_memory():
    size, block = 64 << 20, bytes(1 << 16)
    tracemalloc.start()
    archive = b"".join(
        compress_record({"Content-Length": size}, repeat(block, size // len(block)))
    )
    assert (
        sum(len(chunk.data) for chunk in read_archive_chunks(archive, len(block)))
        == size
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 << 20


def test_reads_uncompressed_archives_and_rejects_corrupt_archives():
    record = b"WARC/1.0\r\nX: a\r\n b\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [(c.headers["x"], c.data) for c in read_archive_chunks(record * 2)] == [
        ("a b", b"abc")
    ] * 2
    for corrupt_archive in (
        record[:-5],
        gzip.compress(record)[:-12],
        record + b"?",
        b"WARC/1.0\r\n\r\n",
    ):
        with pytest.raises((EOFError, ValueError)):
            list(read_archive_chunks(corrupt_archive))


def test_handles_edge_case_rows(spark, tmp_path):
    def round_trip(pages):
        files = write_archives(pages, str(tmp_path))
        records = resolve_records(read_archives(files, str(tmp_path)))
        return collect_tuples(records.select("page_id", "payload_digest", "refers_to"))

    pages = with_conflicting_columns(
        create_df(
            spark, [(n, None, html) for n, html in edge_case_rows()], PAGES_SCHEMA
        )
    )
    expected = [
        (n, digest((html or "").encode()), None if html or n == 1 else 1)
        for n, html in edge_case_rows()
    ]
    assert_same_rows(round_trip(pages), expected)
    assert round_trip(pages.limit(0)) == []
