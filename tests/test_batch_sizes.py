"""Test that Arrow batches to and from Python workers stay small regardless of task input size.

All responses, files and malformed strings are synthetic.
"""

import json
from functools import wraps

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F

from tests.odd_exports import build_response_log
from tests.support import assert_same_rows, create_df, collect_tuples, write_export
from tripyard import plans
from tripyard.jobs.gate import replace_if_audited
from tripyard.jobs.launches import DERIVED_FROM_RECORDS
from tripyard.jobs.requests import list_reports
from tripyard.operators.pieces import CHUNK_BYTES
from tripyard.sinks.files import write_files
from tripyard.sources.json_text import sole_object, with_parsed_json

SMALL_BATCH_BYTES = 400_000

# Plans that read API pages, mapped to their expected row counts for ``long_pages``.
PAGE_PLANS = {
    "extract_rest_collections": 400,
    "stream_payload_ingest": 400,
    "endpoint_reliability": 2,
    "evolve_schema": 4,
    "normalize_json_records": 1_200,
    "merge_launch_updates": 200,
    "split_variant_columns": 400,
    "enforce_frozen_schema": 400,
    "snapshot_changes": 200,
}


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Track the size in bytes of the largest Python input or output batch, at 256 rows per batch."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, left, right):
            return max(left, right)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())

    def record_size(batch):
        max_batch_bytes.add(
            sum(
                part.nbytes for part in (batch if isinstance(batch, tuple) else [batch])
            )
        )
        return batch

    def instrument(func):
        @wraps(func)
        def wrapper(data):
            if isinstance(data, pa.Array):
                return record_size(func(record_size(data)))
            return map(record_size, func(map(record_size, data)))

        return wrapper

    df_class = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        F, "arrow_udf", lambda f, return_type: arrow_udf(instrument(f), return_type)
    )
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, f, schema: map_in_arrow(df, instrument(f), schema),
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 256)
    yield max_batch_bytes
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(scope="module")
def long_pages(spark, tmp_path_factory) -> str:
    """Export two loads of 200 pages, with one 40 kB launch record per page."""
    export_dir = tmp_path_factory.mktemp("long_pages")
    attempts = (
        (
            load_id,
            "launches",
            key,
            200,
            [{"id": key, "notes": str(load_id) * 40_000, "payloads": [key]}],
        )
        for load_id in (1, 2)
        for key in map(str, range(200))
    )
    write_export(export_dir, "api_responses", build_response_log(*attempts))
    write_export(export_dir, "launches", [])
    return str(export_dir)


@pytest.mark.parametrize("name", PAGE_PLANS)
def test_plans_process_long_pages_in_small_batches(
    spark, long_pages, largest_batch, name
):
    assert (
        len(collect_tuples(plans.catalog()[name](spark, long_pages)))
        == PAGE_PLANS[name]
    )
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_chunked_text_is_reassembled_across_batches_and_downstream_filters(
    spark, largest_batch
):
    # Cover strings ending near a chunk boundary and multibyte characters split at each byte offset.
    values = ["x" * (CHUNK_BYTES + delta) for delta in range(-11, -6)]
    values += ["x" * offset + "😀" * 100_000 for offset in range(4)]
    valid_bodies = [
        json.dumps({"a": value}, ensure_ascii=False).encode() for value in values
    ]
    invalid_bodies = [
        None,
        b"",
        valid_bodies[-1][:-1],
        valid_bodies[0].replace(b"x", b"\xff", 1),
    ]
    bodies = list(
        enumerate(invalid_bodies + valid_bodies + invalid_bodies + valid_bodies)
    )
    df = create_df(spark, bodies, "n int, body binary").coalesce(1).localCheckpoint()
    parsed_df = with_parsed_json(
        df, "object", sole_object, F.col("body").cast("string")
    )
    parsed_df = parsed_df.select("n", "body", "object.source")
    expected = [
        (n, body, body.decode() if body in valid_bodies else None) for n, body in bodies
    ]
    assert_same_rows(parsed_df, expected)
    assert_same_rows(parsed_df.filter("n % 2 = 0"), expected[::2])
    assert_same_rows(
        parsed_df.join(spark.range(11).toDF("n"), "n", "left_semi"), expected[:11]
    )
    assert_same_rows(parsed_df.limit(11), expected[:11])
    assert 0 < largest_batch.value < 2 * SMALL_BATCH_BYTES


def test_quality_gate_audits_long_pages_in_small_batches(
    spark, long_pages, largest_batch, dataset
):
    extractions = plans.landed_responses(spark, long_pages)
    replace_if_audited(extractions, dataset, 1, ["launches"], DERIVED_FROM_RECORDS)
    assert dataset.read("launches").count() == dataset.read("payloads").count() == 200
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_files_are_written_in_small_batches(spark, largest_batch, tmp_path):
    contents = {f"{n}.json": bytes([n, 255]) * 20_000 for n in range(100)} | {
        "empty.json": b""
    }
    files = create_df(spark, contents.items(), "target string, content binary")
    write_files(files.coalesce(1), str(tmp_path))
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == contents
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES


def test_reports_are_read_back_in_small_batches(spark, largest_batch, tmp_path):
    report_ids = range(30 * spark.sparkContext.defaultParallelism)
    for n in report_ids:
        (tmp_path / f"{n}.json").write_text(
            json.dumps({"rows": [{"num_trips": n}] * 2_000})
        )
    totals = list_reports(spark, str(tmp_path)).select("report_file", "num_trips")
    assert_same_rows(totals, [(f"{n}.json", 2_000 * n) for n in report_ids])
    assert 0 < largest_batch.value < SMALL_BATCH_BYTES
