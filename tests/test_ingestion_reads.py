"""Tests that the ingestion jobs minimize file scans without losing data.

All responses and records are synthetic.
"""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, stopped_before_commit
from tests.test_ingestion import create_responses_df, page
from tripyard.jobs import ingest, inventory
from tripyard.jobs.extract import Extractions
from tripyard.jobs.frozen import QUARANTINED_RECORDS, load_with_frozen_schema
from tripyard.jobs.gate import (
    RefusedLoad,
    audit_against_stored,
    replace_if_audited,
    enforce_audit,
)
from tripyard.jobs.launches import DERIVED_FROM_RECORDS
from tripyard.sinks.dataset import Dataset


@pytest.fixture
def extractions(spark, tmp_path) -> Extractions:
    return Extractions(Dataset(spark, str(tmp_path / "raw")))


@contextmanager
def file_scans(spark):
    """Capture the read schema of every file scan triggered by a write, checkpoint or collect."""
    schemas, empty_df = [], spark.range(0)

    def track_scans(action):
        def wrapper(self, *args, **kwargs):
            plan = getattr(self, "_df", self)._jdf.queryExecution().sparkPlan()
            schemas.extend(re.findall(r"ReadSchema: (.*)", plan.toString()))
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        type(empty_df): ("checkpoint", "collect"),
        type(empty_df.write): ("save", "parquet"),
    }
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        with pytest.MonkeyPatch.context() as patch:
            for cls, method_names in actions.items():
                for name in method_names:
                    patch.setattr(cls, name, track_scans(getattr(cls, name)))
            yield schemas
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_column_scans(column: str, scans: list[str]) -> int:
    return sum(bool(re.search(rf"\b{column}:", schema)) for schema in scans)


def test_append_skips_raw_json_and_absent_tables(spark, extractions, dataset):
    first_load = page(1, [{"id": "a", "tags": ["t"]}]), (
        1,
        "crew",
        "c",
        200,
        [{"trips": [1]}],
    )
    extractions.land(
        create_responses_df(
            spark, *first_load, page(2, [{"id": "b", "tags": [], "n": 1}])
        )
    )
    ingest.append_loads(extractions, dataset, loads=[1])
    with file_scans(spark) as scans:
        ingest.append_loads(extractions, dataset, loads=[2])
    assert_same_rows(
        dataset.read("launches").select("id", "n"), [("a", None), ("b", 1)]
    )
    first_load_counts = [
        (1, name, 1) for name in ("crew", "crew__trips", "launches", "launches__tags")
    ]
    assert_same_rows(
        inventory.row_counts(dataset), [*first_load_counts, (2, "launches", 1)]
    )
    assert (
        len(scans),
        count_column_scans("record", scans),
        count_column_scans("record_json", scans),
    ) == (3, 2, 0)


def test_lists_of_nulls_and_lists_in_folded_objects_populate_child_tables(
    spark, extractions, dataset
):
    by_id = {f"k{n}": [n] for n in range(1_000)}
    records = [
        {"byId": {"k7": [1]}, "tags": ["t"]},
        {"byId": by_id},
        {"tags": [None, {}]},
    ]
    extractions.land(
        create_responses_df(
            spark, *(page(n, [record]) for n, record in enumerate(records))
        )
    )
    for load_id in extractions.loads():
        ingest.append_loads(extractions, dataset, loads=[load_id])
    expected = {"by_id__k7": [(0, 1), (1, 7)], "tags": [(0, "t"), (2, None), (2, None)]}
    for name, rows in expected.items():
        assert_same_rows(
            dataset.read(f"launches__{name}").select("_load_id", "value"), rows
        )


def test_column_history_scans_each_table_once_and_reports_all_null_loads(
    spark, extractions, dataset
):
    bodies = [[{}], [{"id": "a"}, {"id": "a"}], [{"id": None}, {}], [], None]
    pages = [page(load_id, body) for load_id, body in enumerate(bodies, start=1)]
    pages += [(1, "crew", "c", 200, [{}]), (1, "rockets", "r", 200, [{"n": 1}])]
    extractions.land(create_responses_df(spark, *pages))
    ingest.append_loads(
        extractions, dataset, loads=extractions.loads(complete_only=False)
    )
    with file_scans(spark) as scans:
        history = inventory.column_history(dataset).collect()
    expected = [
        ("launches", 2, "id", 2, 2, "added"),
        ("launches", 3, "id", 2, 0, "absent"),
    ]
    assert_same_rows(history, [*expected, ("rockets", 1, "n", 1, 1, "added")])
    assert len(scans) == len(dataset.tables) == 3


def test_enforce_audit_scans_records_and_computes_failure_reasons_once(
    spark, extractions
):
    extractions.land(
        create_responses_df(
            spark, page(1, [{"payloads": []}]), page(1, None, "v", None)
        )
    )
    with file_scans(spark) as scans, pytest.raises(RefusedLoad) as exc_info:
        enforce_audit(extractions, 1, ["launches", "crew"], DERIVED_FROM_RECORDS)
    assert (exc_info.value.empty_tables, exc_info.value.failed_urls) == (
        ["crew", "payloads"],
        1,
    )
    assert (
        count_column_scans("record", scans),
        count_column_scans("succeeded", scans),
    ) == (1, 2)


def test_audit_counts_nulls_and_duplicates_and_ignores_partially_landed_load(
    spark, extractions
):
    duplicates = [{"id": "a", "payloads": [None]}] * 2
    pages = [
        page(1, [*duplicates, {}, None]),
        page(2, []),
        (3, "ships", "s", 200, [{}]),
    ]
    extractions.land(create_responses_df(spark, *pages))
    with stopped_before_commit(after=1):
        extractions.land(create_responses_df(spark, *pages, page(4, duplicates)))
    audit_df = extractions.audit(["launches"], DERIVED_FROM_RECORDS)
    expected = [
        (1, "launches", 3, 1, 0, True, True),
        (1, "payloads", 2, 1, 0, True, True),
    ]
    for name in ("launches", "payloads"):
        expected += [(2, name, 0, 1, 0, False, False), (3, name, 0, 0, 0, False, False)]
    assert_same_rows(audit_df, expected)


def test_stored_row_counts_read_only_requested_tables(spark, extractions, dataset):
    record = {
        "payloads": ["p", None],
        "tags": ["t"],
        "byId": {f"k{n}": [n] for n in range(1_000)},
    }
    extractions.land(create_responses_df(spark, page(1, [record])))
    replace_if_audited(extractions, dataset, 1, ["launches"], DERIVED_FROM_RECORDS)
    audit_df = audit_against_stored(extractions, dataset, 1, ["launches", "payloads"])
    assert not any("/launches__" in file for file in audit_df.inputFiles())
    expected = [(1, "launches", 1, True, 1, 1), (1, "payloads", 2, True, 2, 1)]
    assert_same_rows(audit_df, expected)
    assert_same_rows(audit_against_stored(extractions, dataset, 1), expected)
    counts_df = inventory.row_counts(dataset, ["launches__by_id__k7", "missing"])
    assert_same_rows(counts_df, [(1, "launches__by_id__k7", 1)])


def test_full_refresh_truncates_absent_tables_without_extra_scans(
    spark, extractions, dataset
):
    first_load = page(1, [{"tags": ["t"]}]), (1, "crew", "c", 200, [{"trips": [1]}])
    extractions.land(create_responses_df(spark, *first_load, page(2, [{"tags": None}])))
    ingest.replace_with_latest(extractions, dataset, loads=[1])
    original_schemas = {name: dataset.read(name).schema for name in dataset.tables}
    with file_scans(spark) as scans:
        ingest.replace_with_latest(extractions, dataset, loads=[2])
    assert {
        name: dataset.read(name).schema for name in dataset.tables
    } == original_schemas
    assert_same_rows(inventory.row_counts(dataset), [(2, "launches", 1)])
    assert (len(scans), count_column_scans("record_json", scans)) == (3, 0)


def test_frozen_schema_load_shares_four_scans_across_resources(
    spark, extractions, dataset
):
    pages = [
        (1, name, name, 200, [{"n": 1}, {"n": "x"}])
        for name in ("crew", "rockets", "ships")
    ]
    extractions.land(create_responses_df(spark, *pages))
    with file_scans(spark) as scans:
        validation_df = load_with_frozen_schema(extractions, dataset)
    assert_same_rows(validation_df.select("accepted"), [(True,), (False,)] * 3)
    assert [
        count_column_scans(column, scans)
        for column in ("records", "record", "record_json")
    ] == [4, 3, 1]


@pytest.mark.parametrize("shuffled", [False, True])
def test_frozen_schema_load_validates_edge_case_records(
    request, spark, extractions, dataset, shuffled
):
    if shuffled:
        request.getfixturevalue("without_broadcasts")
    too_deep_json = '{"deep": ' + "[" * 1_000 + "]" * 1_000 + "}"
    pages = [page(1, []), page(2, [{"n": 1}, {"n": 1}, None, {}, {"other": None}])]
    pages += [
        page(3, f"[{too_deep_json}]"),
        page(4, [{"n": "x"}]),
        page(4, [{"n": 2}], "v"),
    ]
    # The last two responses share a response_id, so they get the same validation result.
    responses_df = create_responses_df(spark, *pages).withColumn(
        "response_id", F.least("response_id", F.lit(3))
    )
    validation_df = load_with_frozen_schema(
        extractions.land(responses_df), dataset
    ).drop("resource", "response_id")
    expected = [(2, index, 0, 0, True, None) for index in (0, 1, 3, 4)]
    expected += [(3, 0, 0, 0, False, None), *[(4, 0, 0, 1, False, "n")] * 2]
    assert_same_rows(validation_df, expected)
    assert_same_rows(
        dataset.read("launches").select("n"), [(1,), (1,), (None,), (None,)]
    )
    quarantined_df = dataset.read(QUARANTINED_RECORDS).select("record_json")
    assert_same_rows(quarantined_df, [(too_deep_json,), ('{"n": "x"}',), ('{"n": 2}',)])
