"""Tests for extracting, normalizing and loading nested records.

All responses and records here are synthetic test data.
"""

import hashlib
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_exports import build_response_log
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_export,
    reopen_dataset,
    stopped_before_commit,
    collect_tuples,
)
from tripyard.jobs import ingest, inventory
from tripyard.jobs.extract import FAILED_URLS, DerivedTable, Extractions, export_records
from tripyard.jobs.frozen import QUARANTINED_RECORDS, load_with_frozen_schema
from tripyard.jobs.launches import (
    CURRENT_LAUNCHES,
    DERIVED_FROM_RECORDS,
    REJECTED_LAUNCHES,
    upsert_launches,
)
from tripyard.operators.json_schema import JsonSchema
from tripyard.operators.nested import flatten
from tripyard.operators.per_record import flat_map_records
from tripyard.plans import ingestion, launches
from tripyard.sinks.dataset import Dataset
from tripyard.sources.exports import SCHEMAS
from tripyard.sources.pages import extract_response_records


def create_responses_df(spark, *attempts):
    return create_df(spark, build_response_log(*attempts), SCHEMAS["api_responses"])


def page(load_id: int, body, url: str = "u", status: int = 200) -> tuple:
    return load_id, "launches", url, status, body


def get_string_id(record: dict) -> str | None:
    return record["id"] if isinstance(record.get("id"), str) else None


@pytest.fixture
def extractions(spark, tmp_path) -> Extractions:
    return Extractions(Dataset(spark, str(tmp_path / "raw")))


def test_fetched_files_contain_latest_successful_response(spark, exports_dir):
    attempts_by_url = defaultdict(list)
    for row in sorted(
        read_export(exports_dir, "api_responses"), key=lambda r: r["response_id"]
    ):
        attempts_by_url[row["url"]].append(row)
    report = collect_tuples(ingestion.fetch_files(spark, exports_dir))
    assert len({row[1] for row in report}) == len(report) == len(attempts_by_url)
    for url, target, *metrics in report:
        attempts = attempts_by_url[url]
        successes = [
            row for row in attempts if row["status"] == 200 and row["body"] is not None
        ]
        file_metadata = [None] * 3
        if successes:
            content = successes[-1]["body"].encode()
            assert Path(target).read_bytes() == content
            file_metadata = [
                successes[-1]["response_id"],
                len(content),
                hashlib.sha256(content).hexdigest(),
            ]
        assert metrics == [
            len(attempts),
            len(attempts) - len(successes),
            attempts[-1]["status"],
            *file_metadata,
        ]


def test_extracted_records_match_parsed_pages(spark, exports_dir):
    rows = collect_tuples(ingestion.extract_rest_collections(spark, exports_dir))
    assert {row[:-1]: json.loads(row[-1]) for row in rows} == {
        (
            r["load_id"],
            r["resource"],
            r["response_id"],
            index,
            get_string_id(record),
            len(record),
        ): record
        for r, index, record in brute_force.records(
            read_export(exports_dir, "api_responses")
        )
    }
    assert len({row[2:4] for row in rows}) == len(rows)


def test_export_keeps_last_duplicate_key_and_reports_failed_urls(spark, dataset):
    failed_attempts = page(1, "[]]", "v"), page(1, [], "v", 503)
    response_log = create_responses_df(
        spark, page(1, '[{"id": 1, "id": "x"}]'), *failed_attempts
    )
    assert collect_tuples(
        export_records(response_log, dataset).select("record_id", "num_fields")
    ) == [("x", 1)]
    failed_urls = dataset.read(FAILED_URLS).select("url", "num_attempts", "last_status")
    assert collect_tuples(failed_urls) == [("v", 2, 503)]


def test_export_preserves_raw_json(spark, dataset):
    raw_json = '{"n": 1234567890123456789012345678901234567890123, "x": 1e400}'
    records = export_records(
        create_responses_df(spark, page(1, f"[{raw_json}]")), dataset
    )
    assert collect_tuples(records.select("record_json")) == [(raw_json,)]


def test_records_exceeding_parser_limits_are_reported_without_affecting_others(
    spark, extractions
):
    oversized_fields = ['"text": "' + "x" * 20_100_000 + '"', f'"{"k" * 60_000}": 1']
    oversized_fields.append('"deep": ' + "[" * 1_000 + "]" * 1_000)
    pages = (
        page(1, f'[{{"id": "a"}}, {{{field}}}]', f"u{n}")
        for n, field in enumerate(oversized_fields)
    )
    assert extractions.land(create_responses_df(spark, *pages)).loads() == [1]
    assert_same_rows(
        extractions.unparsed_records(), [(1, f"u{n}", 1) for n in range(3)]
    )
    records = extractions.records().selectExpr("to_json(record)", "length(record_json)")
    assert_same_rows(
        records,
        [('{"id":"a"}', 11)] * 3
        + [(None, len(field) + 2) for field in oversized_fields],
    )


def test_parsing_leaves_session_config_unchanged(spark, extractions):
    original_conf = spark.conf.getAll
    extractions.land(create_responses_df(spark, page(1, '[{"a": {"b": 1, "b": 2.0}}]')))
    assert collect_tuples(
        extractions.records().selectExpr("schema_of_variant(record)")
    ) == [("OBJECT<a: OBJECT<b: DECIMAL(1,0)>>",)]
    assert spark.conf.getAll == original_conf


def test_column_name_collision_preserves_both_values(spark, extractions, dataset):
    extractions.land(
        create_responses_df(spark, page(1, [{"dryMass": 5, "dry_mass": 6}]))
    )
    ingest.append_loads(extractions, dataset)
    assert collect_tuples(dataset.read("launches").select("dry_mass", "dry_mass_")) == [
        (6, 5)
    ]


def test_object_keyed_by_ids_is_stored_as_single_json_column(
    spark, extractions, dataset
):
    by_id = {f"k{number}": {"n": number} for number in range(25_000)}
    extractions.land(
        create_responses_df(spark, page(1, [{"id": "a", "tags": ["t"], "byId": by_id}]))
    )
    ingest.append_loads(extractions, dataset)
    (row,) = collect_dicts(dataset.read("launches"))
    assert (row["id"], json.loads(row["by_id"])) == ("a", by_id)
    assert dataset.tables == ["_folded_values", "launches", "launches__tags"]
    overflow_df = dataset.read("_folded_values").select(
        "_row_id", "column_name", "value"
    )
    expected = {(row["_row_id"], f"by_id__k{n}__n", str(n)) for n in range(25_000)}
    assert set(collect_tuples(overflow_df)) == expected


def test_inventory_includes_overflow_arrays_and_scalars(spark, extractions, tmp_path):
    wide_record = {f"k{n}": n for n in range(1_000)} | {
        "id": "a",
        "dryMass": 1,
        "dry_mass": 2,
    }
    wide_record |= {
        "tags": ["t"],
        "byId": {f"k{n}": [[1, None], {}] for n in range(1_000)},
    }
    extractions.land(
        create_responses_df(spark, page(1, [wide_record]), page(2, [{"new": [1]}]))
    )
    append_dataset, replace_dataset = (
        Dataset(spark, str(tmp_path / name)) for name in ("all", "latest")
    )
    ingest.append_loads(extractions, append_dataset)
    expected_counts = [(1, "launches", 1), (1, "launches__tags", 1)]
    expected_counts += [(2, "launches", 1), (2, "launches__new", 1)]
    expected_counts += [
        (1, f"launches__by_id__k{n}{suffix}", 2)
        for n in range(1_000)
        for suffix in ("", "__list")
    ]
    assert_same_rows(inventory.row_counts(append_dataset), expected_counts)

    column_names = ["id", "dry_mass", *(f"k{n}" for n in range(1_000))]
    expected_history = [
        (name, *state)
        for name in column_names
        for state in [(1, 1, "added"), (2, 0, "absent")]
    ]
    history = inventory.column_history(append_dataset)
    assert_same_rows(
        history.select("column_name", "load_id", "num_filled", "state"),
        expected_history,
    )
    ids = inventory.read_root_strings(spark, {"all": append_dataset}, ["id"]).select(
        "load_id", "id"
    )
    assert_same_rows(ids, [(1, "a"), (2, None)])

    ingest.replace_with_latest(extractions, replace_dataset)
    collection_sizes = inventory.collection_sizes(replace_dataset).select(
        "list_field", "num_rows"
    )
    assert_same_rows(collection_sizes, [(None, 1), ("new", 1), ("tags", 0)])


def test_keys_present_in_all_records_remain_columns(spark, extractions):
    record = {f"k{n}": n for n in range(1_000)} | {"id": "a", "name": "b"}
    extractions.land(create_responses_df(spark, page(1, [record, record])))
    schema = JsonSchema().extended(extractions.records())
    assert schema.columns["launches"].keys() == {(key,) for key in record}


def test_frozen_schema_is_enforced_on_later_loads_and_replays(
    spark, extractions, dataset
):
    loads = [page(1, [{"n": 1}]), page(2, [{"n": 2}, {"n": "x", "new": [1]}])]
    for num_loads in (1, 2, 2):
        checks = load_with_frozen_schema(
            extractions.land(create_responses_df(spark, *loads[:num_loads])), dataset
        )
    assert checks.count() == 3
    assert_same_rows(dataset.read("launches").select("n"), [(1,), (2,)])
    quarantined_df = dataset.read(QUARANTINED_RECORDS)
    assert collect_tuples(
        quarantined_df.select("new_paths", "mistyped_paths", "record_json")
    ) == [(["new[]"], ["n"], '{"n": "x", "new": [1]}')]


def test_schema_validation_matches_reference_implementation(spark, exports_dir):
    def get_leaf_types(value, path=""):
        if isinstance(value, dict):
            return [
                leaf
                for key in value
                for leaf in get_leaf_types(value[key], f"{path}.{key}")
            ]
        if isinstance(value, list):
            return [
                leaf for item in value for leaf in get_leaf_types(item, f"{path}[]")
            ]
        return (
            []
            if value is None
            else [(path[1:], float if type(value) is int else type(value))]
        )

    records = brute_force.records(read_export(exports_dir, "api_responses"))
    first_load_ids = {}
    schemas = defaultdict(dict)
    expected = []
    for response, _, record in records:
        if (
            first_load_ids.setdefault(response["resource"], response["load_id"])
            == response["load_id"]
        ):
            for path, leaf_type in get_leaf_types(record):
                schemas[response["resource"]].setdefault(path, leaf_type)
    for response, index, record in records:
        schema = schemas[response["resource"]]
        invalid_paths = {
            path
            for path, leaf_type in get_leaf_types(record)
            if schema.get(path) != leaf_type
        }
        record_key = (
            response["load_id"],
            response["resource"],
            response["response_id"],
            index,
        )
        violation_counts = len(invalid_paths - schema.keys()), len(
            invalid_paths & schema.keys()
        )
        expected.append(
            (
                *record_key,
                *violation_counts,
                not invalid_paths,
                min(invalid_paths, default=None),
            )
        )
    assert_same_rows(ingestion.enforce_frozen_schema(spark, exports_dir), expected)


def test_approx_field_cardinality_is_within_tolerance(spark, exports_dir):
    record_counts = Counter()
    values_by_field = defaultdict(list)
    for response, _, record in brute_force.records(
        read_export(exports_dir, "api_responses")
    ):
        record_counts[response["resource"], response["load_id"]] += 1
        for key, value in record.items():
            if isinstance(value, str):
                values_by_field[response["resource"], response["load_id"], key].append(
                    value
                )
    rows = collect_tuples(ingestion.approx_field_cardinality(spark, exports_dir))
    assert {row[:3]: row[3:] for row in rows} == {
        key: (
            record_counts[key[:2]],
            len(values),
            pytest.approx(len(set(values)), rel=0.05),
        )
        for key, values in values_by_field.items()
    }


def test_change_feed_matches_snapshot_diff(spark, exports_dir):
    responses = read_export(exports_dir, "api_responses")
    pages = brute_force.pages(responses)
    snapshots = {(r["resource"], r["load_id"]): {} for r in responses}
    for response, _, record in brute_force.records(responses):
        snapshots[response["resource"], response["load_id"]][
            get_string_id(record)
        ] = record
    failed_responses = [r for r in responses if (r["load_id"], r["url"]) not in pages]
    incomplete_loads = {(r["resource"], r["load_id"]) for r in failed_responses}
    complete_loads = sorted(snapshots.keys() - incomplete_loads)

    expected = []
    for previous, current in zip(complete_loads, complete_loads[1:]):
        old, new = snapshots[previous], snapshots[current]
        for key in (
            (old.keys() | new.keys()) - {None} if previous[0] == current[0] else ()
        ):
            if key not in old or key not in new:
                change_type = "added" if key in new else "removed"
                expected.append((*current, previous[1], key, change_type, None))
            elif changed_fields := [
                f for f in old[key] | new[key] if old[key].get(f) != new[key].get(f)
            ]:
                expected.append(
                    (
                        *current,
                        previous[1],
                        key,
                        "changed",
                        ",".join(sorted(changed_fields)),
                    )
                )
    assert_same_rows(ingestion.snapshot_changes(spark, exports_dir), expected)


def test_schema_evolution_adds_columns_type_variants_and_child_tables(
    spark, extractions, dataset
):
    first_load = page(1, [{"n": 1, "dryMass": {"kg": 5}}])
    second_load = page(
        2, [{"n": "x", "extra": True, "stages": [{"tags": ["a", None]}]}, {"n": 1.0}]
    )
    assert ingest.append_loads(
        extractions.land(create_responses_df(spark, first_load)), dataset
    ) == [1]
    dataset = reopen_dataset(dataset)
    assert ingest.append_loads(
        extractions.land(create_responses_df(spark, first_load, second_load)), dataset
    ) == [2]

    columns = ["_load_id", "n", "n__v_text", "n__v_double", "dry_mass__kg", "extra"]
    assert_same_rows(
        dataset.read("launches").select(columns),
        [
            (1, 1, None, None, 5, None),
            (2, None, "x", None, None, True),
            (2, None, None, 1.0, None, None),
        ],
    )
    dataset.create_views()
    joined_df = spark.sql(
        """select root.n__v_text, stage._list_idx, tag._list_idx as position, tag.value
        from launches root join launches__stages stage on stage._parent_id = root._row_id
        join launches__stages__tags tag on tag._parent_id = stage._row_id"""
    )
    assert_same_rows(joined_df, [("x", 0, 0, "a"), ("x", 0, 1, None)])


def test_interrupted_append_resumes_without_duplicates(spark, extractions, dataset):
    extractions.land(
        create_responses_df(spark, page(1, [{"id": "a", "payloads": ["p", "p"]}]))
    )
    with stopped_before_commit():
        ingest.append_loads(extractions, dataset, DERIVED_FROM_RECORDS)
    assert reopen_dataset(dataset).tables == []
    for expected in ([1], []):
        assert (
            ingest.append_loads(
                extractions, reopen_dataset(dataset), DERIVED_FROM_RECORDS
            )
            == expected
        )
    payloads = reopen_dataset(dataset).read("payloads")
    columns = ["_load_id", "id", "launch_id", "flight_number"]
    assert_same_rows(payloads.select(columns), [(1, "p", "a", None)] * 2)


def test_incomplete_load_is_appended_after_successful_retry(
    spark, extractions, dataset
):
    attempts = [page(1, [{"id": "a"}]), page(1, None, "v", 500)]
    assert (
        ingest.append_loads(
            extractions.land(create_responses_df(spark, *attempts)), dataset
        )
        == []
    )
    assert inventory.row_counts(dataset).isEmpty()
    extractions.land(create_responses_df(spark, *attempts, page(1, [{"id": "b"}], "v")))
    ingest.append_loads(extractions, dataset)
    assert collect_tuples(inventory.row_counts(dataset)) == [(1, "launches", 2)]


def test_full_refresh_truncates_stale_tables_and_skips_incomplete_loads(
    spark, extractions, dataset
):
    loads = [
        page(1, [{"id": "a", "payloads": ["p"]}]),
        page(2, [{"id": "b"}]),
        page(3, "[{"),
    ]
    for num_loads in (1, 2, 3):
        extractions.land(create_responses_df(spark, *loads[:num_loads]))
        ingest.replace_with_latest(extractions, dataset, DERIVED_FROM_RECORDS)
    assert dataset.tables == ["launches", "launches__payloads", "payloads"]
    assert collect_tuples(inventory.row_counts(dataset)) == [(2, "launches", 1)]


def test_new_snapshot_leaves_existing_snapshots_unchanged(spark, extractions, tmp_path):
    loads = [page(1, [{"id": "a"}]), page(2, [{"id": 7}])]
    ingest.snapshot_loads(
        extractions.land(create_responses_df(spark, loads[0])), str(tmp_path), "data"
    )
    original_files = set((tmp_path / "data_1").rglob("*"))
    extractions.land(create_responses_df(spark, *loads))
    datasets = ingest.snapshot_loads(extractions, str(tmp_path), "data")
    assert set((tmp_path / "data_1").rglob("*")) == original_files
    assert [d.read("launches").first().id for d in datasets.values()] == ["a", 7]


def test_upsert_launches_is_independent_of_load_order(spark, dataset):
    old, new = ({"id": "a", "name": name} for name in ("old", "new"))
    loads = [page(1, [old, {"id": "b"}, {}]), page(2, [new])]
    records = extract_response_records(create_responses_df(spark, *loads))
    for load_id in (1, 2, 1):
        current_df = upsert_launches(
            records.filter(F.col("load_id") == load_id), dataset
        )
    assert_same_rows(
        current_df.select("id", "name", "load_id"), [("a", "new", 2), ("b", None, 1)]
    )
    assert collect_tuples(dataset.read(REJECTED_LAUNCHES).select("record_json")) == [
        ("{}",)
    ]
    with stopped_before_commit():
        upsert_launches(
            extract_response_records(
                create_responses_df(spark, page(3, [{"id": "c"}]))
            ),
            dataset,
        )
    assert reopen_dataset(dataset).read(CURRENT_LAUNCHES).count() == 2


def test_child_tables_preserve_array_elements_and_parent_keys(spark, exports_dir):
    def iter_child_rows(table, root_id, value, parent_index=None):
        if isinstance(value, dict):
            for key, nested_value in value.items():
                yield from iter_child_rows(
                    f"{table}__{key}", root_id, nested_value, parent_index
                )
        elif isinstance(value, list):
            for index, item in enumerate(value):
                yield table, root_id, parent_index, index, (
                    item if isinstance(item, str) else None
                )
                yield from iter_child_rows(table, root_id, item, index)

    rows = collect_tuples(launches.split_child_tables(spark, exports_dir))
    table_names = ("launches", "rockets", "crew")
    source_rows = [
        (name, row) for name in table_names for row in read_export(exports_dir, name)
    ]
    expected = [
        child
        for name, row in source_rows
        for child in iter_child_rows(name, row["id"], row)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    rows_by_id = {row[5]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    for table, root_id, parent_index, *_, parent_id in rows:
        if parent_index is not None:
            parent = rows_by_id[parent_id]
            assert table.startswith(parent[0]) and (root_id, parent_index) == (
                parent[1],
                parent[3],
            )


def test_flatten_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="a__b"):
        flatten(spark.sql("select named_struct('b', 1) as a, 2 as a__b"))


def test_python_table_function_output_is_loaded_with_child_tables(spark, dataset):
    def generate_spellings(word: dict):
        yield from [
            {"wordId": word["id"], "spelling": {"letters": list(word["id"])}}
        ] * 2

    schema = "wordId string, spelling struct<letters array<string>>"
    derived_tables = {
        "spelt": DerivedTable(
            "words", lambda df: flat_map_records(df, generate_spellings, schema)
        )
    }
    ingest.load_collections(
        {"words": create_df(spark, [("ab",)], "id string")}, dataset, derived_tables
    )
    parents = {
        row["_row_id"]: row["word_id"] for row in collect_dicts(dataset.read("spelt"))
    }
    children = dataset.read("spelt__spelling__letters").select(
        "_parent_id", "_list_idx", "value"
    )
    assert list(parents.values()) == ["ab", "ab"]
    expected = [
        (parent_id, *indexed_letter)
        for parent_id in parents
        for indexed_letter in enumerate("ab")
    ]
    assert_same_rows(children, expected)


def test_reloading_collections_truncates_stale_tables(spark, dataset):
    for columns in ("'a' as id, array(1) as list", "'b' as id"):
        ingest.load_collections({"things": spark.sql(f"select {columns}")}, dataset)
    assert dataset.tables == ["things", "things__list"]
    assert collect_tuples(inventory.row_counts(dataset)) == [(2, "things", 1)]


def test_catalog_includes_custom_tables_and_their_sources(spark, odd_dir):
    catalog = {
        row[:2]: row[2:]
        for row in collect_tuples(launches.derive_custom_tables(spark, odd_dir))
    }
    assert catalog["launches", "name"] == ("string", 8, 7)
    assert catalog["agencies", "total__members"] == ("bigint", 1, 1)
    assert catalog["rocket_stacks", "stage__engines_above"] == ("bigint", 3, 3)
    assert catalog["rocket_stacks__tags", "value"] == ("string", 1, 1)


def test_launch_families_match_connected_components(spark, exports_dir):
    edges = []
    for launch in read_export(exports_dir, "launches"):
        neighbors = [("payload", payload) for payload in launch["payloads"] or []]
        neighbors += [("core", core and core["core"]) for core in launch["cores"] or []]
        node = ("", launch["id"])
        edges += [
            (node, neighbor)
            for neighbor in [node, *neighbors]
            if neighbor[1] is not None
        ]
    components = brute_force.components(edges)
    labels = {
        launch_id: label[1]
        for (node_type, launch_id), label in components.items()
        if not node_type
    }
    family_sizes = Counter(labels.values())
    expected = [
        (launch_id, family_id, family_sizes[family_id])
        for launch_id, family_id in labels.items()
    ]
    assert_same_rows(launches.launch_families(spark, exports_dir), expected)
