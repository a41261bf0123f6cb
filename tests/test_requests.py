"""Tests for serving request files across polls and restarts. All requests are synthetic."""

import json
import os
from datetime import datetime
from pathlib import Path

from tests.odd_exports import request_body
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    raw_trip,
    reopen_dataset,
    stopped_before_commit,
    create_trips_df,
    collect_tuples,
)
from tripyard.jobs import requests
from tripyard.plans import CALENDAR, sql_text
from tripyard.sources.exports import Exports
from tripyard.sources.request_folder import poll_folder


def test_change_feed_is_consistent_across_batch_sizes_and_restarts(
    spark, odd_dir, dataset
):
    polls_df = Exports(spark, odd_dir).table("request_polls")
    with stopped_before_commit(after=2):
        requests.update_change_feed(polls_df, dataset, polls_per_pass=1)
    requests.update_change_feed(polls_df, reopen_dataset(dataset), polls_per_pass=2)
    feed_df = requests.update_change_feed(polls_df, reopen_dataset(dataset))
    assert_matches_sql(feed_df, sql_text("changed_file_feed"), odd_dir)


def test_requests_are_served_to_report_files_exactly_once_across_restarts(
    spark, odd_dir, dataset, tmp_path
):
    exports = Exports(spark, odd_dir)
    output_dir = tmp_path / "deep" / "outputs"
    inputs = exports.table("request_polls"), exports.trips(), exports.zones()

    def read_report(name: str) -> dict:
        return json.loads((output_dir / f"{name}.json").read_text("utf-8"))

    with stopped_before_commit(after=0):
        requests.serve(*inputs, dataset, str(output_dir), polls_per_pass=1)
    assert read_report("emptied")["rows"]
    with stopped_before_commit(after=1):
        requests.serve(
            *inputs, reopen_dataset(dataset), str(output_dir), polls_per_pass=1
        )
    dataset = reopen_dataset(dataset)
    requests.serve(*inputs, dataset, str(output_dir))

    assert_matches_sql(
        requests.read_served_profiles(dataset), sql_text("serve_requests"), odd_dir
    )
    assert read_report("emptied")["rows"] == []
    assert read_report("edited")["title"].endswith(
        "in Queens, from 2023-01-01 to 2023-02-15"
    )
    steady_profile_df = requests.read_served_profiles(dataset).filter(
        "filename = 'steady.json'"
    )
    assert [tuple(row.values()) for row in read_report("steady")["rows"]] == sorted(
        row[3:] for row in collect_tuples(steady_profile_df)
    )
    rejected_names_df = dataset.read(requests.REJECTED_REPORTS).select("output_name")
    assert collect_tuples(rejected_names_df) == [("x/" * 200,)]
    written_names_df = (
        dataset.read(requests.SERVED_REQUESTS)
        .select("output_name")
        .subtract(rejected_names_df)
    )
    assert [file.parent for file in output_dir.parent.rglob("*.json")] == [
        output_dir
    ] * written_names_df.count()

    collisions_df = dataset.read(requests.OUTPUT_COLLISIONS).filter("output_name = 'a'")
    assert sorted(
        collect_tuples(collisions_df.select("filename", "last_filename"))
    ) == [
        ("a.v1.json", "a.v2.json"),
        ("a.v2.json", "a.v2.json"),
    ]
    assert read_report("a")["filename"] == "a.v2.json"
    rejected_requests_df = dataset.read(requests.REJECTED_REQUESTS).filter(
        "filename = 'edited.json'"
    )
    assert collect_tuples(rejected_requests_df.select("reason", "body")) == [
        ("bad_json", "{")
    ]


def test_publish_profile_writes_sorted_rows(spark, odd_dir, dataset):
    exports = Exports(spark, odd_dir)
    requests.publish_profile(
        exports.trips(), exports.zones(), dataset, "Manhattan", CALENDAR
    )
    files = sorted(Path(dataset.folders(requests.PROFILE)[0]).glob("part-*"))
    rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    sort_keys = [(row["hour_of_day"], row["day_of_week_num"]) for row in rows]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) > 100


def test_poll_folder_lists_all_top_level_json_files(spark, tmp_path):
    bodies = {"a b%.json": "{}", "_b.json": "1", ".c.json": "é", "empty.json": ""}
    (tmp_path / "year=2022").mkdir()
    for name, body in (bodies | {"year=2022/old.json": "{}", "d.JSON": "{}"}).items():
        (tmp_path / name).write_text(body, "utf-8")
        os.utime(tmp_path / name, ns=(0, 1_000_002_000))
    files_df = poll_folder(spark, str(tmp_path), 1).filter("is_file")
    expected = [(*file, datetime(1970, 1, 1, 0, 0, 1, 2)) for file in bodies.items()]
    assert_same_rows(files_df.select("filename", "body", "mtime"), expected)


def test_reissued_trips_update_served_profile_and_report_file(
    spark, odd_dir, dataset, tmp_path
):
    (tmp_path / "a.json").write_text(request_body())
    zones_df = Exports(spark, odd_dir).zones()
    output_dir = str(tmp_path / "outputs")
    trips_df, reissued_df = (
        create_trips_df(spark, [raw_trip("2023-01-03")] * count) for count in (1, 3)
    )
    requests.serve(
        poll_folder(spark, str(tmp_path), 1), trips_df, zones_df, dataset, output_dir
    )
    for expected in ([(1, 3)], []):
        changes_df = requests.refresh_reports(
            trips_df, reissued_df, zones_df, dataset, output_dir
        )
        assert collect_tuples(changes_df.select("old_trips", "new_trips")) == expected
    assert collect_tuples(
        requests.read_served_profiles(dataset).select("num_trips")
    ) == [(3,)]
    assert collect_tuples(
        requests.list_reports(spark, output_dir).select("num_trips")
    ) == [(3,)]
