"""End-to-end CLI tests that use local files in place of the upstream sources.

All requests and records are synthetic.
"""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_exports import ZONE_LINES, request_body
from tests.support import arrow_table, assert_same_rows, raw_trip, collect_tuples
from tripyard import plans
from tripyard.cli import main
from tripyard.schemas import TRIP_FILE_SCHEMA
from tripyard.sinks.dataset import Dataset

JANUARY_ARGS = "--start 2023-01-01 --end 2023-02-01"


@pytest.fixture(scope="module")
def taxi(spark, tmp_path_factory):
    """Build a dataset of three January trips by running ``download`` and ``refresh-months``."""
    root = tmp_path_factory.mktemp("taxi")
    trips = arrow_table([raw_trip("2023-01-10 08:30")] * 3, TRIP_FILE_SCHEMA)
    pq.write_table(trips, root / "2023-01.parquet")
    (root / "zones.csv").write_text("\n".join(ZONE_LINES[:2]))
    url_args = f"--trips-url {root.as_uri()}/{{month}}.parquet --zones-url {root.as_uri()}/zones.csv"
    with pytest.raises(SystemExit, match="2023-02.parquet"):
        main(
            f"download --landing {root}/in --start 2023-01-01 --end 2023-03-01 {url_args}".split()
        )
    main(
        f"refresh-months --landing {root}/in --dataset {root}/taxi {JANUARY_ARGS}".split()
    )
    return root / "taxi"


def test_load_commands_share_one_dataset(taxi, capsys):
    args = f"--landing {taxi.parent}/in --dataset {taxi}"
    for command in ("load-trips 2023-01-01", "load-zones", "watch-trips"):
        main(f"{command} {args}".split())
    main(f"tables --dataset {taxi}".split())
    main(
        [
            "sql",
            "--dataset",
            str(taxi),
            "select concat(zone, '=', num_trips) from zone_stats",
        ]
    )
    stdout = capsys.readouterr().out
    assert "nothing new" in stdout and "map_layer" in stdout and "Alpha=3" in stdout


def test_reports_read_stored_tables(spark, taxi, tmp_path):
    existing_csv = tmp_path / "old.csv"
    existing_csv.write_text(
        "period,num_trips,total_amount,trip_distance,passenger_count\nold,9,,,\n"
    )
    args = f"--source {taxi} --dataset {tmp_path}/reports {JANUARY_ARGS}"
    main(f"update-weeks {args} --existing-csv {existing_csv}".split())
    main(f"profile {args}".split())
    reports = Dataset(spark, f"{tmp_path}/reports")
    weeks_with_trips = (
        reports.read("weekly_summary")
        .filter("num_trips > 0")
        .select("period", "num_trips")
    )
    assert_same_rows(weeks_with_trips, [("2023-01-08", 3), ("old", 9)])
    assert collect_tuples(reports.read("profile")) == [(8, 2, "Tuesday", 3)]


def test_serve_reprocesses_request_only_when_mtime_changes(spark, taxi, tmp_path):
    request = tmp_path / "in" / "my report.v1.json"
    output = tmp_path / "out" / "my report.json"
    (request.parent / "folder.json").mkdir(parents=True)
    (request.parent / "folder.json" / "inner.json").write_text(request_body())

    def poll(body: str | None, mtime: int = 0) -> int:
        if body:
            request.write_text(body)
            os.utime(request, (mtime, mtime))
        args = f"--requests {request.parent} --outputs {output.parent}"
        main(f"serve --source {taxi} --dataset {tmp_path}/state {args}".split())
        return (
            Dataset(spark, f"{tmp_path}/state").read("served_requests", "n int").count()
        )

    assert poll(None) == 0
    assert poll(request_body(), 200) == 1
    assert json.loads(output.read_text())["rows"][0]["num_trips"] == 3
    assert poll(request_body(borough="Bronx"), 200) == 1
    assert poll(request_body(borough="Bronx"), 100) == 2
    assert json.loads(output.read_text())["rows"] == []


def test_ingest_launches_supports_each_write_mode(spark, tmp_path):
    def ingest(mode: str) -> None:
        args = f"--raw {tmp_path}/raw --dataset {tmp_path}/{mode} --allow-empty"
        main(
            f"ingest-launches --base-url {tmp_path.as_uri()} {args} --mode {mode}".split()
        )

    (tmp_path / "launches").write_text(
        '[{"id": "a", "flight_number": 1, "payloads": ["p"]}]'
    )
    (tmp_path / "rockets").write_text("[]")
    with pytest.raises(SystemExit, match="Load 1 lost a page"):
        ingest("append")
    (tmp_path / "crew").write_text("[]")
    for mode in ("snapshot", "append", "replace"):
        ingest(mode)
    for dataset_dir, load_ids in {
        "snapshot/load_2": [2],
        "append": [2, 3],
        "replace": [4],
    }.items():
        payloads = Dataset(spark, f"{tmp_path}/{dataset_dir}").read("payloads")
        columns = ["_load_id", "id", "launch_id", "flight_number"]
        assert_same_rows(
            payloads.select(columns), [(load_id, "p", "a", 1) for load_id in load_ids]
        )


def test_empty_collection_does_not_overwrite_table(spark, tmp_path):
    args = (
        f"--base-url {tmp_path.as_uri()} --raw {tmp_path}/raw --dataset {tmp_path}/data"
    )
    for name in ("launches", "rockets", "crew"):
        (tmp_path / name).write_text('[{"payloads": ["p"]}]')
    main(f"ingest-launches {args} --mode replace".split())
    (tmp_path / "crew").write_text("[]")
    with pytest.raises(SystemExit, match="Load 2 has no rows for crew"):
        main(f"ingest-launches {args} --mode replace".split())
    assert collect_tuples(
        Dataset(spark, f"{tmp_path}/data").read("crew").select("_load_id")
    ) == [(1,)]
    assert collect_tuples(Dataset(spark, f"{tmp_path}/raw").read("refusals")) == [
        (2, "crew", None)
    ]


def test_backfill_reloads_unchanged_months_and_overwrites_csv_and_geojson(
    spark, taxi, tmp_path
):
    csv_path = tmp_path / "weeks.csv"
    geojson_path = tmp_path / "zones.geojson"
    csv_path.write_text("old")
    original_dirs = Dataset(spark, str(taxi)).folders("trips")
    args = f"--landing {taxi.parent}/in --dataset {taxi} {JANUARY_ARGS}"
    main(f"backfill 2023-01 {args} --csv {csv_path} --geojson {geojson_path}".split())
    assert Dataset(spark, str(taxi)).folders("trips") != original_dirs
    assert sorted(tmp_path.iterdir()) == [csv_path, geojson_path]
    assert csv_path.read_text().splitlines()[:3] == [
        "period,num_trips,total_amount,trip_distance,passenger_count",
        "2023-01-01,0,0.00,0.00,0",
        "2023-01-08,3,30.00,3.00,3",
    ]
    (feature,) = json.loads(geojson_path.read_text())["features"]
    assert feature["properties"] == {
        "zone": "Alpha",
        "borough": "Manhattan",
        "num_trips": 3,
    }


def test_plan_command_saves_output(spark, odd_dir, tmp_path):
    main(f"plan fastest_run --exports {odd_dir} --save {tmp_path}/best".split())
    assert sorted(pq.read_table(tmp_path / "best")["run_index"].to_pylist()) == [2, 6]


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text("utf-8")
    for name, plan in plans.catalog().items():
        assert f"| `{name}` | {plan.__doc__.splitlines()[0]} |" in plan_docs
