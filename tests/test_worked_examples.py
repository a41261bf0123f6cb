"""Test plans on small synthetic inputs against hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from tests.odd_exports import (
    INF,
    NAN,
    TRIANGLE_WKT,
    TWO_PART_WKT,
    WKT_WITH_HOLE,
    request_body,
    build_response_log,
)
from tests.support import assert_same_rows, raw_trip, collect_tuples, write_export
from tripyard import plans
from tripyard.sources.exports import SCHEMAS

at = datetime.fromisoformat
day = date.fromisoformat


class Example(NamedTuple):
    """A plan's input ``tables`` and expected ``rows`` after applying ``where`` and ``columns``."""

    tables: dict[str, list]
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


def trip(zone_id, pickup, miles, passenger_count, amount, **overrides) -> dict:
    measures = {
        "trip_distance": miles,
        "passenger_count": passenger_count,
        "total_amount": amount,
    }
    return raw_trip(pickup, pulocationid=zone_id, **measures, **overrides)


def same_day_trip(start: str, end: str, **overrides) -> dict:
    return raw_trip(f"2023-01-02 {start}", f"2023-01-02 {end}", **overrides)


def response_tables(*attempts: tuple) -> dict[str, list]:
    return {"api_responses": build_response_log(*attempts)}


ZONES = [
    (1, 1, "Alpha", "Manhattan", TRIANGLE_WKT),
    (2, 2, "Beta", "Manhattan", None),
    (3, 3, "Gamma", "Manhattan", WKT_WITH_HOLE),
    (4, 3, "Gamma", "Manhattan", TWO_PART_WKT),
    (5, 4, "Delta Airport", "Staten Island", TRIANGLE_WKT),
    (6, 5, "Idle", "Manhattan", TRIANGLE_WKT),
]
TRIPS = [
    trip(1, "2023-01-01 00:00", 1.1, 1, 10.1),
    trip(1, "2023-01-07 23:59:59", 2.2, 2, 20.2, vendorid=None),
    trip(2, "2023-01-08 00:00", 3.0, None, -5.0),
    trip(3, "2023-01-10 08:30", 0.5, 1.7, 7.25),
    trip(4, "2023-01-10 00:00", 4.0, 1, 30.0, dolocationid=4),
    trip(4, "2023-01-25 00:00", 5.0, 3, 40.0, payment_type=None),
    trip(99, "2023-01-24 12:00", 1.0, 1, 9.0, file_month="2023-02"),
    trip(None, "2023-01-24 13:00", NAN, None, None),
    trip(1, "2022-12-31 23:00", 1.0, 1, 8.0, file_month="2023-01"),
]
TAXI_TABLES = {"raw_trips": TRIPS, "raw_zones": ZONES}

NOON = at("2023-04-01 12:00")
LATER = at("2023-04-01 12:00:00.000250")
TEN_DAY_REQUEST = request_body(end_date="2023-01-11")
REQUEST_TABLES = TAXI_TABLES | {
    "request_polls": [
        ("my été.v1.json", 1, NOON, True, TEN_DAY_REQUEST),
        ("my été.v1.json", 2, LATER, True, request_body(end_date="2023-01-08")),
        ("_late.json", 2, NOON, True, request_body(start_date="2023-02-01")),
        (
            "path.json",
            2,
            NOON,
            True,
            request_body(filename="a/b", borough="Staten Island"),
        ),
        ("leap.json", 1, NOON, True, request_body(end_date="2023-02-29")),
        ("notes.txt", 1, NOON, True, TEN_DAY_REQUEST),
    ]
}

LAUNCH_TABLES = {
    "launches": [
        {
            "id": "a",
            "rocket": "r",
            "date_utc": "2020-12-31T23:59:59.999Z",
            "success": True,
        }
        | {
            "payloads": ["p", "p"],
            "crew": ["x", "c"],
            "cores": [{"core": "b"}, {"core": "b"}],
        },
        {
            "id": "b",
            "rocket": "gone",
            "date_utc": "2021-01-01T00:00:00.000Z",
            "payloads": ["p"],
        }
        | {"cores": [{"core": "b", "landing_success": True}]},
    ],
    "rockets": [{"id": "r", "name": "Lifter"}],
    "crew": [{"id": "c", "name": "Kim", "launches": ["b"]}],
}
SWEEP_TABLES = {
    "load_runs": [
        (1, 1, 1, None, None, 1, 8.0),
        (2, 1, 2, None, None, 1, 4.0),
        (3, 1, 2, 1, 1, 1, 4.0),
        (4, 2, 1, None, None, 1, 8.0),
        (5, 2, 2, None, None, 1, 1.0),
        (6, 2, 2, None, None, 200, NAN),
    ]
}

MANHATTAN_ZONE_STATS = [
    ("Alpha", "Manhattan", TRIANGLE_WKT, 3),
    ("Gamma", "Manhattan", WKT_WITH_HOLE, 1),
    ("Gamma", "Manhattan", TWO_PART_WKT, 1),
]
JANUARY_WEEKS = Example(
    TAXI_TABLES,
    [
        ("2023-01-01", 1, 30.3, 3.3, 3),
        ("2023-01-08", 3, 32.25, 7.5, 2),
        ("2023-01-15", 0, 0.0, 0.0, 0),
        ("2023-01-22", 3, 49.0, 6.0, 4),
    ],
    where="period < '2023-01-29'",
)

EXAMPLES = {
    "zone_trip_stats": Example(TAXI_TABLES, MANHATTAN_ZONE_STATS),
    "stream_zone_trip_stats": Example(
        TAXI_TABLES,
        MANHATTAN_ZONE_STATS,
        "* except (last_pickup)",
        "borough = 'Manhattan'",
    ),
    "weekly_trip_rollup": JANUARY_WEEKS,
    "stream_weekly_rollup": JANUARY_WEEKS,
    "hourly_weekday_profile": Example(TAXI_TABLES, [(0, 2, "Tuesday", 1)]),
    "profile_weekday_pivot": Example(
        TAXI_TABLES,
        [
            ("Manhattan", 0, 2, 0, 0, 0, 0, 0, 0),
            ("Staten Island", 0, 0, 0, 1, 1, 0, 0, 0),
        ],
        where="hour_of_day = 0",
    ),
    "profile_stack_offsets": Example(
        TAXI_TABLES,
        [("Staten Island", 0, 2, 1, 0, 1), ("Staten Island", 0, 3, 1, 1, 2)],
        where="borough != 'Manhattan'",
    ),
    "airport_trips": Example(
        TAXI_TABLES,
        [
            (4, "from", day("2023-01-10"), 1, 30.0, 1.0),
            (4, "to", day("2023-01-10"), 1, 30.0, 1.0),
            (4, "from", day("2023-01-25"), 1, 40.0, 0.0),
        ],
    ),
    "borough_flow_matrix": Example(
        TAXI_TABLES,
        [
            ("2023-01", "Manhattan", "Manhattan", 4, 32.55, 1.0),
            ("2023-01", "Staten Island", "Staten Island", 1, 30.0, 0.5),
            ("2023-01", "Staten Island", "Manhattan", 1, 40.0, 0.5),
            ("2023-01", None, "Manhattan", 2, 9.0, 1.0),
        ],
    ),
    "borough_week_totals": Example(
        TAXI_TABLES,
        [
            ("week_borough", "2023-01-22", None, 2, 9.0, 1.0),
            ("borough", None, None, 2, 9.0, 1.0),
            ("all", None, None, 7, 111.55, 16.8),
        ],
        where="borough is null and level != 'week'",
    ),
    "top_routes": Example(
        TAXI_TABLES
        | {
            "raw_trips": [
                same_day_trip("08:00", "08:10", dolocationid=n)
                for n in [*range(11), 10]
            ]
        },
        [(1, 10, 2), (10, 8, 1)],
        "route_rank, dropoff_zone_id, num_trips",
        "route_rank not between 2 and 9",
    ),
    "stray_trips_by_month": Example(
        TAXI_TABLES,
        [("2023-01", "2022-12", 0.125, 8.0), ("2023-02", "2023-01", 1.0, 9.0)],
        "file_month, pickup_month, share_of_file, total_amount",
        "timing = 'late'",
    ),
    "trip_column_profile": Example(
        TAXI_TABLES,
        [
            ("trip_distance", 8, 0, 1, 7, 0.5, 5.0),
            ("passenger_count", 8, 2, 0, 4, 1.0, 3.0),
        ],
        "* except (file_month)",
        "file_month = '2023-01' and column_name in ('trip_distance', 'passenger_count')",
    ),
    "zone_weekly_trend": Example(
        TAXI_TABLES,
        [
            (0, None, 0.0, 0, 2),
            (1, None, 0.5, 1, 1),
            (0, 0.0, 1 / 3, 1, 1),
            (1, None, 0.5, 2, 1),
        ],
        "* except (zone_id, period)",
        "zone_id = 4 and period < '2023-01-29'",
    ),
    "partition_coverage": Example(
        TAXI_TABLES,
        [("month", day("2023-02-01"), 2, 2), ("week", day("2023-01-08"), 2, 2)],
        "grain, period_end, num_trips, days_with_trips",
        "zone_id = 1 and num_trips > 0",
    ),
    "zone_join_audit": Example(
        TAXI_TABLES,
        [
            (3, "repeated", 1),
            (5, "unused", 0),
            (99, "unknown", 0),
            (None, "unknown", 0),
        ],
        "zone_id, status, extra_pickups",
        "status != 'ok'",
    ),
    "trips_with_zones": Example(
        TAXI_TABLES,
        [(3, 3), (3, 4), (99, None), (None, None)],
        "pickup_zone_id, zone_objectid",
        "zone is null or zone = 'Gamma'",
    ),
    "zone_trip_density": Example(
        {"raw_trips": TRIPS, "raw_zones": [ZONES[2], (9, *ZONES[2][1:]), ZONES[5]]},
        [(3, 374_966.4, 1, 1 / 374_966.4), (5, 4_687.08, 0, 0.0)],
    ),
    "parse_zone_geometry": Example(
        TAXI_TABLES,
        [("missing", None, None, None), ("ok", 1, 2, 8), ("ok", 2, 2, 7)],
        "status, num_polygons, num_rings, num_points",
        "objectid in (2, 3, 4)",
    ),
    "zone_table_changes": Example(
        {
            "raw_trips": TRIPS,
            "raw_zones": ZONES[:4],
            "zone_csv_lines": [
                (1, "LocationID,zone,borough,the_geom"),
                (2, "2,Beta,Manhattan,"),
                (3, f'3,Gamma,Manhattan,"{WKT_WITH_HOLE}"'),
                (4, "99,New,Bronx,"),
            ],
        },
        [(1, "removed", 1, 0, 3), (3, "changed", 2, 1, 1), (99, "added", 0, 1, 1)],
    ),
    "quarantine_bad_trips": Example(
        TAXI_TABLES
        | {
            "raw_trips": [
                same_day_trip("08:00", "08:00", total_amount=0.0),
                same_day_trip("08:00", "07:59", pulocationid=99),
                same_day_trip("08:00", "08:01", trip_distance=INF),
            ]
        },
        [
            ("2023-01", "ok", 1),
            ("2023-01", "negative_duration", 1),
            ("2023-01", "bad_measure", 1),
        ],
    ),
    "reissue_row_diff": Example(
        TAXI_TABLES
        | {"reissued_trips": [TRIPS[6], TRIPS[6], TRIPS[6] | {"total_amount": 9.5}]},
        [(9.0, 1, 2), (9.5, 0, 1)],
        "total_amount, old_copies, new_copies",
    ),
    "match_refunds": Example(
        {
            "raw_trips": [
                same_day_trip("08:00", "08:10", total_amount=n)
                for n in (5, -5, -5, -6, 7)
            ]
        },
        [(5.0, 1, 2, 1, 1), (6.0, 0, 1, 0, 1)],
        "amount, num_charges, num_refunds, num_matched, num_unmatched",
    ),
    "weekly_net_revenue": Example(
        {
            "raw_trips": [
                same_day_trip("08:00", "08:10", total_amount=n)
                for n in (5.0, 5.0, -5.0, 7.0)
            ]
        },
        [("2023-01-01", 1, 12.0, 5.0, 12.0, 5.0, 7.0)],
    ),
    "fill_missing_measures": Example(
        {
            "raw_trips": [
                trip(1, None, 1.0, None, 0.0),
                trip(1, None, 3.0, None, -1.0),
                trip(1, None, 9.0, None, 4.0, dolocationid=None),
                trip(None, None, 9.0, None, 2.0),
                trip(1, None, NAN, 0.0, INF, vendorid=2),
                trip(None, None, None, None, None, vendorid=2),
            ]
        },
        [
            (1.0, 0.0, 4.0, "route", "zone", "reported"),
            (3.0, None, 2.0, "all", "all", "none"),
        ],
        "trip_distance, passenger_count, total_amount, distance_source, amount_source, "
        "passenger_source",
        "vendorid = 2",
    ),
    "peak_concurrent_trips": Example(
        {
            "raw_trips": [
                same_day_trip("08:00", "09:00"),
                same_day_trip("09:00", "10:00"),
                raw_trip("2023-01-02 09:30", "2023-01-04 00:00"),
            ]
        },
        [
            (day("2023-01-02"), 2, at("2023-01-02 09:30")),
            (day("2023-01-03"), 1, at("2023-01-03")),
        ],
        where="peak_trips > 0",
    ),
    "demand_spikes": Example(
        {
            "raw_trips": [
                *[
                    raw_trip("2023-01-02 08:59", pulocationid=zone_id)
                    for zone_id in (1, 2)
                ]
                * 12,
                *[raw_trip("2023-01-09 08:00", pulocationid=1)] * 44,
                *[raw_trip("2023-01-09 08:00", pulocationid=2)] * 43,
            ]
        },
        [(2, at("2023-01-02 08:00"), 12, 43 / 11)],
        where="num_trips = 12",
    ),
    "route_duration_percentiles": Example(
        {
            "raw_trips": [
                same_day_trip("08:00", f"08:00:{second:02d}.9") for second in range(11)
            ]
        },
        [(1, 2, 10, 5, 9, 10)],
    ),
    "zone_net_flow": Example(
        {
            "raw_trips": [
                same_day_trip("08:50", "09:00", dolocationid=1),
                raw_trip("2023-01-03 00:00"),
            ]
        },
        [
            (1, at("2023-01-02 08:00"), 1, 0, -1, -1),
            (1, at("2023-01-02 09:00"), 0, 1, 1, 0),
            (1, at("2023-01-03 00:00"), 1, 0, -1, -1),
        ],
    ),
    "stream_sliding_demand": Example(
        TAXI_TABLES
        | {
            "raw_trips": [
                same_day_trip("08:00", "08:10"),
                same_day_trip("08:45", "08:50"),
            ]
        },
        [("07:15", 1), ("07:30", 1), ("07:45", 1), ("08:00", 2)],
        "substr(string(window_start), 12, 5), num_trips",
        "window_start <= '2023-01-02 08:00'",
    ),
    "stream_zone_busy_spells": Example(
        {
            "raw_trips": [
                same_day_trip(start, "10:00")
                for start in ("08:00", "08:30", "09:00:01")
            ]
        },
        [(at("2023-01-02 08:30"), 2), (at("2023-01-02 09:00:01"), 1)],
        "last_pickup, num_trips",
    ),
    "serve_requests": Example(
        REQUEST_TABLES,
        [(0, "Sunday", 2), (8, "Tuesday", 2), (23, "Saturday", 1)],
        "hour_of_day, day_of_week, num_trips",
        f"output_name = 'my été' and mtime = '{NOON}'",
    ),
    "stream_serve_requests": Example(
        REQUEST_TABLES,
        [(LATER, 0, 0, 1), (LATER, 23, 6, 1)],
        "* except (filename)",
        "filename like 'my%'",
    ),
    "publish_request_reports": Example(
        REQUEST_TABLES,
        [
            ("my été.json", "my été.v1.json", LATER, 2),
            ("_late.json", "_late.json", NOON, 0),
        ],
    ),
    "refresh_stale_reports": Example(
        REQUEST_TABLES
        | {
            "reissued_trips": [
                trip(3, "2023-01-08 00:30", 1, 1, 1, file_month="2023-02")
            ]
        },
        [("my été.v1.json", NOON, 0, 0, 2, 4)],
    ),
    "validate_requests": Example(
        REQUEST_TABLES,
        [("leap.json", "bad_date")],
        "filename, reason",
        "borough is null",
    ),
    "changed_file_feed": Example(
        REQUEST_TABLES,
        [(2, "my été.v1.json", LATER, "modified", NOON, False)],
        where="change != 'new'",
    ),
    "request_output_catalog": Example(
        REQUEST_TABLES,
        [("my été", 2, 1), ("_late", 1, 1), ("a/b", 1, 1)],
        "output_name, num_requests, num_files",
    ),
    "stream_dedup_requests": Example(
        REQUEST_TABLES,
        [("1680350400.0",), ("1680350400.00025",)],
        "substring_index(run_key, '_', -1)",
        "filename like 'my%'",
    ),
    "launch_history": Example(
        response_tables(
            *(
                (n, "launches", "u", 200, [{"id": "a", "name": x}])
                for n, x in enumerate("AABA")
            )
        ),
        [(1, "A", 0, 2), (2, "B", 2, 3), (3, "A", 3, None)],
        "version, name, valid_from_load, valid_to_load",
    ),
    "load_audit": Example(
        response_tables(
            (1, "launches", "l", 200, [{"payloads": [None]}, 7]),
            (1, "rockets", "r", 200, [{}]),
            (1, "crew", "c", 200, [{}]),
            (1, "crew", "d", 500, []),
        ),
        [
            (1, "launches", 1, 1, 0, True, False),
            (1, "payloads", 1, 1, 0, True, False),
            (1, "rockets", 1, 1, 0, True, False),
            (1, "crew", 1, 2, 1, False, False),
        ],
    ),
    "endpoint_reliability": Example(
        response_tables(
            (1, "crew", "c", None, None),
            (1, "crew", "c", 200, []),
            (1, "crew", "d", 200, "[{"),
        ),
        [(1, "crew", 3, 1, 0, 1, 2, 1, 1)],
    ),
    "infer_json_types": Example(
        response_tables(
            (
                1,
                "crew",
                "c",
                200,
                [{"a.b": 1, "a": {"b": "x"}, "z": {"y": True}, "z.y": 1.0}],
            )
        ),
        [("a.b", "bigint"), ("z.y", "bool")],
        "path, column_type",
    ),
    "ingest_snapshots": Example(
        response_tables(
            (1, "crew", "c", 200, [{"ID": "X", "Name": "N"}]),
            (
                1,
                "crew",
                "d",
                200,
                [{"id": "real", "ID": "other", "name": "n", "Name": "M"}],
            ),
        ),
        [(None, None), ("real", "n")],
        "record_id, name",
    ),
    "evolve_schema": Example(
        response_tables(
            (1, "crew", "c", 200, [{"aB": 1, "a_b": 2}]),
            (2, "crew", "c", 200, [{"n": 1}]),
        ),
        [
            (1, "a_b", 1, 1, "added"),
            (2, "a_b", 1, 0, "absent"),
            (2, "n", 2, 1, "added"),
        ],
        "* except (resource)",
    ),
    "enforce_frozen_schema": Example(
        response_tables(
            (
                1,
                "crew",
                "c",
                200,
                [{"n": 1, "tags": ["a"], "none": None}, {"n": "one"}],
            ),
            (
                2,
                "crew",
                "c",
                200,
                [{"n": 2.5, "empty": []}, {"tags": [1, 2], "none": 1, "Z": 1}],
            ),
        ),
        [
            (0, 0, True, None),
            (0, 1, False, "n"),
            (0, 0, True, None),
            (2, 1, False, "Z"),
        ],
        "new_paths, mistyped_paths, accepted, first_violation",
    ),
    "check_launch_references": Example(
        LAUNCH_TABLES,
        [
            ("unknown_rocket", "b", "gone"),
            ("unknown_crew", "a", "x"),
            ("missing_in_crew", "a", "c"),
            ("missing_in_launch", "b", "c"),
            ("shared_payload", "a", "p"),
            ("shared_payload", "b", "p"),
        ],
    ),
    "rocket_launch_stats": Example(
        LAUNCH_TABLES,
        [("r", 2020, "Lifter", 1, 1.0, 1, 0), ("gone", 2021, None, 1, None, 1, 1)],
    ),
    "core_turnaround": Example(
        LAUNCH_TABLES,
        [("b", "a", 1, None, None), ("b", "b", 2, "a", 1)],
        "* except (launched_at)",
    ),
    "rebuild_launch_documents": Example(
        LAUNCH_TABLES,
        [
            ("a", None, "Lifter", ["p", "p"], [None, "Kim"], ["b", "b"]),
            ("b", None, None, ["p"], [], ["b"]),
        ],
    ),
    "fastest_run": Example(SWEEP_TABLES, [(2, 2), (5, 1)], "run_index, num_tied"),
    "mask_slower_runs": Example(
        SWEEP_TABLES,
        [(2, 4.0), (3, 4.0), (5, 1.0)],
        "run_index, execution_time",
        "execution_time > 0",
    ),
    "extract_time_pivot": Example(
        SWEEP_TABLES,
        [(2, 1, 8.0, None, None, None), (2, 2, 1.0, None, None, None)],
        where="sweep_id = 2",
    ),
    "extract_worker_speedup": Example(
        SWEEP_TABLES, [(1, 1, 2, 1.0, 1.0), (1, 2, 2, 4.0, 2.0)]
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected plans concurrently, since a single plan leaves most cores idle."""

    def run_plan(name: str, export_dir: str) -> list[tuple]:
        example = EXAMPLES[name]
        for table in SCHEMAS:
            write_export(export_dir, table, example.tables.get(table, []))
        result = plans.catalog()[name](spark, export_dir).filter(example.where)
        return collect_tuples(
            spark.sql(f"select {example.columns} from {{result}}", result=result)
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    export_dirs = {
        t.callspec.params["name"]: str(tmp_path_factory.mktemp("example"))
        for t in selected_tests
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_plan, name, export_dir)
            for name, export_dir in export_dirs.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
