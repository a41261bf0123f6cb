"""Small exported tables covering the edge cases that their data contracts allow.

All data is synthetic, including the deliberately malformed JSON, CSV and WKT.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import raw_trip, write_export

NAN, INF = float("nan"), float("inf")

TRIANGLE_WKT = "POLYGON ((0 0, 1 0, 0 1, 0 0))"
WKT_WITH_HOLE = "MULTIPOLYGON (((0 0, 9 0, 0 9, 0 0), (1 1, 1 2, 2 1, 1 1)))"
TWO_PART_WKT = (
    " multiPolygon( ( (.5 0,2e0  0 , +1 1., .5 0) ),((-3 0, -2 0,\t-.3E1 1)) ) "
)


def generate_trips(count: int, seed: int = 1) -> list[dict]:
    """Generate random trips in Q1 2023, skewed so that about a third start in one zone."""
    rng = random.Random(seed)

    def generate_trip() -> dict:
        pickup = datetime(2023, 1, 1) + timedelta(minutes=rng.randrange(90 * 24 * 60))
        miles = rng.randrange(5, 900) / 100
        seconds = int(120 + miles * rng.uniform(150, 250))
        return raw_trip(
            pickup.isoformat(),
            (pickup + timedelta(seconds=seconds)).isoformat(),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 6, 7, 99]),
            dolocationid=rng.choice([1, 2, 3, 4, 6, 7, 8]),
            payment_type=rng.choice([1, 2, None]),
            trip_distance=miles,
            passenger_count=rng.choice([1.0, 2.0, 1.5, None]),
            total_amount=round(3 + 2.5 * miles + seconds / 120 + rng.random(), 2),
        )

    return [generate_trip() for _ in range(count)]


EDGE_CASE_TRIPS = [
    raw_trip(None),
    raw_trip(
        None, "2023-01-05 10:00", vendorid=None, pulocationid=None, dolocationid=None
    ),
    raw_trip(
        "2023-01-01 00:00", "2023-01-02 00:00", total_amount=NAN, passenger_count=NAN
    ),
    raw_trip("2023-01-07 23:59:59.999999", "2023-01-08 00:00:00.5", vendorid=None),
    raw_trip(
        "2022-12-31 23:00", "2023-01-04 01:00", file_month="2023-01", trip_distance=INF
    ),
    raw_trip(
        "2015-01-01 00:00", "2031-01-01 00:00", file_month="2023-02", total_amount=-INF
    ),
    raw_trip(
        "1500-06-01 12:00",
        "1969-12-31 23:59:59.5",
        file_month="2023-03",
        ratecodeid=NAN,
    ),
    raw_trip(
        "2023-01-31 23:50", "2023-01-31 23:40", file_month="2023-02", total_amount=None
    ),
    raw_trip(
        "2023-03-31 23:59", "2023-04-01 00:10", pulocationid=4, trip_distance=None
    ),
    raw_trip("2023-04-01 00:00", "2023-04-01 00:10", file_month="2023-03"),
    # Timestamps that do not exist in New York because of the DST transition.
    raw_trip("2023-03-12 02:30", "2023-03-12 03:10", pulocationid=3),
    raw_trip("2023-03-12 01:50", "2023-03-12 02:10", pulocationid=6),
    # Gaps of exactly 30 minutes and just over 30 minutes.
    raw_trip("2023-02-02 08:00", "2023-02-02 08:30", pulocationid=9),
    raw_trip("2023-02-02 08:30", "2023-02-02 08:30", pulocationid=9),
    raw_trip("2023-02-02 09:00:00.000001", "2023-02-02 09:10", pulocationid=9),
    # Duplicates that differ only by signed zero or source file, and refunds.
    raw_trip("2023-01-10 00:00", "2023-01-10 00:09", pulocationid=4, trip_distance=0.0),
    raw_trip(
        "2023-01-10 00:00", "2023-01-10 00:09", pulocationid=4, trip_distance=-0.0
    ),
    raw_trip("2023-01-25 00:00", "2023-01-25 00:09", pulocationid=4),
    raw_trip(
        "2023-01-25 00:00", "2023-01-25 00:09", pulocationid=4, file_month="2023-02"
    ),
    *[
        raw_trip(
            "2023-01-25 00:00", "2023-01-25 00:09", pulocationid=4, total_amount=-10.0
        )
    ]
    * 3,
    *[raw_trip("2023-02-14 20:15", "2023-02-14 20:45", pulocationid=7, vendorid=None)]
    * 120,
    # IDs at or beyond the 32-bit limits, and file months that are edge cases for partition paths.
    raw_trip("2023-01-12 10:00", "2023-01-12 10:05", vendorid=2**31),
    raw_trip(
        "2023-03-12 10:00",
        "2023-03-12 10:05",
        pulocationid=-(2**40),
        dolocationid=2**40,
    ),
    raw_trip(
        "2023-02-12 10:00", "2023-02-12 10:05", payment_type=-(2**31), ratecodeid=1e30
    ),
    *(
        raw_trip("2023-02-20 10:00", file_month=m)
        for m in ("", "2023/04", "a b+%2F=*é", "7")
    ),
]

RAW_TRIPS = generate_trips(700) + EDGE_CASE_TRIPS

REISSUED_TRIPS = [
    *[trip for trip in RAW_TRIPS if trip["file_month"] == "2023-02"][2:-3],
    raw_trip("2023-01-20 10:00", "2023-01-20 10:20", file_month="2023-02"),
    raw_trip("2023-02-20 10:00", file_month="7", vendorid=2**33),
]

ZONES = [
    (1, 1, "Alpha", "Manhattan", TRIANGLE_WKT),
    (2, 2, "Beta", "Manhattan", None),
    (3, 3, "Gamma", "Manhattan", WKT_WITH_HOLE),
    (4, 3, "Gamma", "Manhattan", TWO_PART_WKT),
    (5, 4, 'Île "Delta", East ', "Staten Island", TRIANGLE_WKT),
    (6, 5, "Idle", "Manhattan", "POLYGON ((0 0, 1 1))"),
    (8, 6, "Airport", "Queens", TRIANGLE_WKT),
    (7, 6, "Airport", None, TRIANGLE_WKT),
    (9, 6, "airport", "Bronx", "POLYGON EMPTY"),
    (10, 7, None, "Manhattan", TRIANGLE_WKT),
    (11, 7, None, "Manhattan", TRIANGLE_WKT),
    (12, 9, "Cut", "Manhattan", "POLYGON ((0 0, 1 0, "),
    (13, None, "No id", "Manhattan", TRIANGLE_WKT),
    (14, 8, "", "manhattan", "POLYGON ((0 0 0, 1 0 0, 0 1 0))"),
    (15, 10, "Comma", "Queens ", "POLYGON ((0 0, 1 0, 0 1,))"),
    (16, 11, "Shallow", "Queens", "MULTIPOLYGON ((0 0, 1 0, 0 1))"),
    (17, 12, "Trailing", "Queens", TRIANGLE_WKT + " x"),
]

ZONE_LINES = [
    'borough,"LocationID",the_geom,zone,OBJECTID',
    f'Manhattan,1,"{TRIANGLE_WKT}",Alpha,1',
    f'Manhattan,1,"{TRIANGLE_WKT}",Alpha,1',
    f'Manhattan,"3","{WKT_WITH_HOLE}","Gamma ""New"", \\",x',
    "",
    'Manhattan,2,"",Beta,2',
    'Manhattan,,POINT (1 1),"""",3',
    "Manhattan,7,not a shape, padded \\ ,4",
    'Queens,20,,"open,5',
    'Queens,21,,in"side,6',
    'Queens,22,,"closed"early,7',
    "Queens,23,,too few",
    "Queens,24,,too,many,8",
    "Queens,n/a,,no number,9",
    "Queens, 25,,padded id,10",
    "Queens,9223372036854775808,,too large,11",
    "Queens,2.0,,fraction,12",
    ",,,,",
]

PRIOR_WEEKS = [
    ("2023-01-08", 1, 1.5, 2.5, 3),
    ("2023-01-08", 2, 2.5, 3.5, 4),
    ("2022-12-25", 7, 18495110.72, 0.123456789, None),
    ("2022-12-25", 7, 18495110.72, 0.123456789, None),
    (" 2023-01-15 ", None, NAN, -INF, 0),
    ('a,"b"\nc\\', 2**62, 1e300, 1e-9, -1),
    ("", 0, 0.0, None, 0),
    (None, None, None, None, None),
]


def request_body(**fields) -> str:
    defaults = {
        "borough": "Manhattan",
        "start_date": "2023-01-01",
        "end_date": "2023-02-15",
    }
    return json.dumps(defaults | fields)


def _polls() -> list[tuple]:
    valid_body = request_body()
    # Each file's state at polls 3, 4, 6 and 10 as (mtime, body); poll 8 lists no request files.
    files = {
        "steady.json": [(0, valid_body)] * 4,
        "edited.json": [
            (0, valid_body),
            (1.5, request_body(borough="Queens")),
            (0, valid_body),
            (2, "{"),
        ],
        "restored.json": [
            (0, valid_body),
            None,
            (0, request_body(borough="Bronx")),
            None,
        ],
        "emptied.json": [
            (0, valid_body),
            (1e-6, request_body(start_date="2023-03-01")),
            None,
            None,
        ],
        "a.v1.json": [(10, valid_body), None, None, None],
        "a.v2.json": [
            (10, request_body(start_date="0001-01-01", end_date="9999-12-31"))
        ]
        * 2,
        ".json": [(-2e9, request_body(borough="Staten Island"))],
        "_é x.json": [(0, request_body(filename="../up/a.b"))],
        "named.json": [(0, request_body(filename="x/" * 200))],
        "UPPER.JSON": [(0, valid_body)],
    }
    bodies = [
        None,
        "",
        "null",
        f"[{valid_body}]",
        valid_body + " x",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
        valid_body.replace("-", "\\u002d") + "\r\n",
        '{"borough": 1, ' + valid_body[1:],
        valid_body[:-1] + ', "borough": "Paris"}',
        request_body(filename=None),
        request_body(end_date=20230215),
        request_body(end_date="2023-02-30"),
        request_body(end_date="2023-2-15"),
        request_body(end_date="2023-02-15\n"),
        request_body(borough="Manhattan' or '1'='1"),
        request_body(extra={"borough": [1]}),
    ]
    files |= {f"body-{index}.json": [(0, body)] for index, body in enumerate(bodies)}
    start = datetime(2023, 3, 12, 2, 30)
    return [("folder.json", 8, start, False, None)] + [
        (name, poll, start + timedelta(seconds=state[0]), True, state[1])
        for name, states in files.items()
        for poll, state in zip((3, 4, 6, 10), states)
        if state
    ]


POLLS = _polls()


def build_response_log(*attempts: tuple) -> list[tuple]:
    """Build indexed log rows from ``(load, resource, url, status, body)``, JSON-encoding list bodies."""
    return [
        (
            index,
            load_id,
            resource,
            url,
            datetime(2023, 5, 1),
            status,
            _serialize_body(body),
        )
        for index, (load_id, resource, url, status, body) in enumerate(attempts)
    ]


def _serialize_body(body) -> str | None:
    return json.dumps(body) if isinstance(body, list) else body


_TIMESTAMP = "2023-03-12T02:30:00.250Z"
_FIRST_LAUNCH = {
    "id": "a",
    "name": "A",
    "flight_number": 1,
    "date_utc": _TIMESTAMP,
    "payloads": ["p", None],
}
_DEEPLY_NESTED = {
    "a": [{"b": {"c": [[{"d": {"eF": [1, [2.5], {"g": "x"}, {}, []]}}]]}}]
}

RESPONSES = build_response_log(
    (1, "launches", "l1", 500, []),
    (1, "launches", "l1", 200, '[{"id": "cut"'),
    (1, "launches", "l1", 200, '[{"id": "trailing"}] x'),
    (
        1,
        "launches",
        "l1",
        200,
        [None, _FIRST_LAUNCH, 7, [{"id": "in"}], {}, {"id": 5, "payloads": [1]}],
    ),
    (1, "launches", "l1", 200, [{"id": "again"}]),
    (
        1,
        "launches",
        "l2",
        200,
        [{"id": "b", "n": 100, "gone": [None], "ID": 2, "_load_id": "x"}],
    ),
    (
        1,
        "rockets",
        "r",
        200,
        [{"id": "r", "name": _TIMESTAMP, "dryMass": {"kg": 5}, "dry_mass__kg": 6}],
    ),
    (1, "crew", "c", 200, []),
    (2, "launches", "l1", None, None),
    (2, "launches", "l1", 200, '{"error": "try again"}'),
    (
        2,
        "launches",
        "l2",
        200,
        [_FIRST_LAUNCH | {"name": "A2", "upcoming": True, "onlyHere": 1}],
    ),
    (2, "crew", "c", 200, [{"id": "c", "name": 3}]),
    (
        5,
        "launches",
        "l2",
        200,
        '[{"n": 1e2, "id": "\\u0062", "new": null, "flight_number": 2.0}]',
    ),
    (
        5,
        "launches",
        "l1",
        200,
        [
            _FIRST_LAUNCH | {"success": "half"},
            _FIRST_LAUNCH | {"payloads": [None, "p"]},
        ],
    ),
    (
        5,
        "launches",
        "l3",
        200,
        [{"id": "c", "flight_number": 2**63, "date_utc": "TBD", **_DEEPLY_NESTED}],
    ),
    (
        5,
        "launches",
        "l4",
        200,
        [{"id": "L1", "flight_number": "12", "payloads": "none", "": [1]}],
    ),
    (
        5,
        "launches",
        "l5",
        200,
        [{"flight_number": False, "x-y": [1], "x_y": ["a", 2], "'\"é`": 1}],
    ),
    (
        5,
        "rockets",
        "r",
        200,
        [{"id": "r", "name": "R", "stages": {"tags": ["t"]}, "": True}],
    ),
    (
        5,
        "rockets",
        "r2",
        200,
        [{"id": "s", "stages": [{"tags": ["u"], "value": 1}, 2]}],
    ),
    (5, "Odd one/é", "o", 200, [{"id": "o", "list": [[]]}]),
    (6, "launches", "l1", 200, None),
    (6, "crew", "never", 404, "not found"),
)


def _make_launch(number: int, cores=None, **overrides) -> dict:
    boosters = cores and [
        core and {"core": core, "landing_success": True} for core in cores
    ]
    defaults = {
        "name": f"Flight {number}",
        "date_utc": _TIMESTAMP,
        "rocket": "r1",
        "success": True,
    }
    return {"id": f"L{number}", "cores": boosters} | defaults | overrides


LAUNCHES = [
    {"id": "bare"},
    _make_launch(
        1,
        ["b1", "b1", None],
        payloads=["p1", None, "p1"],
        crew=["c2", None, "c1", "c2", "x"],
    ),
    _make_launch(
        2, ["b1", "b2"], payloads=[], success=False, fairings={"ships": ["s", None]}
    ),
    _make_launch(
        3, ["b2"], date_utc="2023-03-13T00:00:00.000Z", payloads=["p3"], rocket="lost"
    ),
    _make_launch(
        4, ["p1"], date_utc="2023-02-30T00:00:00.000Z", payloads=["p3"], success=None
    ),
    _make_launch(
        5, ["b5"], upcoming=True, payloads=["b1"], links={"patch": None, "webcast": "w"}
    ),
    _make_launch(
        6, [], date_utc="TBD", failures=[None, {"tags": ["a", None]}, {"tags": []}]
    ),
    _make_launch(
        7, id="L6/failures/1", date_utc="2023-03-12T02:30:00Z", details='"é"\n' * 500
    ),
]

ROCKETS = [
    {
        "id": "r1",
        "name": "Lifter",
        "stages": [{"engines": 9, "tags": ["a"]}, None, {"engines": 1}],
    },
    {"id": "r2", "height": {"meters": NAN}},
]

CREW = [
    {
        "id": "c1",
        "name": "One",
        "agency": "ABC",
        "launches": ["L1", "L2", "L2", None, "L99"],
    },
    {"id": "c2", "agency": "abc"},
]

LOAD_RUNS = [
    (9, 1, 1, None, None, 1, 3.0),
    (7, 1, 2, None, None, 200, 1.5),
    (2, 1, 2, 1, None, 200, 1.5),
    (3, 1, 2, None, None, 200, 2.5),
    (4, 1, 3, None, None, 7, None),
    (5, 2, 1, None, None, 5000, NAN),
    (6, 3, 1, None, None, 10000, INF),
]

TABLES = {
    "raw_trips": RAW_TRIPS,
    "reissued_trips": REISSUED_TRIPS,
    "raw_zones": ZONES,
    "zone_csv_lines": list(enumerate(ZONE_LINES, start=5))[::-1],
    "prior_weeks": PRIOR_WEEKS,
    "request_polls": POLLS,
    "api_responses": RESPONSES[::-1],
    "launches": LAUNCHES,
    "rockets": ROCKETS,
    "crew": CREW,
    "load_runs": LOAD_RUNS,
}


def write_edge_case_exports(export_dir) -> None:
    for name, rows in TABLES.items():
        write_export(export_dir, name, rows)
