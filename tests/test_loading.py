"""Tests for monthly trip loads, zone loads and weekly summary updates.

All files are synthetic, including the malformed ones.
"""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_same_rows,
    create_df,
    physical_plan,
    raw_trip,
    reopen_dataset,
    stopped_before_commit,
    create_trips_df,
    collect_tuples,
)
from tripyard.jobs import monthly, weekly
from tripyard.jobs.trips import (
    CLEAN_TRIPS,
    QUARANTINED_TRIPS,
    REJECTED_TRIPS,
    TRIPS,
    deduplicate_trips,
    load_months,
    quarantine_invalid_trips,
)
from tripyard.jobs.zones import REJECTED_ZONE_LINES, read_zone_file, replace_zones
from tripyard.periods import DateRange
from tripyard.plans import CALENDAR, loading
from tripyard.schemas import TRIP_FILE_SCHEMA
from tripyard.sources.exports import SCHEMAS, Exports
from tripyard.sources.landing import trip_file_name

JANUARY, FEBRUARY = "2023-01", "2023-02"


def deliver_trips(landing, trips, months=()):
    return landing.deliver_trips(
        create_df(landing.spark, trips, SCHEMAS["raw_trips"]), months
    )


def row_counts_by_month(dataset, table=TRIPS) -> dict[str, int]:
    return dict(
        reopen_dataset(dataset).read(table).groupBy("partition_date").count().collect()
    )


def read_summary_lines(dataset) -> list[str]:
    (folder,) = dataset.folders(weekly.WEEKLY_SUMMARY)
    (file,) = Path(folder).glob("*.csv")
    return file.read_text().splitlines()


def test_calendar_includes_only_complete_periods():
    assert (len(CALENDAR.weeks()), CALENDAR.weeks()[-1]) == (12, date(2023, 3, 19))
    unaligned_range = DateRange(date(2023, 11, 2), date(2024, 2, 29))
    assert unaligned_range.months() == [date(2023, 12, 1), date(2024, 1, 1)]
    assert unaligned_range.whole_weeks() == DateRange(
        date(2023, 11, 5), date(2024, 2, 25)
    )


def test_empty_load_creates_typed_table_and_missing_month_raises(landing, dataset):
    load_months(landing, dataset, [])
    assert (
        dataset.read(TRIPS).dtypes[0] == ("vendor_id", "int")
        and dataset.read(TRIPS).isEmpty()
    )
    with pytest.raises(FileNotFoundError, match=JANUARY):
        load_months(landing, dataset, [JANUARY])


def test_reload_with_empty_file_clears_only_its_partition(landing, dataset):
    late_trip = raw_trip("2023-01-31 10:00", file_month=FEBRUARY)
    overflow_trip = raw_trip(None, vendorid=2**31)
    months = deliver_trips(
        landing, [raw_trip("2023-01-05 10:00")] * 2 + [late_trip, overflow_trip]
    )
    assert load_months(landing, dataset, months) == [JANUARY, FEBRUARY]
    assert load_months(landing, dataset, months) == []
    assert row_counts_by_month(dataset) == {JANUARY: 2, FEBRUARY: 1}
    rejected_df = dataset.read(REJECTED_TRIPS).select("vendor_id", "reason")
    assert collect_tuples(rejected_df) == [("2147483648", "does not fit: vendor_id")]

    deliver_trips(landing, [], [JANUARY])
    with stopped_before_commit():
        load_months(landing, dataset, months)
    assert row_counts_by_month(dataset) == {JANUARY: 2, FEBRUARY: 1}
    assert load_months(landing, reopen_dataset(dataset), months) == [JANUARY]
    assert (
        row_counts_by_month(dataset),
        row_counts_by_month(dataset, REJECTED_TRIPS),
    ) == ({FEBRUARY: 1}, {})


def test_new_part_file_triggers_month_reload(landing, dataset):
    month_dir = Path(landing.folder.path) / trip_file_name(JANUARY)
    month_dir.mkdir(parents=True)
    for num_parts in (1, 2):
        pq.write_table(
            arrow_table([raw_trip(None)], TRIP_FILE_SCHEMA),
            month_dir / f"part-{num_parts}.parquet",
        )
        assert load_months(landing, dataset, [JANUARY]) == [JANUARY]
        assert row_counts_by_month(dataset) == {JANUARY: num_parts}


def test_same_size_file_is_reloaded_on_mtime_change_or_force(landing, dataset):
    part_file = Path(landing.folder.path) / trip_file_name(JANUARY) / "part-0.parquet"
    part_file.parent.mkdir(parents=True)

    def write_and_load(amount: float, mtime: int, force: bool = False) -> float:
        pq.write_table(
            arrow_table([raw_trip(None, total_amount=amount)], TRIP_FILE_SCHEMA),
            part_file,
        )
        os.utime(part_file, (mtime, mtime))
        load_months(landing, dataset, [JANUARY], force=force)
        return dataset.read(TRIPS).first().total_amount

    assert [
        write_and_load(10.0, 1),
        write_and_load(99.0, 2),
        write_and_load(55.0, 2),
        write_and_load(55.0, 2, True),
    ] == [10, 99, 99, 55]


def test_uncommitted_delivery_is_not_visible(landing):
    with stopped_before_commit():
        deliver_trips(landing, [raw_trip("2023-01-05")])
    assert landing.trip_files() == {}
    deliver_trips(landing, [raw_trip("2023-02-05")])
    assert list(landing.trip_files()) == [FEBRUARY]


def test_months_with_same_schema_share_one_scan(landing, dataset, monkeypatch):
    commits = []
    monkeypatch.setattr(dataset, "commit", lambda writes, marks: commits.append(writes))
    load_months(
        landing,
        dataset,
        deliver_trips(landing, map(raw_trip, ["2023-01-05", "2023-02-05"])),
    )
    assert physical_plan(commits[0][TRIPS].rows).count("ReadSchema") == 1


def test_schema_drift_is_resolved_by_column_name_without_changing_values(
    landing, dataset
):
    base_table = arrow_table([raw_trip(None)] * 4, TRIP_FILE_SCHEMA)
    drifted_columns = {
        name.upper(): base_table[name] for name in reversed(base_table.column_names)
    } | {
        "VENDORID": [2.0, 1.5, float("nan"), None],
        "PASSENGER_COUNT": ["3", "1", "1", "many"],
        "TPEP_PICKUP_DATETIME": [datetime(2023, 3, 12, 2, 30, tzinfo=UTC)] * 4,
        "extra": [True] * 4,
    }
    Path(landing.folder.path).mkdir()
    pq.write_table(
        pa.table(drifted_columns), f"{landing.folder.path}/{trip_file_name(JANUARY)}"
    )
    missing_vendor_table = base_table.drop_columns("vendorid")
    pq.write_table(
        missing_vendor_table, f"{landing.folder.path}/{trip_file_name(FEBRUARY)}"
    )

    load_months(landing, dataset, [JANUARY])
    loaded_df = dataset.read(TRIPS).select(
        "vendor_id", "passenger_count", "pickup_datetime"
    )
    assert collect_tuples(loaded_df) == [(2, 3.0, datetime(2023, 3, 12, 2, 30))]
    assert row_counts_by_month(dataset, REJECTED_TRIPS) == {JANUARY: 3}
    with pytest.raises(ValueError, match="vendorid"):
        load_months(landing, dataset, [FEBRUARY])


def test_malformed_zone_lines_are_stored_with_rejection_reason(
    spark, odd_dir, landing, dataset
):
    landing.deliver_zones(Exports(spark, odd_dir).table("zone_csv_lines"))
    zone_names = {row.zone for row in replace_zones(landing, dataset).collect()}
    assert zone_names == {"Alpha", 'Gamma "New", \\', "Beta", '"', " padded \\ ", None}
    reason_counts = dict(
        dataset.read(REJECTED_ZONE_LINES).groupBy("reason").count().collect()
    )
    assert reason_counts == {"bad_quoting": 3, "bad_field_count": 2, "bad_zone_id": 4}


def test_zone_reader_accepts_bom_and_crlf_but_requires_header(spark, tmp_path):
    file = tmp_path / "zones.csv"
    file.write_bytes(
        "\ufeffzone,the_geom,borough,LocationID\r\nÎle,,Bronx,7\r\n".encode()
    )
    assert collect_tuples(read_zone_file(spark, str(file)).accepted) == [
        (7, "Île", "Bronx", None, None)
    ]
    file.write_text("<html>not found</html>")
    with pytest.raises(ValueError, match="LocationID"):
        read_zone_file(spark, str(file))


def test_zone_reader_rejects_repeated_header(spark, tmp_path):
    header = "zone,the_geom,borough,LocationID"
    file = tmp_path / "zones.csv"
    file.write_text(f"{header}\nA,,Bronx,7\n{header}\n")
    assert collect_tuples(read_zone_file(spark, str(file)).rejected) == [
        (header, "bad_zone_id")
    ]


def test_monthly_refresh_resumes_after_interruption(spark, odd_dir, landing, dataset):
    exports = Exports(spark, odd_dir)
    for name in ("raw_trips", "reissued_trips"):
        landing.deliver_trips(exports.table(name))
    landing.deliver_zones(exports.table("zone_csv_lines"))
    with stopped_before_commit(after=2):
        monthly.refresh(landing, dataset, CALENDAR, "Manhattan")
    reopened_dataset = reopen_dataset(dataset)
    stats_df = monthly.refresh(landing, reopened_dataset, CALENDAR, "Manhattan")
    assert reopened_dataset.folders(TRIPS) == dataset.folders(TRIPS)
    assert_same_rows(stats_df, loading.monthly_refresh(spark, odd_dir))


def test_weeks_are_upserted_into_one_sorted_csv(spark, dataset):
    first_week, second_week = CALENDAR.weeks()[:2]
    trips = [
        raw_trip("2023-01-08 00:00", total_amount=18495110.72, passenger_count=1.7)
    ]
    weekly.update_weeks(create_trips_df(spark, trips * 2), dataset, [second_week])
    weekly.update_weeks(create_trips_df(spark, trips), dataset, [first_week])
    with stopped_before_commit():
        weekly.update_weeks(create_trips_df(spark, []), dataset, [second_week])
    assert read_summary_lines(reopen_dataset(dataset))[2].startswith("2023-01-08,2,")
    weekly.update_weeks(create_trips_df(spark, trips), dataset, [second_week])
    assert read_summary_lines(dataset) == [
        "period,num_trips,total_amount,trip_distance,passenger_count",
        "2023-01-01,0,0.00,0.00,0",
        "2023-01-08,1,18495110.72,1.00,1",
    ]


def test_fractions_are_summed_exactly_before_truncation(spark, dataset):
    trips = [
        raw_trip("2023-01-02 10:00", passenger_count=0.1, total_amount=0.0125)
    ] * 10
    summary_df = weekly.update_weeks(
        create_trips_df(spark, trips), dataset, CALENDAR.weeks()[:1]
    )
    assert collect_tuples(summary_df) == [("2023-01-01", 10, 0.12, 10.0, 1)]


def test_sum_is_null_on_bigint_overflow_and_zero_for_empty_week(spark, dataset):
    trips_df = create_trips_df(spark, [raw_trip("2023-01-02", passenger_count=1e30)])
    summary_df = weekly.update_weeks(trips_df, dataset, CALENDAR.weeks()[:2])
    assert_same_rows(
        summary_df.select("num_trips", "passenger_count"), [(1, None), (0, 0)]
    )


def test_only_changed_weeks_are_updated(spark, dataset):
    first_week, second_week = weeks = CALENDAR.weeks()[:2]
    stale_rows = [(week.isoformat(), 99, 0.0, 0.0, 0) for week in weeks]
    dataset.commit(
        weekly.build_summary_write(create_df(spark, stale_rows, weekly.SUMMARY_SCHEMA))
    )
    unchanged_trip, late_trip = (
        raw_trip(f"{week} 10:00", file_month=FEBRUARY) for week in weeks
    )
    old_df = create_trips_df(spark, [unchanged_trip])
    new_df = create_trips_df(spark, [unchanged_trip, late_trip])
    assert weekly.update_changed_weeks(old_df, new_df, dataset, weeks) == [second_week]
    counts_df = weekly.read_summary(dataset).select("period", "num_trips")
    assert_same_rows(
        counts_df, [(first_week.isoformat(), 99), (second_week.isoformat(), 1)]
    )


def test_duplicates_are_counted_across_many_files(spark, dataset):
    months = [
        f"{year}-{month:02d}" for year in range(2010, 2022) for month in range(1, 13)
    ]
    trips = [raw_trip(None, file_month=month) for month in months * 2]
    trips += [raw_trip(None, file_month=month, vendorid=2) for month in months[1::64]]
    deduplicated_df = deduplicate_trips(create_trips_df(spark, trips), dataset)
    columns = ["first_file_month", "num_copies", "num_files"]
    assert_same_rows(
        deduplicated_df.select(columns), [("2010-01", 288, 144), ("2010-02", 3, 3)]
    )


def test_union_of_clean_and_quarantined_trips_matches_input(spark, odd_dir, dataset):
    exports = Exports(spark, odd_dir)
    quarantine_invalid_trips(exports.trips(), exports.zones(), dataset)
    stored_df = dataset.read(CLEAN_TRIPS).unionByName(
        dataset.read(QUARANTINED_TRIPS).drop("verdict")
    )
    assert_same_rows(stored_df, exports.trips())
