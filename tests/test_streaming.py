"""Streaming results match batch results regardless of micro-batch splits or mid-batch failures."""

import random
from datetime import datetime

import pytest

from tests.odd_exports import POLLS, RAW_TRIPS, RESPONSES, request_body
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    raw_trip,
    reopen_dataset,
    stopped_before_commit,
    create_trips_df,
    write_export,
)
from tripyard.jobs.trips import TRIPS
from tripyard.jobs.weekly import read_summary
from tripyard.jobs.zones import ZONES
from tripyard.plans import CALENDAR, new_dataset, sql_text
from tripyard.sinks.dataset import Append, Dataset, Replace
from tripyard.sources.exports import Exports
from tripyard.streaming import launches, requests, trips
from tripyard.streaming.runner import SMALL_STATE_PARTITIONS, create_small_state_session

SHUFFLED_TRIPS = random.Random(5).sample(RAW_TRIPS, len(RAW_TRIPS))
MICRO_BATCHES = {
    "raw_trips": [SHUFFLED_TRIPS[part::3] for part in range(3)],
    "request_polls": [
        [row for row in POLLS if row[1] in ids] for ids in ([3], [4, 6], [8, 10])
    ],
    "api_responses": [RESPONSES[:4], RESPONSES[4:13], RESPONSES[13:]],
}


def stored(trips_df, zones_df) -> Dataset:
    source = new_dataset(trips_df.sparkSession, "taxi")
    source.commit({TRIPS: Replace(trips_df), ZONES: Replace(zones_df)})
    return source


# Plan name -> (source table, start function taking (incoming, static, dataset), result reader).
STREAMS = {
    "stream_weekly_rollup": (
        "raw_trips",
        lambda incoming, _, dataset: trips.stream_weekly_summary(
            incoming.trip_stream(), dataset, CALENDAR
        ),
        read_summary,
    ),
    "stream_zone_trip_stats": (
        "raw_trips",
        lambda incoming, static, dataset: trips.stream_zone_stats(
            incoming.trip_stream(), static.zones(), dataset
        ),
        trips.read_zone_stats,
    ),
    "stream_sliding_demand": (
        "raw_trips",
        lambda incoming, static, dataset: trips.stream_demand_windows(
            incoming.trip_stream(), static.zones(), dataset, CALENDAR
        ),
        trips.read_demand,
    ),
    "stream_zone_busy_spells": (
        "raw_trips",
        lambda incoming, _, dataset: trips.stream_busy_periods(
            incoming.trip_stream(), dataset, CALENDAR
        ),
        trips.read_busy_spells,
    ),
    "stream_dedup_requests": (
        "request_polls",
        lambda incoming, _, dataset: requests.queue_requests(
            incoming.stream("request_polls"), dataset
        ),
        requests.read_queue,
    ),
    "stream_serve_requests": (
        "request_polls",
        lambda incoming, static, dataset: requests.stream_answers(
            incoming.stream("request_polls"),
            stored(static.trips(), static.zones()),
            dataset,
        ),
        lambda dataset: requests.read_answers(dataset).drop("day_of_week"),
    ),
    "stream_payload_ingest": (
        "api_responses",
        lambda incoming, _, dataset: launches.ingest_launch_pages(
            incoming.stream("api_responses"), dataset
        ),
        launches.read_payloads,
    ),
}


class CrashAfterCommitDataset(Dataset):
    """Fails the job right after a commit, before Spark checkpoints the batch as complete."""

    def commit(self, *args) -> None:
        super().commit(*args)
        raise RuntimeError("stopped after the commit")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, dataset, tmp_path, name
):
    table, start_query, read_result = STREAMS[name]
    sources = Exports(spark, str(tmp_path / "arrivals")), Exports(spark, odd_dir)

    def run_stream(target: Dataset, batch_index: int | None = None) -> None:
        if batch_index is not None:
            write_export(
                sources[0].folder, table, MICRO_BATCHES[table][batch_index], batch_index
            )
        start_query(*sources, target).awaitTermination()

    run_stream(dataset, batch_index=0)
    with stopped_before_commit():
        run_stream(reopen_dataset(dataset), batch_index=1)
    with pytest.raises(Exception, match="stopped after the commit"):
        run_stream(CrashAfterCommitDataset(spark, dataset.root))
    run_stream(reopen_dataset(dataset), batch_index=2)
    assert_matches_sql(read_result(reopen_dataset(dataset)), sql_text(name), odd_dir)


def test_reissued_months_overwrite_their_partitions(spark, odd_dir, landing, dataset):
    exports = Exports(spark, odd_dir)
    landing.deliver_trips(exports.table("raw_trips").repartition(2))
    with stopped_before_commit(after=2):
        trips.stream_monthly_loads(
            landing, dataset, files_per_batch=4
        ).awaitTermination()
    trips.stream_monthly_loads(landing, reopen_dataset(dataset)).awaitTermination()
    assert_matches_sql(
        reopen_dataset(dataset).read(TRIPS), sql_text("stream_monthly_load"), odd_dir
    )

    landing.deliver_trips(exports.table("reissued_trips"))
    trips.stream_monthly_loads(landing, reopen_dataset(dataset)).awaitTermination()
    assert_matches_sql(
        reopen_dataset(dataset).read(TRIPS), sql_text("reload_trip_months"), odd_dir
    )

    landing.deliver_trips(exports.table("raw_trips").limit(0), ["2023-01"])
    trips.stream_monthly_loads(landing, reopen_dataset(dataset)).awaitTermination()
    assert (
        reopen_dataset(dataset)
        .read(TRIPS)
        .filter("partition_date = '2023-01'")
        .isEmpty()
    )


def test_small_state_session_limits_state_store_instances(spark, odd_dir, dataset):
    stream = Exports(create_small_state_session(spark), odd_dir).trip_stream()
    query = trips.stream_weekly_summary(stream, dataset, CALENDAR)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numStateStoreInstances
        == SMALL_STATE_PARTITIONS
    )


def test_failed_and_malformed_responses_are_quarantined(spark, odd_dir, dataset):
    responses = Exports(spark, odd_dir).stream("api_responses")
    launches.ingest_launch_pages(responses, dataset).awaitTermination()
    fault_counts = dataset.read(launches.QUARANTINED_RESPONSES).groupBy("fault").count()
    assert dict(fault_counts.collect()) == {
        "no_response": 1,
        "http_error": 2,
        "malformed_body": 4,
    }


def test_running_stream_picks_up_newly_loaded_months(spark, odd_dir, dataset, tmp_path):
    source = stored(
        create_trips_df(spark, [raw_trip("2023-01-03")]),
        Exports(spark, odd_dir).zones(),
    )

    def submit_request(poll_id: int) -> None:
        request = (
            f"{poll_id}.json",
            poll_id,
            datetime(2023, 4, 1),
            True,
            request_body(),
        )
        write_export(tmp_path / "drafts", "request_polls", [request])
        (tmp_path / "drafts/request_polls.parquet").rename(
            input_dir / f"{poll_id}.parquet"
        )

    (input_dir := tmp_path / "request_polls.parquet").mkdir()
    submit_request(1)
    polls = Exports(spark, str(tmp_path)).stream("request_polls")
    query = requests.stream_answers(polls, source, dataset, "100 milliseconds")
    try:
        query.processAllAvailable()
        (first_bucket,) = dataset.folders(requests.CURRENT_ANSWERS)
        reopen_dataset(source).commit(
            {TRIPS: Append(create_trips_df(spark, [raw_trip("2023-02-07")]))}
        )
        submit_request(2)
        query.processAllAvailable()
    finally:
        query.stop()
    answers = requests.read_answers(dataset).select("filename", "num_trips")
    assert_same_rows(answers, [("1.json", 1), ("2.json", 2)])
    assert first_bucket in dataset.folders(requests.CURRENT_ANSWERS)


def test_busy_period_moves_to_next_month_without_rewriting_older_partitions(
    spark, dataset, tmp_path
):
    dirs_per_run = []
    for part, pickup_times in enumerate(
        [["2023-01-05", "2023-02-28 23:50"], ["2023-03-01 00:10"]]
    ):
        write_export(tmp_path, "raw_trips", map(raw_trip, pickup_times), part)
        stream = Exports(spark, str(tmp_path)).trip_stream()
        trips.stream_busy_periods(stream, dataset, CALENDAR).awaitTermination()
        dirs_per_run.append(dataset.folders(trips.BUSY_SPELLS))
    assert dataset.partitions(trips.BUSY_SPELLS) == {"2023-01", "2023-03"}
    assert dirs_per_run[0][0] == dirs_per_run[1][0]
    assert_same_rows(trips.read_busy_spells(dataset).select("num_trips"), [(1,), (2,)])
