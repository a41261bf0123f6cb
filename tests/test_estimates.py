"""Tests for sketches, samples, models and zone graphs against exact results and holdout trips."""

import math
from collections import Counter
from datetime import date
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.odd_exports import generate_trips
from tests.support import (
    assert_same_rows,
    collect_dicts,
    raw_trip,
    read_export,
    create_trips_df,
    collect_tuples,
)
from tripyard.jobs.trips import rebuild_route_sketches
from tripyard.models.anomalies import score_trips
from tripyard.models.durations import backtest_durations
from tripyard.models.fares import fit_tariffs
from tripyard.models.forecast import backtest_forecast
from tripyard.periods import DateRange
from tripyard.plans import CALENDAR, estimates, traffic
from tripyard.reports.estimates import distinct_routes

ROUTE_COLUMNS = ["pulocationid", "dolocationid"]
MARCH = date(2023, 3, 1)


def load_trips(folder) -> pd.DataFrame:
    trips = pd.read_parquet(f"{folder}/raw_trips.parquet")
    duration = trips.tpep_dropoff_datetime - trips.tpep_pickup_datetime
    return trips.assign(
        pickup=trips.tpep_pickup_datetime, seconds=duration.dt.total_seconds()
    )


def to_route_dict(series) -> dict[tuple[int, int], int]:
    return {(int(src), int(dst)): int(value) for (src, dst), value in series.items()}


def filter_metered_trips(trips: pd.DataFrame) -> pd.DataFrame:
    return trips.query("0 < trip_distance <= 100 and 0 < seconds <= 10800")


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, exports_dir):
    trips = load_trips(exports_dir)
    groups = trips[np.isfinite(trips.total_amount)].groupby(
        ["file_month", "pulocationid"]
    )
    rows = collect_tuples(estimates.approx_amount_quantiles(spark, exports_dir))
    assert len(rows) == len(groups.size())
    for month, zone, count, *quantiles in rows:
        amounts = np.sort(groups.get_group((month, zone)).total_amount)
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(amounts == amount) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_approx_distinct_routes_is_within_tolerance(spark, exports_dir):
    trips = (
        load_trips(exports_dir)
        .dropna(subset=ROUTE_COLUMNS)
        .query("'2023' <= pickup < '2023-04-01'")
    )
    rows = collect_tuples(estimates.approx_distinct_routes(spark, exports_dir))
    assert sum(count for _, _, count, _ in rows) == 3 * len(trips)
    for grain, start, count, estimate in rows:
        day_offset = (trips.pickup - pd.Timestamp(start)).dt.days
        period_trips = trips[
            (day_offset >= 0) & (day_offset < {"day": 1, "week": 7, "all": 90}[grain])
        ]
        assert count == len(period_trips)
        assert estimate == pytest.approx(
            len(period_trips.drop_duplicates(ROUTE_COLUMNS)), rel=0.05, abs=2
        )


def test_partial_sketch_rebuild_preserves_other_days(spark, dataset):
    trips = create_trips_df(
        spark, [raw_trip("2023-01-02 10:00"), raw_trip("2023-01-03 10:00")]
    )
    rebuild_route_sketches(trips, dataset, CALENDAR)
    new_route_trips = create_trips_df(
        spark, [raw_trip("2023-01-03 11:00", dolocationid=9)] * 2
    )
    sketches = rebuild_route_sketches(
        new_route_trips, dataset, DateRange(date(2023, 1, 3), date(2023, 1, 4))
    )
    assert ("all", CALENDAR.start, 3, 2) in collect_tuples(
        distinct_routes(sketches, CALENDAR)
    )


def test_frequent_routes(spark, exports_dir):
    counts = to_route_dict(load_trips(exports_dir).groupby(ROUTE_COLUMNS).size())
    total = sum(counts.values())
    expected = [
        (*route, n, total) for route, n in counts.items() if n >= 0.0015 * total
    ]
    assert_same_rows(estimates.approx_frequent_routes(spark, exports_dir), expected)


def test_stratified_sample_is_weighted_subset_covering_every_zone(spark, exports_dir):
    columns = [
        "pulocationid",
        "file_month",
        "tpep_pickup_datetime",
        "dolocationid",
        "total_amount",
    ]
    trips = list(map(itemgetter(*columns), read_export(exports_dir, "raw_trips")))
    sample = collect_tuples(estimates.sample_trips_by_zone(spark, exports_dir))
    assert Counter(repr(row[:-1]) for row in sample) <= Counter(map(repr, trips))
    zone_counts = Counter(trip[0] for trip in trips)
    assert Counter((row[0], row[-1]) for row in sample) == {
        (zone, count / min(count, 100)): min(count, 100)
        for zone, count in zone_counts.items()
    }
    for month, count in Counter(trip[1] for trip in trips).items():
        total_weight = sum(row[-1] for row in sample if row[1] == month)
        assert total_weight == pytest.approx(count, abs=0.05 * len(trips))


def test_fare_regression_matches_least_squares(spark, exports_dir):
    trips = filter_metered_trips(load_trips(exports_dir)).query(
        "0 < total_amount <= 500"
    )
    expected = []
    for rate_code, group in trips.groupby("ratecodeid"):
        if len(group) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group.trip_distance, group.seconds / 60]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix, group.total_amount
            )
            expected.append(
                (
                    rate_code,
                    len(group),
                    *coefficients.tolist(),
                    math.sqrt(rss / len(group)),
                )
            )
    assert_same_rows(estimates.fare_regression(spark, exports_dir), expected)


def test_fit_tariffs_skips_rate_codes_with_collinear_features(spark):
    def make_trip(minutes: int, rate_code: float, miles: float) -> dict:
        timestamps = "2023-01-01 10:00", f"2023-01-01 10:{minutes:02d}"
        return raw_trip(
            *timestamps,
            ratecodeid=rate_code,
            trip_distance=miles,
            total_amount=5.0 + minutes,
        )

    constant_speed_trips = [
        make_trip(minutes, 1.0, 0.3 * minutes) for minutes in range(1, 50)
    ]
    constant_distance_trips = [make_trip(minutes, 2.0, 0.7) for minutes in range(1, 50)]
    assert fit_tariffs(
        create_trips_df(spark, constant_speed_trips + constant_distance_trips)
    ).isEmpty()


def test_duration_model_outperforms_median_baseline_on_holdout(spark, exports_dir):
    trips = filter_metered_trips(load_trips(exports_dir))
    predictions = (
        estimates.trip_duration_model(spark, exports_dir).toArrow().to_pandas()
    )
    holdout_trips = trips.query("pickup >= '2023-03-01'")
    assert sorted(predictions.actual_seconds) == sorted(holdout_trips.seconds // 1)
    train_median = trips.query("pickup < '2023-03-01'").seconds.median()
    mae = (
        (predictions.predicted_seconds - predictions.actual_seconds)
        .abs()
        .mean(skipna=False)
    )
    assert mae <= 0.5 * (train_median - predictions.actual_seconds).abs().mean()
    assert (predictions.predicted_seconds > 0).all()


def test_duration_model_has_no_target_leakage(spark):
    holdout_trips = [
        raw_trip(
            "2023-03-05 10:00",
            dropoff,
            pulocationid=None,
            dolocationid=77,
            total_amount=amount,
        )
        for dropoff, amount in [("2023-03-05 10:05", 9.0), ("2023-03-05 12:00", 90.0)]
    ]
    train_trips = [raw_trip("2023-01-05 10:00", "2023-01-05 10:10")]
    predictions = collect_dicts(
        backtest_durations(create_trips_df(spark, train_trips + holdout_trips), MARCH)
    )
    assert [trip["predicted_seconds"] for trip in predictions] == pytest.approx(
        [600, 600]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, scale):
    trips = load_trips(data_dir / scale)
    counts = (
        trips.groupby(["pulocationid", trips.pickup.dt.floor("h")]).size().to_dict()
    )
    rows = collect_tuples(estimates.zone_demand_forecast(spark, str(data_dir / scale)))
    assert (
        len(rows)
        == 168 * trips.query("'2023' <= pickup < '2023-03-19'").pulocationid.nunique()
    )
    model_sse = baseline_sse = 0
    for zone, hour, actual, predicted in rows:
        assert actual == counts.get((zone, hour), 0) and predicted >= 0
        model_sse += (predicted - actual) ** 2
        baseline_sse += (
            counts.get((zone, hour - pd.Timedelta(weeks=1)), 0) - actual
        ) ** 2
    assert model_sse <= 0.75 * baseline_sse


def test_forecast_has_no_leakage_from_holdout_week(spark):
    history = generate_trips(200)
    holdout_spike = [
        raw_trip("2023-03-20 10:00", pulocationid=zone) for zone in (1, 55)
    ] * 50
    forecasts = (
        backtest_forecast(
            create_trips_df(spark, trips), CALENDAR.start, date(2023, 3, 19)
        )
        for trips in (history, history + holdout_spike)
    )
    assert_same_rows(*(forecast.drop("actual_trips") for forecast in forecasts))


def test_injected_meter_faults_have_highest_anomaly_scores(spark):
    def make_trip(
        vendor_id: int, miles: float = 3.0, minutes: int = 15, amount: float = 20.0
    ) -> dict:
        jitter = 1 + vendor_id % 9 / 50
        timestamps = "2023-01-05 10:00", f"2023-01-05 10:{int(minutes * jitter):02d}"
        readings = {"trip_distance": miles * jitter, "total_amount": amount * jitter}
        return raw_trip(*timestamps, vendorid=vendor_id, **readings)

    anomalies = [
        make_trip(-1, miles=12, minutes=20, amount=25),
        make_trip(-2, minutes=2),
        make_trip(-3, amount=75),
    ]
    refund_trip = make_trip(-4, amount=-20)
    null_trip = raw_trip(None, trip_distance=None, total_amount=None)
    trips = create_trips_df(
        spark, [*map(make_trip, range(200)), *anomalies, refund_trip, null_trip]
    )
    ranked_trips = collect_dicts(
        score_trips(trips).orderBy("anomaly_score", ascending=False)
    )
    causes = {row["vendor_id"]: row["main_cause"] for row in ranked_trips[:3]}
    assert causes == {-1: "distance", -2: "duration", -3: "amount"}
    assert ranked_trips[3]["anomaly_score"] < 3 < ranked_trips[2]["anomaly_score"]


def test_every_trip_has_finite_anomaly_score(spark, exports_dir):
    scores = (
        estimates.trip_anomaly_scores(spark, exports_dir)
        .toArrow()["anomaly_score"]
        .to_numpy()
    )
    assert len(scores) == len(load_trips(exports_dir)) and np.isfinite(scores).all()


def test_flow_rank(spark, exports_dir):
    counts = to_route_dict(load_trips(exports_dir).groupby(ROUTE_COLUMNS).size())
    expected = brute_force.page_rank(counts, 20)
    assert_same_rows(traffic.zone_flow_rank(spark, exports_dir), expected.items())


def test_travel_times(spark, exports_dir):
    trips = load_trips(exports_dir).query(
        "seconds >= 1 and pulocationid != dolocationid"
    )
    medians = to_route_dict(
        trips.groupby(ROUTE_COLUMNS).seconds.quantile(0.5, interpolation="lower")
    )
    expected = brute_force.shortest_paths(medians)
    assert_same_rows(traffic.zone_travel_times(spark, exports_dir), expected)


def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, exports_dir
):
    trips = load_trips(exports_dir).query("pulocationid != dolocationid")
    counts = to_route_dict(trips.groupby(ROUTE_COLUMNS).size())
    zones = sorted(
        read_export(exports_dir, "raw_zones"), key=lambda zone: -zone["objectid"]
    )
    boroughs = {zone["locationid"]: zone["borough"] for zone in zones}
    rows = collect_tuples(traffic.zone_communities(spark, exports_dir))
    labels, (modularity,) = {row[0]: row[1] for row in rows}, {row[2] for row in rows}
    assert labels.keys() == {zone for route in counts for zone in route}
    assert all(
        label <= zone and labels[label] == label for zone, label in labels.items()
    )
    assert modularity == pytest.approx(brute_force.modularity(counts, labels))
    assert modularity >= brute_force.modularity(counts, boroughs)
    assert brute_force.best_neighbor_modularity(counts, labels) <= modularity + 1e-9


def test_hourly_profile_clusters_converge_and_reduce_inertia(spark, data_dir):
    trips = load_trips(data_dir / "sf0.01")
    counts = pd.crosstab(trips.pulocationid, trips.pickup.dt.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    rows = collect_tuples(
        traffic.zone_profile_clusters(spark, str(data_dir / "sf0.01"))
    )
    assert {row[0]: row[1] for row in rows} == counts.sum(axis=1).to_dict()
    assert len({row[2] for row in rows}) == sum(row[0] == row[2] for row in rows) == 4
    assignments = [
        (profiles.loc[zone].values, cluster, distance)
        for zone, _, cluster, distance in rows
    ]
    brute_force.assert_clusters_converged(assignments, tolerance=0.001)
    assert (
        sum(row[3] ** 2 for row in rows)
        <= 0.7 * ((profiles - profiles.mean()) ** 2).values.sum()
    )
