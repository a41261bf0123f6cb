"""Plans for sketches, samples and models of trip data."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.trips import rebuild_route_sketches
from tripyard.models.anomalies import score_trips
from tripyard.models.durations import backtest_durations
from tripyard.models.fares import fit_tariffs
from tripyard.models.forecast import backtest_forecast
from tripyard.operators.sampling import stratified_sample
from tripyard.plans import CALENDAR, new_dataset
from tripyard.reports import estimates
from tripyard.schemas import STORED_TO_SOURCE_NAMES
from tripyard.sources.exports import Exports


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip amounts per month and zone."""
    return estimates.amount_quantiles(Exports(spark, sf_dir).trips())


def approx_distinct_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily route sketches and estimate daily, weekly and overall distinct route counts."""
    sketches_df = rebuild_route_sketches(
        Exports(spark, sf_dir).trips(), new_dataset(spark, "routes"), CALENDAR
    )
    return estimates.distinct_routes(sketches_df, CALENDAR)


def approx_frequent_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the routes that account for a significant share of all trips (heavy hitters)."""
    return estimates.frequent_routes(Exports(spark, sf_dir).trips())


def sample_trips_by_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample up to 100 trips per zone, with weights, so low-volume zones also appear in charts."""
    columns = ["file_month", "tpep_pickup_datetime", "dolocationid", "total_amount"]
    raw_trips_df = Exports(spark, sf_dir).table("raw_trips")
    trips_df = raw_trips_df.selectExpr("pulocationid as zone_id", *columns)
    return stratified_sample(trips_df, "zone_id", size=100)


def fare_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each tariff's base fare and its per-mile and per-minute rates."""
    return fit_tariffs(Exports(spark, sf_dir).trips())


def trip_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the duration model on the last reporting month, training on earlier trips."""
    predictions_df = backtest_durations(
        Exports(spark, sf_dir).trips(), CALENDAR.months()[-1]
    )
    return predictions_df.withColumnsRenamed(STORED_TO_SOURCE_NAMES)


def zone_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast hourly demand for the last complete reporting week, alongside the actuals."""
    return backtest_forecast(
        Exports(spark, sf_dir).trips(), CALENDAR.start, CALENDAR.weeks()[-1]
    )


def trip_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each trip by how inconsistent its route, distance, duration and amount are."""
    return score_trips(Exports(spark, sf_dir).trips())
