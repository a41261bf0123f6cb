"""Query plans for routes, traffic flows and demand over time."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans import CALENDAR, new_dataset
from tripyard.reports import demand, routes
from tripyard.sources.exports import Exports
from tripyard.streaming.trips import (
    stream_busy_periods,
    stream_demand_windows,
    read_busy_spells,
    read_demand,
)


def borough_flow_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly trip counts and revenue between every pair of boroughs."""
    reader = Exports(spark, sf_dir)
    return routes.compute_borough_flows(reader.trips(), reader.zones(), CALENDAR)


def top_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten busiest routes per week and pickup borough."""
    reader = Exports(spark, sf_dir)
    return routes.get_busiest_routes(reader.trips(), reader.zones(), CALENDAR, count=10)


def airport_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily trip counts, revenue and card payment share per airport and direction."""
    reader = Exports(spark, sf_dir)
    return routes.compute_airport_traffic(reader.trips(), reader.zones(), CALENDAR)


def route_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles for each route."""
    return routes.compute_duration_percentiles(Exports(spark, sf_dir).trips())


def zone_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank zones by PageRank over the trip flow graph."""
    return routes.compute_zone_pagerank(Exports(spark, sf_dir).trips())


def zone_travel_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete the travel time matrix using shortest paths over observed routes."""
    return routes.compute_shortest_travel_times(Exports(spark, sf_dir).trips())


def zone_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group zones into service areas so that most trips start and end in the same area."""
    reader = Exports(spark, sf_dir)
    return routes.detect_service_areas(reader.trips(), reader.zones())


def zone_net_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute net vehicle flow (arrivals minus departures) per zone and hour."""
    return demand.net_flow(Exports(spark, sf_dir).trips(), CALENDAR)


def peak_concurrent_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing."""
    return demand.daily_peaks(Exports(spark, sf_dir).trips(), CALENDAR)


def demand_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hours in which a zone's demand far exceeded its hour-of-week baseline."""
    return demand.detect_spikes(Exports(spark, sf_dir).trips(), CALENDAR)


def zone_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return demand.cluster_hourly_profiles(Exports(spark, sf_dir).trips())


def stream_sliding_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed pickups per borough in one-hour windows that slide every 15 minutes."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "demand")
    stream_demand_windows(
        reader.trip_stream(), reader.zones(), dataset, CALENDAR
    ).awaitTermination()
    return read_demand(dataset)


def stream_zone_busy_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the trip stream into periods of continuous demand per zone."""
    dataset = new_dataset(spark, "spells")
    stream_busy_periods(
        Exports(spark, sf_dir).trip_stream(), dataset, CALENDAR
    ).awaitTermination()
    return read_busy_spells(dataset)
