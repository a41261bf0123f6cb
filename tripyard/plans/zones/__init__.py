"""Query plans for zone statistics, geometries and maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.geometry import all_points, all_rings, bounds
from tripyard.jobs.zones import (
    publish_map_layer,
    publish_zone_features,
    publish_zone_stats,
    read_zone_file,
)
from tripyard.plans import MAP_BOROUGH, new_dataset, new_landing
from tripyard.reports import zones
from tripyard.sources.exports import Exports
from tripyard.streaming.runner import create_small_state_session
from tripyard.streaming.trips import stream_zone_stats, read_zone_stats


def zone_trip_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all trips per pickup zone in ``MAP_BOROUGH`` and publish the result as GeoJSON."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "map")
    return publish_zone_stats(reader.trips(), reader.zones(), dataset, MAP_BOROUGH)


def zone_map_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the zone statistics, then add feature ids and colour scale values."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "map")
    publish_zone_stats(reader.trips(), reader.zones(), dataset, MAP_BOROUGH)
    return publish_map_layer(dataset).selectExpr(
        "feature_id",
        "zone",
        "borough",
        "shape.type as geometry_type",
        "num_trips",
        "scaled_trips",
    )


def stream_zone_trip_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update per-zone trip statistics for all boroughs from the trip stream."""
    reader = Exports(spark, sf_dir)
    dataset = new_dataset(spark, "zones")
    trips = Exports(create_small_state_session(spark), sf_dir).trip_stream()
    stream_zone_stats(trips, reader.zones(), dataset).awaitTermination()
    return read_zone_stats(dataset)


def parse_zone_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each zone's WKT into coordinates, flagging geometries that fail to parse."""
    return zones.parse_zone_geometries(Exports(spark, sf_dir).zones())


def zone_geojson_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the zones as GeoJSON, then read the files back and summarize each feature."""
    raw_zones = (
        Exports(spark, sf_dir)
        .table("raw_zones")
        .withColumnRenamed("the_geom", "geometry")
    )
    return (
        publish_zone_features(raw_zones, new_dataset(spark, "zones"))
        .select(
            "*",
            F.col("shape.type").alias("geometry_type"),
            F.size(all_rings("shape")).alias("num_rings"),
            F.size(all_points("shape")).alias("num_points"),
            *bounds("shape"),
        )
        .drop("shape")
    )


def trips_with_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich trips with their pickup zone and borough, keeping trips with no matching zone."""
    reader = Exports(spark, sf_dir)
    columns = ["partition_date", "pickup_datetime", "pickup_zone_id", "total_amount"]
    enriched_trips = zones.with_pickup_zones(reader.trips(), reader.zones())
    return enriched_trips.select(*columns, "zone_objectid", "zone", "borough")


def zone_trip_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pickups per square kilometre for each zone."""
    reader = Exports(spark, sf_dir)
    return zones.compute_trip_density(reader.trips(), reader.zones())


def zone_join_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unmatched, duplicate and unused zone ids."""
    reader = Exports(spark, sf_dir)
    return zones.audit_zone_join(reader.trips(), reader.zones())


def zone_table_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the zone ids and number of trips affected by loading the new zones CSV."""
    reader = Exports(spark, sf_dir)
    landing = new_landing(spark)
    landing.deliver_zones(reader.table("zone_csv_lines"))
    new_zones = read_zone_file(spark, landing.zone_file().path).accepted
    return zones.diff_zone_tables(reader.zones(), new_zones, reader.trips())
