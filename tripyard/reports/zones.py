"""Zone-level trip statistics and data quality checks for the zones table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.geometry import (
    all_points,
    all_rings,
    is_valid_wkt,
    parse_wkt,
    planar_area,
)
from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import count_copies
from tripyard.operators.ordering import number_rows

# Kilometres per degree of longitude and latitude around New York City.
KM_PER_DEGREE = (84.3, 111.2)


def build_borough_lookup(zones: DataFrame) -> DataFrame:
    """Return one ``borough`` per ``zone_id``, taken from the row with the lowest ``objectid``."""
    return (
        zones.filter("zone_id is not null")
        .groupBy("zone_id")
        .agg(F.min(F.struct("objectid", "borough"))["borough"].alias("borough"))
    )


def count_pickups_per_zone(trips: DataFrame) -> DataFrame:
    """Return ``num_trips`` and ``last_pickup`` for each pickup ``zone_id``."""
    return trips.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        F.count("*").alias("num_trips"), F.max("pickup_datetime").alias("last_pickup")
    )


def aggregate_pickups_by_geometry(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`count_pickups_per_zone` by zone name, borough and geometry.

    Every zone row with a borough and a geometry gets the full count for its ID, so duplicate rows
    multiply the count, and IDs that share a name and a geometry are summed.
    """
    return (
        zones.filter("borough is not null and geometry is not null")
        .join(pickups, "zone_id")
        .groupBy("zone", "borough", "geometry")
        .agg(
            F.sum("num_trips").alias("num_trips"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )


def compute_borough_zone_stats(
    trips: DataFrame, zones: DataFrame, borough: str
) -> DataFrame:
    """Return all-time trip counts per pickup zone in the given borough."""
    borough_zones = zones.filter(F.col("borough") == borough)
    return aggregate_pickups_by_geometry(
        count_pickups_per_zone(trips), borough_zones
    ).drop("last_pickup")


def build_map_features(features: DataFrame) -> DataFrame:
    """Add a stable, zero-based ``feature_id`` and ``scaled_trips``, min-max scaled to [0, 1]."""
    order_by = ["borough", "zone", "num_trips", "shape_hash"]
    numbered = number_rows(
        features.withColumn("shape_hash", F.xxhash64("shape")), [], order_by
    )
    count_range = numbered.selectExpr(
        "struct(min(num_trips) as low, max(num_trips) as high)"
    ).scalar()
    return numbered.withColumn("extent", count_range).selectExpr(
        "position - 1 as feature_id",
        *features.columns,
        "try_divide(num_trips - extent.low, extent.high - extent.low) as scaled_trips",
    )


def with_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join trips to zones on pickup zone ID. Duplicate zone IDs yield one row per match."""
    zone_lookup = zones.selectExpr(
        "zone_id as pickup_zone_id", "objectid as zone_objectid", "zone", "borough"
    )
    return lookup_join(trips, zone_lookup, "pickup_zone_id", "left")


def parse_zone_geometries(zones: DataFrame) -> DataFrame:
    """Parse zone WKT into coordinates and element counts. ``status`` flags missing or invalid WKT."""
    shape = F.col("shape")
    status = (
        F.when(F.isnull("geometry"), "missing")
        .when(shape.isNull(), "rejected")
        .otherwise("ok")
    )
    return zones.withColumn("shape", parse_wkt("geometry")).select(
        "objectid",
        status.alias("status"),
        shape["type"].alias("geometry_type"),
        shape["coordinates"].alias("coordinates"),
        F.array_size(shape["coordinates"]).alias("num_polygons"),
        F.array_size(all_rings(shape)).alias("num_rings"),
        F.array_size(all_points(shape)).alias("num_points"),
    )


def compute_trip_density(
    trips: DataFrame,
    zones: DataFrame,
    km_per_degree: tuple[float, float] = KM_PER_DEGREE,
) -> DataFrame:
    """Compute pickups per square kilometre over each zone ID's distinct geometries.

    Normalizing by area keeps zone size from skewing the map.
    """
    km_x, km_y = km_per_degree
    areas = (
        zones.filter(F.col("zone_id").isNotNull() & is_valid_wkt("geometry"))
        .select("zone_id", "geometry")
        .distinct()
        .groupBy("zone_id")
        .agg(
            (F.sum(planar_area(parse_wkt("geometry"))) * (km_x * km_y)).alias(
                "area_km2"
            )
        )
    )
    return areas.join(count_pickups_per_zone(trips), "zone_id", "left").selectExpr(
        "zone_id",
        "area_km2",
        "coalesce(num_trips, 0) as num_trips",
        "if(area_km2 > 0, coalesce(num_trips, 0) / area_km2, null) as trips_per_km2",
    )


def audit_zone_join(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Report for each zone ID whether joining to the zones table would drop or duplicate trips."""
    trip_counts = (
        trips.selectExpr(
            "posexplode(array(pickup_zone_id, dropoff_zone_id)) as (side, zone_id)"
        )
        .groupBy("zone_id")
        .agg(
            F.expr("count_if(side = 0) num_pickups"),
            F.expr("count_if(side = 1) num_dropoffs"),
        )
    )
    zone_counts = (
        zones.filter("zone_id is not null")
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("num_zone_rows"),
            F.count_distinct("borough").alias("num_boroughs"),
        )
    )
    count_cols = ["num_pickups", "num_dropoffs", "num_zone_rows", "num_boroughs"]
    num_pickups, num_dropoffs, num_zone_rows = map(F.col, count_cols[:3])
    status = (
        F.when(num_zone_rows == 0, "unknown")
        .when(num_zone_rows > 1, "repeated")
        .when(num_pickups + num_dropoffs == 0, "unused")
        .otherwise("ok")
    )
    return (
        trip_counts.join(zone_counts, "zone_id", "full")
        .fillna(0, count_cols)
        .withColumn("status", status)
        .withColumn(
            "extra_pickups", num_pickups * F.greatest(num_zone_rows - 1, F.lit(0))
        )
    )


def diff_zone_tables(
    old_zones: DataFrame, new_zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return the zone IDs added, removed or changed in ``new_zones``, with their pickup counts."""
    old_zones, new_zones = (
        zones.filter("zone_id is not null").select(
            "zone_id", "zone", "borough", "geometry"
        )
        for zones in (old_zones, new_zones)
    )
    changed_zones = (
        count_copies(old_zones, new_zones)
        .groupBy("zone_id")
        .agg(
            F.sum("old_copies").alias("old_rows"),
            F.sum("new_copies").alias("new_rows"),
            F.expr("bool_or(old_copies = 0 or new_copies = 0) as differs"),
        )
        .filter("differs")
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return changed_zones.join(count_pickups_per_zone(trips), "zone_id", "left").select(
        "zone_id",
        change_type.alias("change"),
        "old_rows",
        "new_rows",
        F.zeroifnull("num_trips").alias("num_trips"),
    )
