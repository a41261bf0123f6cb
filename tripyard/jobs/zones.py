"""Jobs that load the zones and publish zone statistics and the map layer as GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.geometry import is_valid_wkt, parse_wkt
from tripyard.operators.conform import ValidationResult
from tripyard.reports.zones import compute_borough_zone_stats, build_map_features
from tripyard.runtime import checkpoint
from tripyard.sinks.dataset import Dataset, Replace
from tripyard.sinks.geojson import build_feature_collections_write, publish_collection
from tripyard.sources.csv_files import read_csv_by_header
from tripyard.sources.geojson import read_features
from tripyard.sources.landing import Landing

ZONES = "zones"
REJECTED_ZONE_LINES = "rejected_zone_lines"
ZONE_FEATURES = "zone_features"
ZONE_STATS = "zone_stats"
ZONE_STATS_FEATURES = "zone_stats_features"
INVALID_GEOMETRIES = "unreadable_shapes"
MAP_LAYER = "map_layer"

# Required header columns in the source zones CSV.
_CSV_COLUMNS = ("LocationID", "zone", "borough", "the_geom")
_STATS_PROPERTIES_SCHEMA = "zone string, borough string, num_trips bigint"


def read_zone_file(spark: SparkSession, path: str) -> ValidationResult:
    """Read a zones CSV and split it into accepted rows and rejected lines."""
    lines = read_csv_by_header(spark, path, _CSV_COLUMNS, optional=["OBJECTID"])
    raw_id = F.col("LocationID")
    zone_id = F.when(raw_id.rlike(r"^[+-]?\d+\z"), raw_id.try_cast("bigint"))
    invalid_id_reason = F.when(raw_id.isNotNull() & zone_id.isNull(), "bad_zone_id")
    validated = lines.withColumn("reason", F.coalesce("reason", invalid_id_reason))
    return ValidationResult(
        validated.filter("reason is null").select(
            zone_id.alias("zone_id"),
            "zone",
            "borough",
            F.col("the_geom").alias("geometry"),
            F.col("OBJECTID").try_cast("bigint").alias("objectid"),
        ),
        validated.filter("reason is not null").select("line", "reason"),
    )


def replace_zones(landing: Landing, dataset: Dataset) -> DataFrame:
    """Overwrite the zones table from the latest CSV in the landing zone, and return the table."""
    zones, rejected = read_zone_file(dataset.spark, landing.zone_file().path)
    dataset.commit({ZONES: Replace(zones), REJECTED_ZONE_LINES: Replace(rejected)})
    return dataset.read(ZONES)


def publish_zone_features(zones: DataFrame, dataset: Dataset) -> DataFrame:
    """Write zones with valid WKT geometry as GeoJSON, then read back and return the features."""
    features = _validate_geometries(zones).accepted
    dataset.commit({ZONE_FEATURES: build_feature_collections_write(features)})
    properties_schema = features.drop("shape").schema.toNullable().toDDL()
    return read_features(
        dataset.spark, dataset.folders(ZONE_FEATURES), properties_schema
    )


def publish_zone_stats(
    trips: DataFrame, zones: DataFrame, dataset: Dataset, borough: str
) -> DataFrame:
    """Write a borough's trip counts per zone as a table and as GeoJSON, and return the table.

    Zones with invalid WKT stay in the table, but go to the rejects table instead of the GeoJSON.
    """
    stats = checkpoint(compute_borough_zone_stats(trips, zones, borough))
    features, rejected = _validate_geometries(stats)
    dataset.commit(
        {
            ZONE_STATS: Replace(stats),
            ZONE_STATS_FEATURES: build_feature_collections_write(features),
            INVALID_GEOMETRIES: Replace(rejected),
        }
    )
    return dataset.read(ZONE_STATS)


def publish_stats_file(dataset: Dataset, path: str) -> None:
    """Overwrite ``path`` with the stored statistics as a single GeoJSON FeatureCollection."""
    publish_collection(_validate_geometries(dataset.read(ZONE_STATS)).accepted, path)


def publish_map_layer(dataset: Dataset) -> DataFrame:
    """Write the GeoJSON map layer from the published statistics, and return its features."""
    stats = read_features(
        dataset.spark, dataset.folders(ZONE_STATS_FEATURES), _STATS_PROPERTIES_SCHEMA
    )
    dataset.commit(
        {
            MAP_LAYER: build_feature_collections_write(
                build_map_features(stats), "feature_id"
            )
        }
    )
    properties_schema = f"{_STATS_PROPERTIES_SCHEMA}, scaled_trips double"
    layer = read_features(
        dataset.spark, dataset.folders(MAP_LAYER), properties_schema, "feature_id"
    )
    return layer.withColumn("feature_id", F.col("feature_id").cast("bigint"))


def _validate_geometries(df: DataFrame) -> ValidationResult:
    is_valid = is_valid_wkt("geometry")
    return ValidationResult(
        df.filter(is_valid).withColumn("shape", parse_wkt("geometry")).drop("geometry"),
        df.filter(~is_valid).withColumn("reason", F.lit("unreadable_shape")),
    )
