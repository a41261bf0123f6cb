"""Write DataFrames with a geometry column as GeoJSON FeatureCollection files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.geometry import all_points, to_geojson
from tripyard.sinks.dataset import Replace
from tripyard.sinks.files import write_single_file

POINTS_PER_FILE = 250_000


def build_feature_collections_write(
    df: DataFrame, id_column: str | None = None, points_per_file: int = POINTS_PER_FILE
) -> Replace:
    """Build a write of one feature per row: ``shape`` as geometry, other columns as properties.

    A collection is one JSON document, which readers hold in memory. Each partition is therefore
    split into files of about ``points_per_file`` points. Empty input produces one empty collection.
    """
    features_df = df.select(
        F.spark_partition_id().alias("task"),
        F.coalesce(F.array_size(all_points("shape")), F.lit(1)).alias("points"),
        _build_feature(df, id_column).alias("feature"),
    )
    placeholder_df = df.sparkSession.sql("select 0 as task, 0 as points")
    window = (
        Window.partitionBy("task")
        .orderBy("points")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    point_offset = F.sum("points").over(window) - F.col("points")
    collections_df = (
        features_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("file", F.floor(point_offset / points_per_file))
        .groupBy("task", "file")
        .agg(F.collect_list("feature").alias("features"))
        .select(F.lit("FeatureCollection").alias("type"), "features")
    )
    return Replace(collections_df, file_format="geojson")


def publish_collection(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a single FeatureCollection of all rows, for use in map viewers."""
    feature_json = F.to_json(
        _build_feature(df, None), {"ignoreNullFields": "false"}
    ).alias("text")
    head = '{"type":"FeatureCollection","features":[\n'
    write_single_file(
        df.select(feature_json), ["text"], path, head, separator=",\n", tail="\n]}\n"
    )


def _build_feature(df: DataFrame, id_column: str | None) -> Column:
    property_columns = [name for name in df.columns if name not in ("shape", id_column)]
    return F.struct(
        F.lit("Feature").alias("type"),
        *([F.col(id_column).alias("id")] if id_column else []),
        F.struct(*property_columns).alias("properties"),
        to_geojson("shape").alias("geometry"),
    )
