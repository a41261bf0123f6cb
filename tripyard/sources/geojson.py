"""Read GeoJSON FeatureCollection files into DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.geometry import from_geojson
from tripyard.sinks.formats import FORMATS


def read_features(
    spark: SparkSession,
    paths: str | list[str],
    properties_ddl: str,
    id_column: str | None = None,
) -> DataFrame:
    """Read one row per feature, with the columns in ``properties_ddl`` and a ``shape`` geometry.

    If ``id_column`` is given, the feature ID is added as a string column with that name.
    """
    geometry_ddl = "struct<type string, coordinates variant>"
    feature_ddl = f"struct<id string, properties struct<{properties_ddl}>, geometry {geometry_ddl}>"
    reader = FORMATS["geojson"].reader(spark, f"features array<{feature_ddl}>")
    features_df = reader.load(paths).select(F.inline("features"))
    return features_df.select(
        *([F.col("id").alias(id_column)] if id_column else []),
        "properties.*",
        from_geojson("geometry").alias("shape"),
    )
