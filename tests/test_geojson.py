"""Tests that GeoJSON output is valid and the map layer matches the zone statistics."""

import json
from pathlib import Path

from tests.odd_exports import TRIANGLE_WKT, TWO_PART_WKT
from tests.support import assert_same_rows, create_df, collect_tuples
from tripyard.functions.geometry import parse_wkt
from tripyard.jobs import zones as jobs
from tripyard.plans import zones
from tripyard.sinks.geojson import build_feature_collections_write
from tripyard.sources.exports import Exports
from tripyard.sources.geojson import read_features


def read_feature_collections(dataset, table: str) -> list[dict]:
    (folder,) = dataset.folders(table)
    collections = [
        json.loads(file.read_text("utf-8")) for file in Path(folder).glob("part-*")
    ]
    assert {collection["type"] for collection in collections} == {"FeatureCollection"}
    return collections


def create_shapes_df(spark, rows):
    wkt_df = create_df(spark, rows, "name string, wkt string")
    return wkt_df.select("name", parse_wkt("wkt").alias("shape"))


def test_write_nests_coordinates_by_geometry_type_and_preserves_null_properties(
    spark, dataset
):
    dataset.commit(
        {
            "t": build_feature_collections_write(
                create_shapes_df(spark, [(None, TRIANGLE_WKT), ("b", TWO_PART_WKT)])
            )
        }
    )
    features = [
        f
        for collection in read_feature_collections(dataset, "t")
        for f in collection["features"]
    ]
    geometries = {
        feature["properties"]["name"]: feature["geometry"] for feature in features
    }
    ring = [[0, 0], [1, 0], [0, 1], [0, 0]]
    assert geometries[None] == {"type": "Polygon", "coordinates": [ring]}
    assert geometries["b"]["coordinates"][1] == [[[-3, 0], [-2, 0], [-3, 1]]]


def test_write_splits_features_across_files(spark, dataset):
    features = create_shapes_df(
        spark, [(str(n), TRIANGLE_WKT) for n in range(50)] + [("none", None)]
    )
    dataset.commit({"t": build_feature_collections_write(features, points_per_file=20)})
    assert (
        max(
            len(collection["features"])
            for collection in read_feature_collections(dataset, "t")
        )
        <= 6
    )
    assert_same_rows(
        read_features(spark, dataset.folders("t"), "name string"), features
    )


def test_large_polygon_is_parsed_without_truncation(spark):
    wkt = f"POLYGON (({', '.join(f'{n} {-n}.5' for n in range(100_000))}))"
    ring_df = create_shapes_df(spark, [("long", wkt)]).selectExpr(
        "shape.coordinates[0][0] as ring"
    )
    assert collect_tuples(ring_df.selectExpr("size(ring)", "ring[99999]")) == [
        (100_000, [99_999, -99_999.5])
    ]


def test_invalid_geometries_are_rejected_and_unmatched_borough_yields_empty_layer(
    spark, odd_dir, dataset
):
    reader = Exports(spark, odd_dir)
    jobs.publish_zone_stats(reader.trips(), reader.zones(), dataset, "Manhattan")
    assert collect_tuples(
        dataset.read(jobs.INVALID_GEOMETRIES).select("zone", "num_trips")
    ) == [("Cut", 3)]
    jobs.publish_zone_stats(reader.trips(), reader.zones(), dataset, "x' or 'a' = 'a")
    assert jobs.publish_map_layer(dataset).isEmpty()
    assert [
        c["features"] for c in read_feature_collections(dataset, jobs.MAP_LAYER)
    ] == [[]]


def test_map_layer_adds_sequential_ids_and_normalized_counts_to_valid_geometries(
    spark, exports_dir
):
    stats_df = zones.zone_trip_stats(spark, exports_dir)
    valid_df = stats_df.withColumn("geometry", parse_wkt("geometry")["type"]).dropna(
        subset="geometry"
    )
    counts = [row[3] for row in collect_tuples(valid_df)]
    min_count, max_count = min(counts), max(counts)
    expected = [
        (*row, (row[3] - min_count) / (max_count - min_count))
        for row in collect_tuples(valid_df)
    ]
    layer_rows = collect_tuples(zones.zone_map_layer(spark, exports_dir))
    assert_same_rows([row[1:] for row in layer_rows], expected)
    assert sorted(row[0] for row in layer_rows) == list(range(len(expected)))
    assert_same_rows(zones.zone_map_layer(spark, exports_dir), layer_rows)
