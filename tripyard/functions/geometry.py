"""Column expressions for polygons represented as nested arrays.

A *shape* is ``struct<type, coordinates>``. Coordinates are nested as polygons, rings and ``[x, y]``
points. A single Polygon is stored as a one-element array of polygons.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName, as_column

_POLYGON_TYPE = "array<array<array<double>>>"
_NUMBER_PATTERN = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:e[+-]?+\d++)?+"


def _list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers match iteratively; greedy ones would overflow the stack on long rings.
    return rf"\((?:\s*+{item_pattern}\s*+(?:,(?!\s*+\))|(?=\))))++\)"


_RINGS_PATTERN = _list_pattern(
    _list_pattern(rf"{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}")
)
_WKT_PATTERN = rf"(?i)^\s*+(?:polygon\s*+{_RINGS_PATTERN}|multipolygon\s*+{_list_pattern(_RINGS_PATTERN)})\s*+\z"


def is_valid_wkt(wkt: ColumnOrName) -> Column:
    """Check for a well-formed, non-empty 2-D POLYGON or MULTIPOLYGON. Return false for null."""
    return F.coalesce(as_column(wkt).rlike(_WKT_PATTERN), F.lit(False))


def parse_wkt(wkt: ColumnOrName) -> Column:
    """Parse a WKT string into a shape, returning null for invalid input."""
    wkt = as_column(wkt)

    def parse_ring(ring: Column) -> Column:
        number_pattern = F.lit(f"(?i){_NUMBER_PATTERN}")
        return F.transform(
            F.split(ring, ","),
            lambda point: F.regexp_extract_all(point, number_pattern, 0),
        )

    def parse_polygon(polygon: Column) -> Column:
        return F.transform(F.split(polygon, r"\)\s*+,"), parse_ring)

    polygons = F.transform(F.split(wkt, r"\)\s*+\)\s*+,"), parse_polygon)
    is_multi = wkt.rlike(r"(?i)^\s*+multi")
    shape = F.struct(
        F.when(is_multi, "MultiPolygon").when(~is_multi, "Polygon").alias("type"),
        polygons.cast(f"array<{_POLYGON_TYPE}>").alias("coordinates"),
    )
    return F.when(is_valid_wkt(wkt), shape)


def to_geojson(shape: ColumnOrName) -> Column:
    """Convert a shape to GeoJSON. Coordinates are a variant because nesting depends on the type."""
    geom_type = as_column(shape)["type"]
    polygons = as_column(shape)["coordinates"]
    coordinates = F.when(geom_type == "Polygon", polygons[0].cast("variant")).otherwise(
        polygons.cast("variant")
    )
    return F.when(
        geom_type.isNotNull(),
        F.struct(geom_type.alias("type"), coordinates.alias("coordinates")),
    )


def from_geojson(geometry: ColumnOrName) -> Column:
    """Convert a GeoJSON Polygon or MultiPolygon to a shape, returning null for other types."""
    geom_type = as_column(geometry)["type"]
    coordinates = as_column(geometry)["coordinates"]
    polygons = F.when(
        geom_type == "Polygon", F.array(coordinates.try_cast(_POLYGON_TYPE))
    ).otherwise(coordinates.try_cast(f"array<{_POLYGON_TYPE}>"))
    shape = F.struct(geom_type.alias("type"), polygons.alias("coordinates"))
    return F.when(geom_type.isin("Polygon", "MultiPolygon"), shape)


def all_rings(shape: ColumnOrName) -> Column:
    """Return the exterior and interior rings of all polygons in a shape."""
    return F.flatten(as_column(shape)["coordinates"])


def all_points(shape: ColumnOrName) -> Column:
    """Return all points in a shape, including ring-closing points."""
    return F.flatten(all_rings(shape))


def bounds(shape: ColumnOrName) -> list[Column]:
    """Return the bounding box as ``min_x``, ``min_y``, ``max_x`` and ``max_y`` columns."""
    xs = F.transform(all_points(shape), lambda point: point[0])
    ys = F.transform(all_points(shape), lambda point: point[1])
    return [
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    ]


def planar_area(shape: ColumnOrName) -> Column:
    """Compute area in square coordinate units: each polygon's exterior ring minus its holes."""

    def compute_polygon_area(rings: Column) -> Column:
        return _total(
            F.transform(
                rings,
                lambda ring, i: F.when(i == 0, 1).otherwise(-1) * _ring_area(ring),
            )
        )

    return _total(F.transform(as_column(shape)["coordinates"], compute_polygon_area))


def _ring_area(ring: Column) -> Column:
    # Fan triangulation from the first point handles unclosed rings and keeps small areas precise.
    x0, y0 = ring[0][0], ring[0][1]

    def compute_cross_product(point: Column, index: Column) -> Column:
        prev_point = ring[F.greatest(index - 1, F.lit(0))]
        return (prev_point[0] - x0) * (point[1] - y0) - (point[0] - x0) * (
            prev_point[1] - y0
        )

    return F.abs(_total(F.transform(ring, compute_cross_product))) / 2


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
