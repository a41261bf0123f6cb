"""Median imputation of missing trip measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import is_finite
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import weighted_medians
from tripyard.runtime import checkpoint

# Maps each measure to the column that records the source of its value.
SOURCE_COLUMNS = {
    "trip_distance": "distance_source",
    "total_amount": "amount_source",
    "passenger_count": "passenger_source",
}
# Grouping keys for each median scope, in fallback order from most to least specific.
_SCOPES = {
    "route": ["pickup_zone_id", "dropoff_zone_id"],
    "zone": ["pickup_zone_id"],
    "all": [],
}


def impute_measures(trips: DataFrame) -> DataFrame:
    """Replace each null or non-finite measure with the exact median of the finite, positive values
    for its route, falling back to the pickup zone and then to all trips.

    Each measure's source column is set to ``reported``, ``route``, ``zone``, ``all`` or ``none``.
    """
    medians = checkpoint(_medians(trips))
    enriched_trips = trips
    for scope, keys in _SCOPES.items():
        scope_medians = medians.filter(F.col("scope") == scope).select(
            "scope", *keys, F.col("medians").alias(f"{scope}_medians")
        )
        enriched_trips = enriched_trips.withColumn("scope", F.lit(scope))
        enriched_trips = lookup_join(
            enriched_trips, scope_medians, ["scope", *keys], "left"
        )

    def get_candidates(measure: str) -> dict[str, Column]:
        reported = F.when(is_finite(measure), F.col(measure))
        return {"reported": reported} | {
            s: F.col(f"{s}_medians.{measure}") for s in _SCOPES
        }

    def get_source(measure: str) -> Column:
        labels = (
            F.when(value.isNotNull(), name)
            for name, value in get_candidates(measure).items()
        )
        return F.coalesce(*labels, F.lit("none"))

    values = {
        measure: F.coalesce(*get_candidates(measure).values())
        for measure in SOURCE_COLUMNS
    }
    sources = {
        column: get_source(measure) for measure, column in SOURCE_COLUMNS.items()
    }
    return enriched_trips.withColumns(values | sources).select(*trips.columns, *sources)


def _medians(trips: DataFrame) -> DataFrame:
    """Compute ``medians`` for every group in each ``scope`` from one set of value counts."""
    route_keys = _SCOPES["route"]
    value_counts = (
        trips.unpivot(route_keys, list(SOURCE_COLUMNS), "measure", "value")
        .filter(is_finite("value") & (F.col("value") > 0))
        .groupBy(*route_keys, "measure", "value")
        .count()
    )
    grouping_sets = (
        F.struct(
            F.lit(scope).alias("scope"),
            *(F.when(F.lit(key in keys), F.col(key)).alias(key) for key in route_keys),
        )
        for scope, keys in _SCOPES.items()
    )
    scope_counts = value_counts.select(
        F.inline(F.array(*grouping_sets)), "measure", "value", "count"
    )
    median_columns = (
        F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name)
        for name in SOURCE_COLUMNS
    )
    return (
        weighted_medians(
            scope_counts, ["scope", *route_keys, "measure"], "value", "count"
        )
        .groupBy("scope", *route_keys)
        .agg(F.struct(*median_columns).alias("medians"))
    )
