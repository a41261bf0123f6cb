"""Estimates from fixed-size summaries that can be merged across tasks and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import is_finite
from tripyard.functions.temporal import week_start
from tripyard.periods import DateRange
from tripyard.reports.routes import ROUTE_KEY, filter_trips_with_route

# A HyperLogLog sketch with 2**14 registers has a relative standard error of about 0.8%.
SKETCH_BITS = 14


def amount_quantiles(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the p50, p90 and p99 trip amounts per file month and zone.

    The relative rank error is at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "total_amount", [p / 100 for p in percentiles], accuracy
    )
    return (
        trips.filter(F.col("pickup_zone_id").isNotNull() & is_finite("total_amount"))
        .withColumnsRenamed(
            {"partition_date": "file_month", "pickup_zone_id": "zone_id"}
        )
        .groupBy("file_month", "zone_id")
        .agg(
            F.count("*").alias("num_trips"),
            *(
                quantiles[index].alias(f"p{p}_amount")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def daily_route_sketches(trips: DataFrame, dates: DateRange) -> DataFrame:
    """Return ``num_trips`` and a HyperLogLog ``sketch`` of distinct routes for each ``day``."""
    # Hashes are type-dependent, so cast to keep sketches of exported and loaded trips mergeable.
    route_hash = F.xxhash64(*(F.col(name).cast("bigint") for name in ROUTE_KEY))
    return (
        filter_trips_with_route(trips)
        .filter(dates.contains("pickup_datetime"))
        .groupBy(F.to_date("pickup_datetime").alias("day"))
        .agg(
            F.count("*").alias("num_trips"),
            F.hll_sketch_agg(route_hash, SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_routes(sketches: DataFrame, dates: DateRange) -> DataFrame:
    """Estimate daily, weekly and overall distinct routes by merging :func:`daily_route_sketches`."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "all": F.lit(dates.start),
    }
    grains = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.filter(dates.contains("day"))
        .select(F.explode(grains).alias("grain", "period_start"), "num_trips", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("num_trips").alias("num_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_routes"),
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips with a route.

    The counts are exact: one counter per route uses space independent of the number of trips and
    is smaller than a sketch of the same accuracy.
    """
    counts = (
        filter_trips_with_route(trips)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("approx_trips"))
    )
    return counts.withColumn(
        "total_trips", counts.select(F.sum("approx_trips")).scalar()
    ).filter(F.col("approx_trips") >= F.col("total_trips") * min_share)
