"""Origin-destination reports. A *route* is an ordered pair of pickup and dropoff zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import finite_sum, round_two_decimals
from tripyard.functions.temporal import month_key, month_start, whole_seconds_between
from tripyard.operators.communities import find_communities
from tripyard.operators.graphs import page_rank, shortest_paths
from tripyard.operators.joins import fits_broadcast, lookup_join
from tripyard.operators.ordering import exact_percentiles, top_per_group
from tripyard.periods import DateRange
from tripyard.reports.weekly import filter_to_weeks
from tripyard.reports.zones import build_borough_lookup

ROUTE_KEY = ["pickup_zone_id", "dropoff_zone_id"]
CARD_PAYMENT_TYPE = 1


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff zone IDs."""
    return trips.filter("pickup_zone_id is not null and dropoff_zone_id is not null")


def compute_borough_flows(
    trips: DataFrame, zones: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute monthly trips and revenue per borough pair, with its share of the origin's trips."""
    boroughs = build_borough_lookup(zones)
    amount = finite_sum("total_amount")
    origin_window = Window.partitionBy("pickup_month", "pickup_borough")
    return (
        trips.filter(date_range.contains("pickup_datetime"))
        .groupBy(month_start("pickup_datetime").alias("month"), *ROUTE_KEY)
        .agg(F.count("*").alias("num_trips"), amount.alias("total_amount"))
        .join(
            boroughs.toDF("pickup_zone_id", "pickup_borough"), "pickup_zone_id", "left"
        )
        .join(
            boroughs.toDF("dropoff_zone_id", "dropoff_borough"),
            "dropoff_zone_id",
            "left",
        )
        .groupBy(
            month_key("month").alias("pickup_month"),
            "pickup_borough",
            "dropoff_borough",
        )
        .agg(
            F.sum("num_trips").alias("num_trips"),
            round_two_decimals(amount).alias("total_amount"),
        )
        .withColumn(
            "share_of_origin",
            F.col("num_trips") / F.sum("num_trips").over(origin_window),
        )
    )


def get_busiest_routes(
    trips: DataFrame, zones: DataFrame, date_range: DateRange, count: int
) -> DataFrame:
    """Return the top ``count`` routes by trip count for each week and pickup borough."""
    weekly_counts = (
        filter_to_weeks(filter_trips_with_route(trips), date_range.weeks())
        .groupBy("week", *ROUTE_KEY)
        .agg(F.count("*").alias("num_trips"))
        .join(
            build_borough_lookup(zones).toDF("pickup_zone_id", "borough"),
            "pickup_zone_id",
        )
        .filter("borough is not null")
    )
    order_by = [F.desc("num_trips"), *ROUTE_KEY]
    return top_per_group(
        weekly_counts, ["week", "borough"], order_by, count, "route_rank"
    ).selectExpr(
        "string(week) as period", "borough", "route_rank", *ROUTE_KEY, "num_trips"
    )


def compute_airport_traffic(
    trips: DataFrame, zones: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute daily trips, revenue and card share from and to zones with "Airport" in the name."""
    airport_zones = zones.filter(F.col("zone").contains("Airport"))
    airports = (
        airport_zones.select("zone_id")
        .distinct()
        .withColumn("airport", F.col("zone_id"))
    )
    can_broadcast = fits_broadcast(airports)
    enriched = trips.filter(date_range.contains("pickup_datetime"))
    for join_key, airport_col in zip(ROUTE_KEY, ("origin", "destination")):
        enriched = lookup_join(
            enriched,
            airports.toDF(join_key, airport_col),
            join_key,
            "left",
            can_broadcast,
        )
    return (
        enriched.filter("coalesce(origin, destination) is not null")
        .selectExpr(
            "stack(2, origin, 'from', destination, 'to') as (airport_zone_id, direction)",
            "to_date(pickup_datetime) as pickup_date",
            f"payment_type <=> {CARD_PAYMENT_TYPE} as by_card",
            "total_amount",
        )
        .filter("airport_zone_id is not null")
        .groupBy("airport_zone_id", "direction", "pickup_date")
        .agg(
            F.count("*").alias("num_trips"),
            round_two_decimals(finite_sum("total_amount")).alias("total_amount"),
            (F.count_if("by_card") / F.count("*")).alias("card_share"),
        )
    )


def compute_duration_percentiles(
    trips: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact duration percentiles per route in whole seconds, such as ``p90_seconds``."""
    seconds = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    durations = (
        filter_trips_with_route(trips)
        .withColumn("seconds", seconds)
        .filter("seconds > 0")
    )
    percentile_cols = {f"p{percent}_seconds": percent for percent in percents}
    percentiles = exact_percentiles(durations, ROUTE_KEY, "seconds", percentile_cols)
    return percentiles.withColumnRenamed("num_rows", "num_trips")


def compute_zone_pagerank(
    trips: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each zone's PageRank on the route graph, weighted by trip count."""
    return page_rank(_build_route_edges(trips), damping, iterations).toDF(
        "zone_id", "score"
    )


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting routes by median duration."""
    medians = compute_duration_percentiles(_filter_interzone_trips(trips), (50,))
    edges = medians.select(*ROUTE_KEY, "p50_seconds").toDF("source", "target", "weight")
    return shortest_paths(edges).toDF(
        "from_zone_id", "to_zone_id", "travel_seconds", "num_links"
    )


def detect_service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect zone communities with modularity at least as high as grouping by borough."""
    boroughs = build_borough_lookup(zones).toDF("node", "group")
    communities = find_communities(
        _build_route_edges(_filter_interzone_trips(trips)), boroughs
    )
    return communities.toDF("zone_id", "community_id", "modularity")


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter("pickup_zone_id != dropoff_zone_id")


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return (
        filter_trips_with_route(trips)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("source", "target", "weight")
    )
