"""Weekly trip reports. Weeks start on Sunday, and ``period`` is that date as ``YYYY-MM-DD``.

Trips are assigned to weeks by pickup time only. Filtering by file month would be cheaper, but
would drop late-arriving trips.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import finite_sum, round_two_decimals, truncate_to_long
from tripyard.functions.temporal import month_start, week_start
from tripyard.periods import DateRange, calendar_table, date_array, week_ranges
from tripyard.reports.zones import build_borough_lookup
from tripyard.schemas import TRIP_FIELDS

SUMMARY_SCHEMA = (
    "period string, num_trips bigint, total_amount double, trip_distance double, "
    "passenger_count bigint"
)
MEASURES = ("total_amount", "trip_distance", "passenger_count")


def filter_to_weeks(trips: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Filter to trips picked up in the weeks starting on the given Sundays, and add ``week``."""
    if any(week.isoweekday() != 7 for week in weeks):
        raise ValueError("Weeks must start on Sunday.")
    predicates = (
        date_range.contains("pickup_datetime") for date_range in week_ranges(weeks)
    )
    return trips.filter(reduce(operator.or_, predicates, F.lit(False))).withColumn(
        "week", week_start("pickup_datetime")
    )


def compute_weekly_totals(trips: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Compute totals for the given weeks, omitting empty weeks. Supports streaming DataFrames.

    Trips with a null ``vendor_id`` are included in the sums but not in ``num_trips``.
    """
    return (
        filter_to_weeks(trips, weeks)
        .groupBy("week")
        .agg(
            F.count("vendor_id").alias("num_trips"),
            *(finite_sum(m).alias(m) for m in MEASURES),
        )
        .select(
            F.col("week").cast("string").alias("period"),
            "num_trips",
            round_two_decimals("total_amount").alias("total_amount"),
            round_two_decimals("trip_distance").alias("trip_distance"),
            truncate_to_long("passenger_count").alias("passenger_count"),
        )
    )


def weekly_summary(trips: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Return one summary row per requested week, zero-filling weeks without trips."""
    periods = calendar_table(trips.sparkSession, sorted(set(weeks)), "week")
    totals = compute_weekly_totals(trips, weeks)
    joined = periods.selectExpr("string(week) as period").join(totals, "period", "left")
    measure_exprs = (
        f"if(num_trips is null, 0, {name}) as {name}" for name in totals.columns[1:]
    )
    return joined.selectExpr("period", *measure_exprs)


def compute_net_revenue(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Break down each week's reported amount into duplicates, charges, refunds and net revenue."""
    amount = F.col("total_amount")
    num_copies = F.col("count")
    amount_exprs = {
        "reported_amount": amount * num_copies,
        "repeated_amount": amount * (num_copies - 1),
        "charged_amount": F.when(amount > 0, amount),
        "refunded_amount": F.when(amount < 0, -amount),
        "net_amount": amount,
    }
    return (
        filter_to_weeks(trips, date_range.weeks())
        .groupBy("week", *TRIP_FIELDS)
        .count()
        .groupBy("week")
        .agg(
            F.sum(num_copies - 1).alias("num_repeats"),
            *(
                round_two_decimals(finite_sum(expr)).alias(name)
                for name, expr in amount_exprs.items()
            ),
        )
        .selectExpr("string(week) as period", "num_repeats", *amount_exprs)
    )


def compute_borough_subtotals(
    trips: DataFrame, zones: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute a cube of totals by week and pickup borough. ``level`` names the grouping set."""
    sums = {name: finite_sum(name) for name in ("total_amount", "trip_distance")}
    zone_totals = (
        filter_to_weeks(trips, date_range.weeks())
        .groupBy("week", F.col("pickup_zone_id").alias("zone_id"))
        .agg(
            F.count("vendor_id").alias("num_trips"),
            *(s.alias(name) for name, s in sums.items()),
        )
    )
    levels = F.lit(["week_borough", "week", "borough", "all"])
    return (
        zone_totals.join(build_borough_lookup(zones), "zone_id", "left")
        .cube("week", "borough")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("num_trips").alias("num_trips"),
            *(round_two_decimals(total).alias(name) for name, total in sums.items()),
        )
        .selectExpr("level", "string(week) as period", "borough", "num_trips", *sums)
    )


def compute_zone_trend(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute weekly pickups per zone with growth, 4-week moving average, running total and rank."""
    weeks = date_range.weeks()
    weekly_counts = (
        filter_to_weeks(trips.filter("pickup_zone_id is not null"), weeks)
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), "week")
        .count()
        .groupBy("zone_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "per_week"
            )
        )
        .withColumn("week", F.explode(date_array(weeks)))
        .withColumn("num_trips", F.zeroifnull(F.try_element_at("per_week", "week")))
    )
    zone_window = Window.partitionBy("zone_id").orderBy("week")
    rank_window = Window.partitionBy("week").orderBy(F.desc("num_trips"))
    return weekly_counts.select(
        "zone_id",
        F.col("week").cast("string").alias("period"),
        "num_trips",
        F.try_divide("num_trips", F.lag("num_trips").over(zone_window)).alias("growth"),
        F.avg("num_trips").over(zone_window.rowsBetween(-3, 0)).alias("avg_4_weeks"),
        F.sum("num_trips").over(zone_window).alias("running_trips"),
        F.rank().over(rank_window).cast("bigint").alias("week_rank"),
    )


def compute_calendar_coverage(
    trips: DataFrame, zones: DataFrame, date_range: DateRange
) -> DataFrame:
    """Count trips and active days per zone for each complete month and week, zero-filling gaps."""
    daily_counts = (
        trips.filter(date_range.contains("pickup_datetime"))
        .selectExpr("pickup_zone_id as zone_id", "date(pickup_datetime) as day")
        .groupBy("zone_id", "day")
        .count()
    )

    def explode_grains(months: Column, weeks: Column, output_col: str) -> Column:
        grains = F.create_map(F.lit("month"), months, F.lit("week"), weeks)
        return F.explode(grains).alias("grain", output_col)

    join_keys = ["grain", "period_start", "zone_id"]
    period_counts = (
        daily_counts.select(
            "*", explode_grains(month_start("day"), week_start("day"), "period_start")
        )
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("num_trips"), F.count("*").alias("days_with_trips"))
    )
    months = date_array(date_range.months())
    weeks = date_array(date_range.weeks())
    date_spine = (
        zones.filter("zone_id is not null")
        .select("zone_id")
        .distinct()
        .select("zone_id", explode_grains(months, weeks, "starts"))
        .withColumn("period_start", F.explode("starts"))
    )
    return date_spine.join(period_counts, join_keys, "left").selectExpr(
        "grain",
        "period_start",
        "if(grain = 'week', period_start + 7, add_months(period_start, 1)) as period_end",
        "zone_id",
        "coalesce(num_trips, 0) as num_trips",
        "coalesce(days_with_trips, 0) as days_with_trips",
    )
