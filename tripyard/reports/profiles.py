"""Trip count profiles by hour of day and weekday, for one or more boroughs and date ranges.

A *slot* is the index of one of a profile's 168 cells, computed as ``hour * 7 + weekday``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.temporal import (
    HOURS_PER_WEEK,
    WEEKDAYS,
    weekday_name,
    weekday_number,
)
from tripyard.operators.joins import fits_broadcast, lookup_join
from tripyard.periods import DateRange
from tripyard.runtime import checkpoint


def borough_profiles(
    trips: DataFrame, zones: DataFrame, boroughs: Sequence[str], dates: DateRange
) -> DataFrame:
    """Compute each borough's profile over a date range, omitting hours without trips."""
    counts = _count_by_borough(
        trips.filter(dates.contains("pickup_datetime")), zones, boroughs
    )
    return counts.select(
        "borough", *_profile_columns(F.col("slot"), F.col("num_trips"))
    )


def weekday_pivot(profiles: DataFrame) -> DataFrame:
    """Pivot profiles for the hourly chart: one row per borough and hour, one column per weekday."""
    weekday = F.col("day_of_week_num")
    num_trips = F.col("num_trips")
    return profiles.groupBy("borough", "hour_of_day").agg(
        *(
            F.sum(F.when(weekday == index, num_trips).otherwise(0)).alias(name.lower())
            for index, name in enumerate(WEEKDAYS)
        )
    )


def stack_offsets(profiles: DataFrame) -> DataFrame:
    """Compute each weekday segment's start and end offsets in a borough's stacked hourly bars."""
    stack_window = Window.partitionBy("borough", "hour_of_day").orderBy(
        "day_of_week_num"
    )
    running_total = F.sum("num_trips").over(stack_window)
    return profiles.drop("day_of_week").withColumns(
        {"stack_start": running_total - F.col("num_trips"), "stack_end": running_total}
    )


def answer_requests(
    requests: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add a ``profile`` array with the trip count per slot to each request.

    ``requests`` has ``borough``, ``start_date`` and ``end_date``, and is evaluated several times.
    A single scan counts trips per day over the range spanning all requests. Each profile is then
    the cumulative total at its end date minus that at its start date, which takes two lookups
    regardless of the range length.
    """
    min_date, max_date, boroughs = requests.agg(
        F.min("start_date"), F.max("end_date"), F.collect_set("borough")
    ).collect()[0]
    if not boroughs:
        return requests.withColumn(
            "profile", F.array_repeat(F.lit(0).cast("bigint"), 0)
        )
    trips_in_range = trips.filter(
        DateRange(min_date, max_date).contains("pickup_datetime")
    )
    trips_with_day = trips_in_range.withColumn("day", F.to_date("pickup_datetime"))
    daily_counts = _count_by_borough(trips_with_day, zones, boroughs, "day")

    boundaries = requests.select(
        "borough", F.explode(F.array("start_date", "end_date")).alias("day")
    )
    cumulative_totals = checkpoint(
        _cumulative_profiles(boundaries.distinct(), daily_counts)
    )
    results = requests
    can_broadcast = fits_broadcast(cumulative_totals)
    for bound in ("start_date", "end_date"):
        totals_at_bound = cumulative_totals.toDF("borough", bound, f"before_{bound}")
        results = lookup_join(
            results, totals_at_bound, ["borough", bound], small=can_broadcast
        )
    profile = F.zip_with(
        "before_end_date",
        "before_start_date",
        lambda end, start: F.greatest(end - start, F.lit(0)),
    )
    return results.select(*requests.columns, profile.alias("profile"))


def profile_cells() -> Column:
    """Convert the ``profile`` column to an array of structs, one per cell with trips."""
    cells = F.transform(
        "profile", lambda count, slot: F.struct(*_profile_columns(slot, count))
    )
    return F.filter(cells, lambda cell: cell["num_trips"] > 0)


def profile_rows(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each ``profile`` into one row per hour and weekday with trips."""
    cells = results.select(*keys, F.posexplode("profile").alias("slot", "num_trips"))
    columns = _profile_columns(F.col("slot"), F.col("num_trips"))
    return cells.filter("num_trips > 0").select(*keys, *columns)


def changed_cells(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per hour and weekday where ``profile`` differs from ``old_profile``."""
    cells = results.select(*keys, F.posexplode(F.arrays_zip("old_profile", "profile")))
    hour, weekday, *_ = _profile_columns(F.col("pos"), F.col("col"))
    return cells.filter("col.old_profile != col.profile").select(
        *keys,
        hour,
        weekday,
        F.expr("col.old_profile old_trips"),
        F.expr("col.profile new_trips"),
    )


def _count_by_borough(
    trips: DataFrame, zones: DataFrame, boroughs: Sequence[str], *keys: str
) -> DataFrame:
    """Count trips by borough, ``keys`` and slot.

    A trip counts toward every borough that lists its zone id, once per zone row with that id.
    """
    requested_borough = F.when(F.col("borough").isin(list(boroughs)), F.col("borough"))
    zone_weights = (
        zones.groupBy(F.col("zone_id").alias("pickup_zone_id"))
        .agg(
            F.count("*").alias("weight"),
            F.collect_set(requested_borough).alias("boroughs"),
        )
        .withColumn("borough", F.explode("boroughs"))
    )
    return (
        trips.groupBy("pickup_zone_id", *keys, _slot())
        .count()
        .join(zone_weights, "pickup_zone_id")
        .groupBy("borough", *keys, "slot")
        .agg(F.expr("sum(count * weight) as num_trips"))
    )


def _cumulative_profiles(boundaries: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Compute the cumulative profile of trips before each ``(borough, day)`` in ``boundaries``."""
    boundary_slots = boundaries.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    prior_days_window = (
        Window.partitionBy("borough", "slot")
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        boundary_slots.unionByName(daily_counts, allowMissingColumns=True)
        .withColumn("total", F.zeroifnull(F.sum("num_trips").over(prior_days_window)))
        .filter("num_trips is null")
        .groupBy("borough", "day")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "total")))["total"])
    )


def _slot() -> Column:
    return (F.hour("pickup_datetime") * 7 + weekday_number("pickup_datetime")).alias(
        "slot"
    )


def _profile_columns(slot: Column, num_trips: Column) -> list[Column]:
    return [
        F.floor(slot / 7).alias("hour_of_day"),
        (slot % 7).cast("bigint").alias("day_of_week_num"),
        weekday_name(slot % 7).alias("day_of_week"),
        num_trips.alias("num_trips"),
    ]
