"""Trip data quality checks: validation, duplicates, late arrivals, refunds and column profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import finite_sum, is_finite, round_two_decimals
from tripyard.functions.temporal import epoch_seconds, month_key, month_start
from tripyard.functions.text import quoted
from tripyard.operators.joins import lookup_join, split_by_keys
from tripyard.runtime import checkpoint
from tripyard.schemas import TRIP_FIELDS

# The struct field that stores each data type losslessly during column profiling.
_VALUE_FIELD_BY_TYPE = {
    "int": "whole",
    "bigint": "whole",
    "double": "real",
    "timestamp_ntz": "moment",
}
_VALUE_FIELD_TYPES = {"whole": "bigint", "real": "double", "moment": "timestamp_ntz"}


def validate_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first check each trip fails, or ``ok``."""
    known_zones = zones.selectExpr(
        "zone_id as pickup_zone_id", "true as is_known"
    ).distinct()
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    distance = F.col("trip_distance")
    amount = F.col("total_amount")
    has_valid_measures = (
        is_finite(distance) & is_finite(amount) & (distance >= 0) & (amount >= 0)
    )
    verdict = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff < pickup, "negative_duration")
        .when(month_key(pickup) != F.col("partition_date"), "outside_file_month")
        .when(F.isnull("is_known"), "unknown_zone")
        .when(has_valid_measures, "ok")
        .otherwise("bad_measure")
    )
    joined = lookup_join(trips, known_zones, "pickup_zone_id", "left")
    return joined.select(*trips.columns, verdict.alias("verdict"))


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, adding each trip's earliest file month, row count and file count."""
    return trips.groupBy(*TRIP_FIELDS).agg(
        F.min("partition_date").alias("first_file_month"),
        F.count("*").alias("num_copies"),
        F.count_distinct("partition_date").alias("num_files"),
    )


def summarize_arrival_months(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by file month and pickup month to show late or early arrivals."""
    file_month = F.col("file_month")
    pickup_month = F.col("pickup_month")
    timing = (
        F.when(pickup_month.isNull(), "unknown")
        .when(pickup_month == file_month, "on_time")
        .when(pickup_month < file_month, "late")
        .otherwise("early")
    )
    file_trip_count = F.sum("num_trips").over(Window.partitionBy("file_month"))
    return (
        trips.groupBy(
            F.col("partition_date").alias("file_month"),
            month_start("pickup_datetime").alias("month"),
        )
        .agg(
            F.count("*").alias("num_trips"),
            round_two_decimals(finite_sum("total_amount")).alias("total_amount"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
        .withColumn("pickup_month", month_key("month"))
        .select(
            "file_month",
            "pickup_month",
            timing.alias("timing"),
            "num_trips",
            (F.col("num_trips") / file_trip_count).alias("share_of_file"),
            "total_amount",
            "first_pickup",
            "last_pickup",
        )
    )


def refund_matches(trips: DataFrame) -> DataFrame:
    """Match refunds to charges with the same vendor, timestamps, zones and absolute amount.

    Rows with the same key are interchangeable, so counting both sides avoids a self-join. A Bloom
    filter on the refund keys drops nearly all unrelated charges before the shuffle.
    """
    amount = F.col("total_amount")
    key = [
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_zone_id",
        "dropoff_zone_id",
    ]
    payments = (
        trips.filter("pickup_datetime is not null and dropoff_datetime is not null")
        .filter(is_finite(amount) & (amount != 0))
        .withColumn("amount", F.abs(amount))
        .withColumn("key_hash", F.xxhash64(*key, "amount"))
    )
    candidates, _ = split_by_keys(
        payments, checkpoint(payments.filter(amount < 0).select("key_hash"))
    )
    return (
        candidates.groupBy(*key, "amount")
        .agg(
            F.count_if(amount > 0).alias("num_charges"),
            F.count_if(amount < 0).alias("num_refunds"),
        )
        .filter("num_refunds > 0")
        .withColumn("num_matched", F.least("num_charges", "num_refunds"))
        .withColumn("num_unmatched", F.col("num_refunds") - F.col("num_matched"))
    )


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Profile every other column per ``group_col``: nulls, non-finite values, cardinality, range.

    Cardinality is exact. All columns share one scan and one aggregation of value counts.
    Timestamps are profiled as epoch seconds.
    """
    columns = [
        (name, _VALUE_FIELD_BY_TYPE[data_type])
        for name, data_type in df.dtypes
        if name != group_col
    ]

    def build_struct_expr(name: str, value_field: str) -> str:
        field_exprs = (
            f"cast({quoted(name) if field == value_field else 'null'} as {data_type}) as {field}"
            for field, data_type in _VALUE_FIELD_TYPES.items()
        )
        return f"struct({', '.join(field_exprs)})"

    struct_exprs = ", ".join(build_struct_expr(*column) for column in columns)
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    column_names = F.lit([name for name, _ in columns])
    return (
        df.selectExpr(quoted(group_col), f"posexplode(array({struct_exprs}))")
        .groupBy(group_col, "pos", *(f"col.{field}" for field in _VALUE_FIELD_TYPES))
        .count()
        .withColumn(
            "value", F.coalesce("real", "whole", epoch_seconds("moment").cast("double"))
        )
        .groupBy(group_col, F.get(column_names, F.col("pos")).alias("column_name"))
        .agg(
            F.sum("count").alias("num_rows"),
            F.sum(F.when(value.isNull(), F.col("count")).otherwise(0)).alias(
                "num_null"
            ),
            F.sum(F.when(~is_finite(value), F.col("count")).otherwise(0)).alias(
                "num_not_finite"
            ),
            F.count(finite_value).alias("num_distinct"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
