"""Filter trips to those with meter readings plausible enough for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.temporal import seconds_between

MAX_MILES = 100
MAX_SECONDS = 3 * 3600


def filter_metered_trips(trips: DataFrame) -> DataFrame:
    """Add ``seconds`` and keep trips whose distance and duration are positive and within limits."""
    miles = F.col("trip_distance")
    seconds = F.col("seconds")
    df = trips.withColumn(
        "seconds", seconds_between("pickup_datetime", "dropoff_datetime")
    )
    return df.filter((miles > 0) & (miles <= MAX_MILES)).filter(
        (seconds > 0) & (seconds <= MAX_SECONDS)
    )
