"""Predict trip duration from distance, pickup time and zones.

Log duration is modelled as a polynomial in log distance, plus an offset for the hour and for each
zone. Working in log space makes the offsets multiplicative ("rush hour takes a third longer") and
targets the median, which is robust to meter errors.
"""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripyard.functions.temporal import midnight, weekday_number
from tripyard.models.metered import MAX_SECONDS, filter_metered_trips
from tripyard.operators.joins import lookup_join
from tripyard.runtime import checkpoint

# Fallback prediction when the training set is empty.
DEFAULT_DURATION_SECONDS = 900

_DEGREE = 3
# Shrinkage priors: an offset estimated from this many trips gets half weight.
_PRIOR_TRIPS = {"hour": 10, "pickup": 100, "dropoff": 100}


@dataclass(frozen=True)
class DurationModel:
    """Polynomial coefficients, the fitted log-distance range and the offsets per factor level."""

    coefficients: list[float]
    fitted_range: tuple[float, float]
    offsets: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model from power sums per factor level, aggregated in a single pass."""
        power_sums = [
            _power_sum(x, y) for y in (0, 1) for x in range(_DEGREE * (2 - y) + 1)
        ]
        sums = checkpoint(
            _aggregate_by_factor(trips).groupBy("factor", "level").agg(*power_sums)
        )
        totals = sums.filter("factor = 0").agg(
            *(F.sum(c).alias(c) for c in sums.columns[2:])
        )
        coefficients, fitted_range = _fit_polynomial(totals.first())

        residual = F.col("x0y1") - sum(
            c * F.col(f"x{i}y0") for i, c in enumerate(coefficients)
        )
        prior = F.get(F.lit(list(_PRIOR_TRIPS.values())), F.col("factor"))
        offset = (residual / (F.col("x0y0") + prior)).alias("offset")
        return cls(coefficients, fitted_range, sums.select("factor", "level", offset))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``. Null and unseen zones get no offset."""
        x = _clamp(F.log("trip_distance"), *self.fitted_range)
        polynomial = sum(c * F.pow(x, i) for i, c in enumerate(self.coefficients))
        scored = trips.withColumn("log_seconds", polynomial)
        for factor, level in enumerate(_levels()):
            offsets = self.offsets.filter(F.col("factor") == factor).drop("factor")
            joined = lookup_join(
                scored.withColumn("level", level), offsets, "level", "left"
            )
            scored = joined.selectExpr(
                *trips.columns, "log_seconds + nvl(offset, 0) log_seconds"
            )
        seconds = _clamp(F.exp("log_seconds"), 1.0, MAX_SECONDS)
        return scored.select(*trips.columns, seconds.alias("predicted_seconds"))


def backtest_durations(trips: DataFrame, split_date: date) -> DataFrame:
    """Train on trips picked up before ``split_date`` and predict the remaining metered trips."""
    is_train = F.col("pickup_datetime") < midnight(split_date)
    test_trips = filter_metered_trips(trips.filter(~is_train)).select(
        "pickup_datetime",
        "pickup_zone_id",
        "dropoff_zone_id",
        "trip_distance",
        F.floor("seconds").alias("actual_seconds"),
    )
    return DurationModel.fit(trips.filter(is_train)).predict(test_trips)


def _fit_polynomial(totals: Row) -> tuple[list[float], tuple[float, float]]:
    """Return the least-squares coefficients and the log-distance range where the fit is valid."""
    if not totals.x0y0:
        return [math.log(DEFAULT_DURATION_SECONDS)], (0.0, 0.0)
    powers = range(_DEGREE + 1)
    gram = [[totals[f"x{i + j}y0"] for j in powers] for i in powers]
    coefficients, *_ = np.linalg.lstsq(gram, [totals[f"x{i}y1"] for i in powers])
    mean = totals.x1y0 / totals.x0y0
    half_width = 4 * math.sqrt(max(totals.x2y0 / totals.x0y0 - mean**2, 0))
    return coefficients.tolist(), (mean - half_width, mean + half_width)


def _aggregate_by_factor(trips: DataFrame) -> DataFrame:
    """Bin trips by log miles ``x`` and log seconds ``y`` within each factor level.

    A bin's ``weight`` is its approximate distinct trip count, so duplicate records count once.
    """
    points = filter_metered_trips(trips).select(
        F.log("trip_distance").alias("x"),
        F.log("seconds").alias("y"),
        F.xxhash64("pickup_datetime", "dropoff_datetime", "trip_distance").alias(
            "trip"
        ),
        F.array(*_levels()).alias("levels"),
    )
    return (
        points.select("*", F.posexplode("levels").alias("factor", "level"))
        .groupBy("factor", "level", F.floor(F.col("x") * 4), F.floor(F.col("y") * 4))
        .agg(
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.approx_count_distinct("trip", rsd=0.2).alias("weight"),
        )
    )


def _levels() -> list[Column]:
    """Return the level expression for each factor, in the order of ``_PRIOR_TRIPS``."""
    is_weekend = weekday_number("pickup_datetime").isin(0, 6)
    hour = F.hour("pickup_datetime") + F.when(is_weekend, 24).otherwise(0)
    return [
        c.cast("bigint")
        for c in (hour, F.col("pickup_zone_id"), F.col("dropoff_zone_id"))
    ]


def _power_sum(x_power: int, y_power: int) -> Column:
    return F.expr(
        f"sum(weight{' * x' * x_power}{' * y' * y_power}) as x{x_power}y{y_power}"
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
