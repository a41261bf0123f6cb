"""Estimate each tariff's rates from the amounts paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import is_finite
from tripyard.models.metered import filter_metered_trips

MAX_AMOUNT = 500

# Miles and minutes are treated as collinear when 1 - correlation**2 is below this threshold.
_COLLINEAR = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Regress amount on miles and minutes for each rate code with a unique least-squares solution.

    The fit is solved from covariances, which Spark merges across tasks in a numerically stable way,
    so a single aggregation covers all tariffs regardless of data skew.
    """
    moments = (
        filter_metered_trips(trips)
        .filter(is_finite("rate_code_id"))
        .filter(f"total_amount > 0 and total_amount <= {MAX_AMOUNT}")
        .selectExpr(
            "rate_code_id",
            "trip_distance as x",
            "seconds / 60 as t",
            "total_amount as y",
        )
        .groupBy("rate_code_id")
        .agg(
            F.count("*").alias("num_trips"),
            F.expr("min(x) < max(x) and min(t) < max(t) as both_vary"),
            *(F.avg(name).alias(f"mean_{name}") for name in "xty"),
            *(
                F.covar_pop(*pair).alias(pair)
                for pair in ("xx", "xt", "tt", "xy", "ty", "yy")
            ),
        )
    )
    return (
        moments.withColumn("det", F.expr("xx * tt - xt * xt"))
        .filter(
            f"num_trips >= {int(min_trips)} and both_vary and det > {_COLLINEAR} * xx * tt"
        )
        .withColumn("per_mile", F.expr("(xy * tt - ty * xt) / det"))
        .withColumn("per_minute", F.expr("(ty * xx - xy * xt) / det"))
        .selectExpr(
            "rate_code_id",
            "num_trips",
            "mean_y - per_mile * mean_x - per_minute * mean_t as base_amount",
            "per_mile",
            "per_minute",
            "sqrt(greatest(yy - per_mile * xy - per_minute * ty, 0)) as rmse",
        )
    )
