"""Anomaly scores for trips whose metrics are inconsistent, even if each passes rule-based checks.

Three metrics are compared with a peer group on a log scale: distance with trips on the same route,
duration with trips of similar distance, and amount with trips of similar distance and the same
rate code. Baselines use medians and quartiles so that the anomalies themselves do not skew them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import is_finite
from tripyard.functions.temporal import whole_seconds_between
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import exact_percentiles
from tripyard.runtime import checkpoint

MIN_PEERS = 12

# Metrics are bucketed in 2 percent steps. "Similar distance" means the same band of 5 buckets.
_BUCKETS_PER_LOG = 50
_BUCKETS_PER_BAND = 5
# Lower bound on a baseline's spread, in buckets.
_MIN_SPREAD = 5
_QUARTILES = {"low": 25, "middle": 50, "high": 75}
_CHECKS = {
    "distance": "xxhash64(pickup_zone_id, 'to', dropoff_zone_id)",
    "duration": f"xxhash64(distance div {_BUCKETS_PER_BAND})",
    "amount": f"xxhash64(distance div {_BUCKETS_PER_BAND}, 'at', rate_code_id)",
}


def score_trips(trips: DataFrame) -> DataFrame:
    """Add a robust z-score per metric, the combined ``anomaly_score`` and its ``main_cause``.

    Peer groups with fewer than ``MIN_PEERS`` trips fall back to the global baseline. A missing
    metric has a null z-score and does not contribute. Refunds are scored by their absolute amount.
    """
    seconds = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    bucketed = trips.withColumns(
        {
            "distance": _log_bucket(F.col("trip_distance") * 10),
            "duration": _log_bucket(seconds / 10),
            "amount": _log_bucket(F.abs("total_amount")),
        }
    )
    baselines = checkpoint(_compute_peer_baselines(bucketed))
    global_stats = {
        row.check: row for row in baselines.filter("peers is null").collect()
    }

    scored = bucketed
    for index, (metric, key_expr) in enumerate(_CHECKS.items()):
        stats = baselines.filter(f"check = {index} and num_rows >= {MIN_PEERS}")
        scored = lookup_join(
            scored.withColumn("peers", F.expr(key_expr)), stats, "peers", "left"
        )
        median, spread = (
            F.coalesce(
                name,
                F.lit(global_stats[index][name] if index in global_stats else None),
            )
            for name in ("middle", "spread")
        )
        scored = scored.withColumn(f"{metric}_z", (F.col(metric) - median) / spread)
        scored = scored.drop(*baselines.columns)

    z_scores = [f"{metric}_z" for metric in _CHECKS]
    causes = ", ".join(
        f"named_struct('z', abs({m}_z), 'cause', '{m}')" for m in _CHECKS
    )
    return scored.selectExpr(
        *trips.columns,
        *z_scores,
        f"sqrt({' + '.join(f'coalesce({z} * {z}, 0)' for z in z_scores)}) as anomaly_score",
        f"if(anomaly_score > 0, greatest({causes}).cause, null) as main_cause",
    )


def _log_bucket(value: Column) -> Column:
    """Map a value to an integer log-scale bucket, preserving its sign."""
    bucket = F.signum(value) * F.rint(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG)
    return F.when(is_finite(value), bucket.cast("int"))


def _compute_peer_baselines(bucketed: DataFrame) -> DataFrame:
    """Compute each check's median and spread per peer group, and globally (null ``peers``)."""
    structs = ", ".join(
        f"struct({key_expr} as peers, {metric} as grade)"
        for metric, key_expr in _CHECKS.items()
    )
    histogram = (
        bucketed.selectExpr(f"posexplode(array({structs})) as (check, cell)")
        .groupBy("check", "cell.peers", "cell.grade")
        .count()
        .filter("grade is not null")
        .withColumn("peers", F.explode(F.array("peers", F.lit(None))))
    )
    quartiles = exact_percentiles(
        histogram, ["check", "peers"], "grade", _QUARTILES, "count"
    )
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    spread = f"greatest((high - low) / 1.349d, {_MIN_SPREAD}) as spread"
    return quartiles.selectExpr("check", "peers", "num_rows", "middle", spread)
