"""K-means clustering that is deterministic regardless of how the input is partitioned.

Multiple runs share each pass over the data. Only their centroids, an array of shape
(runs, clusters, dimensions), are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import array_literal, evaluate_once

_TOLERANCE = 1e-4


def k_means(points: DataFrame, k: int, num_runs: int = 8) -> DataFrame:
    """Add the ``cluster`` of each row's ``vector`` and its ``distance`` to that cluster's mean.

    Each run initializes its centroids with k-means++ over all rows and iterates until convergence;
    the lowest-cost run is selected. Every step runs an aggregation, so checkpoint ``points`` first.
    Fewer than ``k`` clusters are returned only if there are fewer than ``k`` distinct vectors.
    """
    vectors = points.select("vector")
    centroids = _init_centroids(vectors, k, num_runs)
    if centroids is None:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    converged_runs = []
    while len(centroids):
        means, costs = _update_centroids(vectors, centroids)
        is_converged = (
            np.linalg.norm(means - centroids, axis=2).max(axis=1) <= _TOLERANCE
        )
        converged_runs += zip(
            costs[is_converged], centroids[is_converged], means[is_converged]
        )
        centroids = means[~is_converged]
    _, centroids, means = min(converged_runs, key=lambda run: run[0])
    squared_distance = _squared_distances(array_literal(means.tolist()))[
        F.col("cluster")
    ]
    assigned = _assign_clusters(points, centroids[None])
    return assigned.select(
        *points.columns, "cluster", F.sqrt(squared_distance).alias("distance")
    )


def _squared_distances(centroids: Column) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("vector", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(centroids, squared_distance_to)


def _assign_clusters(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each row once per run, with its nearest ``cluster`` and squared distance (``gap``)."""
    return (
        df.select(
            "*",
            F.posexplode(array_literal(centroids.tolist())).alias("attempt", "centres"),
        )
        .withColumn("gaps", evaluate_once(_squared_distances(F.col("centres"))))
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("cluster", F.expr("int(array_position(gaps, gap)) - 1"))
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's mean and each run's cost. Empty clusters are reinitialized to the point
    farthest from its assigned centroid."""
    assigned = _assign_clusters(vectors, centroids)
    cluster_stats = (
        assigned.select("attempt", "cluster", "gap", F.posexplode("vector"))
        .groupBy("attempt", "cluster", "pos")
        .agg(F.avg("col"), F.sum("gap"))
    )
    means = np.full(centroids.shape, np.nan)
    costs = np.zeros(centroids.shape[:2])
    for run, cluster, dim, mean, cost in cluster_stats.collect():
        means[run, cluster, dim], costs[run, cluster] = mean, cost
    is_empty = np.isnan(means[..., 0])
    if is_empty.any():
        means[is_empty] = _top_scoring_vectors(assigned, F.col("gap"))[
            is_empty.nonzero()[0]
        ]
    # Round away floating-point differences caused by the summation order across tasks.
    return means.round(12), costs.sum(axis=1).astype(np.float32)


def _init_centroids(vectors: DataFrame, k: int, num_runs: int) -> np.ndarray | None:
    """Initialize centroids with k-means++. Taking the maximum of squared distance divided by an
    exponential variate samples points in proportion to their squared distance."""
    df = vectors.selectExpr(
        "*", f"explode(sequence(0, {num_runs - 1})) as attempt", "1 as gap"
    )
    centroids = []
    for step in range(k):
        hash_bits = F.shiftrightunsigned(
            F.xxhash64("vector", "attempt", F.lit(step)), 32
        )
        variate = -F.log((hash_bits + 0.5) / 2.0**32)
        sampled = _top_scoring_vectors(df.filter("gap > 0"), F.col("gap") / variate)
        if len(sampled) < num_runs:
            break
        centroids.append(sampled)
        df = _assign_clusters(vectors, np.stack(centroids, axis=1))
    return np.stack(centroids, axis=1) if centroids else None


def _top_scoring_vectors(df: DataFrame, score: Column) -> np.ndarray:
    """Return the highest-scoring vector for each run."""
    top_vectors = df.groupBy("attempt").agg(F.max(F.struct(score, "vector"))["vector"])
    return np.array([vector for _, vector in sorted(top_vectors.collect())])
