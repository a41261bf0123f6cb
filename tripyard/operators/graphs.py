"""PageRank and shortest paths for weighted graphs, computed with iterative joins.

Edges are integer rows ``(source, target, weight)``, at most one per ordered pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import fits_broadcast, lookup_join
from tripyard.runtime import checkpoint, spread, stage


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Return the weighted PageRank ``score`` of each ``node`` after ``iterations`` steps.

    The random walk starts from a uniform distribution. It teleports to a random node with
    probability ``1 - damping``, and always from a dangling node (one with no outgoing edges).
    """
    edges = checkpoint(edges)
    nodes = checkpoint(
        edges.selectExpr(
            "stack(2, source, bigint(weight), target, 0L) as (source, weight)"
        )
        .groupBy("source")
        .agg(F.sum("weight").alias("total"))
    )
    num_nodes = max(nodes.count(), 1)
    can_broadcast = fits_broadcast(nodes)
    # A zero-weight self-loop keeps nodes with no incoming edges in the result.
    transitions = checkpoint(
        lookup_join(edges, nodes, "source", small=can_broadcast)
        .selectExpr("source", "target", "weight / total as share")
        .union(nodes.selectExpr("source", "source as target", "0d as share"))
    )
    scores = nodes.select("source", F.lit(1 / num_nodes).alias("score"))
    for _ in range(iterations):
        contributions = checkpoint(
            lookup_join(transitions, scores, "source", small=can_broadcast)
            .groupBy(F.col("target").alias("source"))
            .agg((F.sum(F.col("score") * F.col("share")) * damping).alias("score"))
        )
        teleport_score = (
            1 - (contributions.agg(F.sum("score")).first()[0] or 0)
        ) / num_nodes
        scores = contributions.withColumn("score", F.col("score") + teleport_score)
    return scores.toDF("node", "score")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    ``hops`` is the fewest edges among the paths of that cost. Weights must be positive. Each
    iteration adds one edge to the paths improved by the previous iteration, until none improves.
    """
    edges = checkpoint(edges.filter("source != target"))
    next_edges = edges.selectExpr("source as target", "target as next", "weight")
    can_broadcast = fits_broadcast(next_edges)
    paths = edges.selectExpr("source", "target", "weight as cost", "1 as hops")
    frontier, hops = paths, 1
    while not frontier.isEmpty():
        hops += 1
        extended_paths = (
            lookup_join(spread(frontier), next_edges, "target", small=can_broadcast)
            .filter("source != next")
            .groupBy("source", F.col("next").alias("target"))
            .agg(F.expr("min(cost + weight) as cost"), F.lit(hops).alias("hops"))
        )
        paths = stage(
            paths.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min(F.struct("cost", "hops")).alias("best"))
            .select("source", "target", "best.*")
        )
        frontier = paths.filter(F.col("hops") == hops)
    return paths
