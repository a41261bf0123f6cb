"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import fits_broadcast, lookup_join
from tripyard.runtime import checkpoint, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(source, target)`` with its ``component``.

    The label is one of the component's nodes. Each iteration merges every node into the node with
    the lowest hash within two hops, shrinking chains by a constant factor and stars in one step
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    Iteration stops when no edges remain. The result is staged in the shared directory.
    """
    leader_maps = []
    edges = stage(edges.select("source", "target"))
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(checkpoint(_elect_leaders(edges, seed=len(leader_maps))))
        edges = stage(_contract_edges(edges, leader_maps[-1]))

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        joined = lookup_join(leaders, labels.toDF("leader", "last"), "leader", "left")
        labels = stage(
            joined.select("node", F.coalesce("last", "leader").alias("leader"))
        )
    return labels.toDF("node", "component")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    def select_leaders(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            F.min_by("leader", rank("leader")).alias("leader")
        )

    arcs = edges.selectExpr(
        "stack(2, source, target, target, source) as (node, neighbour)"
    )
    candidate = F.when(rank("node") <= rank("neighbour"), arcs["node"]).otherwise(
        arcs["neighbour"]
    )
    one_hop = checkpoint(select_leaders(arcs.withColumn("leader", candidate)))
    return select_leaders(
        lookup_join(arcs, one_hop.toDF("neighbour", "leader"), "neighbour")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    can_broadcast = fits_broadcast(leaders)
    for end in ("source", "target"):
        edges = lookup_join(
            edges, leaders.toDF(end, f"{end}_leader"), end, small=can_broadcast
        )
    leader_cols = ("source_leader", "target_leader")
    return (
        edges.select(
            F.least(*leader_cols).alias("source"),
            F.greatest(*leader_cols).alias("target"),
        )
        .filter("source != target")
        .distinct()
    )
