"""Modularity-based community detection for weighted, undirected graphs.

Following the Louvain method (Blondel et al., 2008), nodes move to the community with the highest
modularity gain, and whole communities merge once no node move helps. Moves are applied in parallel
and can conflict, so a step is accepted only if modularity increases and is otherwise retried with
fewer moves; the single best move always succeeds. All sums use integer arithmetic, so the result
does not depend on partitioning.
"""

from collections.abc import Iterator
from decimal import Decimal
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import fits_broadcast, lookup_join
from tripyard.runtime import checkpoint, stage


class _CandidateMoves(NamedTuple):
    """The best move for each unit, which is either a node or a community.

    ``moves`` holds each ``unit`` with its ``degree``, current community (``own``), best target
    community (``goal``) and ``gain``. ``best`` is the unit with the largest positive gain, if any.
    When the units are nodes, ``score`` is the modularity times the squared total weight.
    """

    moves: DataFrame
    best: int | None
    score: Decimal

    def members(self, community: Column) -> DataFrame:
        return self.moves.select(
            F.col("unit").alias("node"), "degree", community.alias("own")
        )


def find_communities(edges: DataFrame, baseline_groups: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``community`` (smallest node ID) and the ``modularity``.

    ``edges`` is ``(source, target, weight)`` without self-loops; direction is ignored.
    ``baseline_groups`` is a known grouping ``(node, group)``, in which unlisted nodes form one
    group. The result has at least the baseline's modularity and is a local optimum: neither moving
    a node nor merging two communities improves it.
    """
    graph = _Graph(edges)
    result = graph.climb(
        graph.options(graph.nodes.withColumn("own", F.xxhash64("node")))
    )
    node_groups = graph.nodes.join(baseline_groups, "node", "left")
    baseline = graph.options(
        node_groups.select("node", "degree", F.xxhash64("group").alias("own"))
    )
    if result.score < baseline.score:
        result = graph.climb(baseline)
    members = result.members(F.col("own"))
    labels = members.groupBy("own").agg(F.min("node").alias("community"))
    modularity = F.lit(float(result.score / max(graph.total, 1) ** 2)).alias(
        "modularity"
    )
    return graph.join(members, labels, "own").select("node", "community", modularity)


class _Graph:
    def __init__(self, edges: DataFrame) -> None:
        arcs = checkpoint(
            edges.selectExpr(
                "stack(2, source, target, target, source) as (node, other)", "weight"
            )
        )
        self.nodes = stage(arcs.groupBy("node").agg(F.sum("weight").alias("degree")))
        # A zero-weight self-loop links each node to its own community, even if no edge does.
        self._arcs = stage(
            arcs.union(self.nodes.selectExpr("node", "node as other", "0 weight"))
        )
        self.total = self.nodes.agg(F.sum("degree")).first()[0] or 0
        widest_lookup = self.nodes.selectExpr(
            "*", "xxhash64(node) as own", "degree as volume"
        )
        self._small = fits_broadcast(widest_lookup)

    def join(self, df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
        """Join a lookup table that has at most one row per node."""
        return lookup_join(df, lookup, on, small=self._small)

    def climb(self, current: _CandidateMoves) -> _CandidateMoves:
        for seed in count():
            members = current.members(F.col("own"))
            merging = current.best is None
            candidates = (
                self.options(members, of_communities=True) if merging else current
            )
            if candidates.best is None:
                return current
            for move_filter in _move_filters(
                seed, everyone_first=not merging and seed > 1
            ):
                target = F.when(
                    (F.col("unit") == candidates.best) | move_filter, F.col("goal")
                )
                moved = candidates.members(target.otherwise(F.col("own")))
                if merging:
                    relabeled = self.join(
                        members, moved.selectExpr("node own", "own goal"), "own"
                    )
                    moved = relabeled.selectExpr("node", "degree", "goal as own")
                trial = self.options(moved)
                if trial.score > current.score:
                    current = trial
                    break

    def options(
        self, members: DataFrame, of_communities: bool = False
    ) -> _CandidateMoves:
        """Find the best move per node, or per community, in ``members (node, degree, own)``."""
        volumes = members.groupBy("own").agg(F.sum("degree").alias("volume"))
        with_volume = self.join(members, volumes, "own")
        neighbours = with_volume.selectExpr(
            "node as other", "own as community", "volume"
        )
        unit = (
            ("own as unit", "volume as degree")
            if of_communities
            else ("node as unit", "degree")
        )
        # A community keeps its internal edges when it merges, so they do not affect the gain.
        weight = "if(community = own, 0, weight)" if of_communities else "weight"
        other_volume = "volume - if(community = own, degree, 0)"
        moves = stage(
            self.join(self._arcs, neighbours, "other")
            .transform(self.join, with_volume.selectExpr("node", "own", *unit), "node")
            .groupBy("unit", "degree", "own", "community", "volume")
            .agg(F.expr(f"sum({weight}) as weight"))
            .withColumn(
                "pull",
                _to_decimal("weight") * self.total
                - _to_decimal("degree") * _to_decimal(other_volume),
            )
            .groupBy("unit", "degree", "own")
            .agg(
                F.expr("max(struct(pull, community = own, community)) as best"),
                F.expr("max(if(community = own, pull, null)) as hold"),
            )
            .selectExpr(
                "* except (best)", "best.community as goal", "best.pull - hold as gain"
            )
        )
        best, score = moves.agg(
            F.expr("max(if(gain > 0, struct(gain, unit), null)).unit"),
            F.sum(F.col("hold") - _to_decimal("degree") * _to_decimal("degree")),
        ).collect()[0]
        return _CandidateMoves(moves, best, score or Decimal())


def _to_decimal(expr: str) -> Column:
    return F.expr(f"cast({expr} as decimal(18))")


def _move_filters(seed: int, everyone_first: bool) -> Iterator[Column]:
    """Yield predicates that select progressively smaller samples of the moves.

    Singleton communities would just swap labels if all moved at once. Apart from the optional
    first predicate, a move must therefore go to a community that is lower in a random ordering.
    """
    if everyone_first:
        yield F.lit(True)
    to_lower_rank = F.xxhash64("goal", F.lit(seed)) < F.xxhash64("own", F.lit(seed))
    for attempt in count():
        yield to_lower_rank & (
            F.xxhash64("unit", F.lit(seed), F.lit(attempt)) % 4**attempt == 0
        )
