"""Set similarity join using MinHash LSH (Broder, 1997), with exact Jaccard verification of edges.

Sets that collide in a band, directly or transitively, form a *cluster*. Every similar pair that
collides ends up connected, without materializing the candidate pairs:

1. Prune sets that have too many elements unique to them to reach the threshold. This shrinks the
   hot buckets caused by a passage that many texts quote.
2. Compare every set with its cluster's most central set. This resolves groups of near duplicates.
3. Compare only the outliers (sets not similar to the centre) with the sets they collide with, one
   pair of pages at a time.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import concat_ranges, mix64
from tripyard.llm.forest import EDGE_SCHEMA, UnionFind
from tripyard.operators.components import connected_components
from tripyard.operators.joins import lookup_join, split_by_keys
from tripyard.operators.ordering import first_per_group
from tripyard.runtime import checkpoint, stage

PAGE_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class Banding:
    """LSH parameters: a signature has ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = 0.999, max_hashes: int = 64
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_odds(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    def collision_odds(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def sign(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of band hashes per set.

        ``elements`` holds the concatenated element hashes of all sets. Sets must be non-empty.
        """
        starts = np.cumsum(sizes) - sizes
        high_bits = (elements >> np.uint64(32)).astype(np.uint32)
        seeds = mix64(mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)))
        hashes = np.tile(seeds[: self.bands, None], len(sizes))
        for hash_idx, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            band = hash_idx // self.rows
            hashes[band] = mix64(
                hashes[band] + np.minimum.reduceat(high_bits * multiplier, starts)
            )
        return hashes.T.view(np.int64)


def find_candidate_ids(signatures: DataFrame) -> DataFrame:
    """Given ``(id, bands)`` rows, return the distinct ids that share a band with another id."""
    entries = signatures.select("id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.expr("min(id) != max(id) as mixed"))
    shared_bands = checkpoint(buckets.filter("mixed").select("band"))
    candidates = checkpoint(split_by_keys(entries, shared_bands)[0])
    return (
        lookup_join(candidates, shared_bands, "band", small=False)
        .select("id")
        .distinct()
    )


def find_similarity_edges(
    sets: DataFrame, threshold: float, page_elements: int = PAGE_ELEMENTS
) -> DataFrame:
    """Return ``(source, target)`` edges with a Jaccard similarity of at least ``threshold``.

    ``sets`` must contain distinct ``(id, bands, elements)`` rows with the same number of bands.
    Any two similar sets that share a band end up in the same connected component, and
    ``page_elements`` does not affect the components.
    """
    sets = stage(_prune_candidates(stage(sets), threshold))
    entries = sets.select("id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    buckets = checkpoint(buckets.filter("size > 1"))
    collisions = checkpoint(lookup_join(entries, buckets, "band", small=False))
    bucket_edges = (
        collisions.filter("id != first")
        .selectExpr("id as source", "first as target")
        .distinct()
    )
    members = stage(
        collisions.groupBy("id")
        .agg(F.sum("size").alias("company"))
        .join(connected_components(bucket_edges).toDF("id", "cluster"), "id")
        .join(sets, "id")
    )
    centres = first_per_group(
        members, ["cluster"], [F.desc("company"), "private", "id"]
    )
    centres = checkpoint(
        centres.selectExpr("cluster", "id as centre", "elements as central")
    )
    intersection_size = F.size(F.array_intersect("elements", "central"))
    jaccard = intersection_size / (
        F.size("elements") + F.size("central") - intersection_size
    )
    compared = stage(
        lookup_join(members, centres, "cluster", small=False).select(
            "cluster",
            "id",
            "centre",
            "bands",
            "elements",
            (jaccard >= threshold).alias("close"),
        )
    )
    centre_edges = compared.filter("close and id != centre").selectExpr(
        "id source", "centre target"
    )
    outlier_edges = (
        assign_page_pairs(compared, page_elements)
        .groupBy("whole", "group", "low", "high")
        .applyInArrow(
            lambda page_pair: _link_outliers(page_pair, threshold), EDGE_SCHEMA
        )
    )
    return centre_edges.unionByName(outlier_edges)


def assign_page_pairs(sets: DataFrame, page_elements: int) -> DataFrame:
    """Replicate each ``(cluster, id, bands, elements, close)`` row for every page pair it is in.

    Each outlier page is paired with every page in its ``group``, so a task holds two pages, ``low``
    and ``high``. A group is either a ``whole`` cluster or one of its buckets, whichever replicates
    less data: grouping by bucket repeats a dense cluster in every band, while grouping by cluster
    creates unnecessary page pairs for a long chain.
    """

    def explode_groups(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "group", F.expr("explode(if(whole, array(cluster), bands))")
        )

    groups = checkpoint(
        explode_groups(sets.withColumn("whole", F.explode(F.lit([True, False]))))
        .withColumn("fill", F.size("elements") / page_elements)
        .groupBy("cluster", "whole", "group")
        .agg(
            F.expr("sum(if(close, 0, fill)) as outer_fill"),
            F.expr("sum(if(close, fill, 0)) as inner_fill"),
            F.count("*").alias("members"),
        )
        .filter("outer_fill > 0 and members > 1")
        .withColumns(
            {"outer_pages": F.ceil("outer_fill"), "inner_pages": F.ceil("inner_fill")}
        )
    )
    replication_cost = (
        "(outer_fill * (outer_pages + inner_pages) + inner_fill * outer_pages)"
    )
    strategy = F.expr(
        f"sum(if(whole, {replication_cost}, -{replication_cost})) <= 0 as whole"
    )
    with_strategy = lookup_join(
        sets, checkpoint(groups.groupBy("cluster").agg(strategy)), "cluster"
    )
    page_counts = groups.select("whole", "group", "outer_pages", "inner_pages")
    page_expr = (
        "if(close, outer_pages + pmod(id, inner_pages), pmod(id, outer_pages)) as page"
    )
    partner_expr = (
        "explode(sequence(0, outer_pages + if(close, 0, inner_pages) - 1)) as partner"
    )
    return (
        lookup_join(explode_groups(with_strategy), page_counts, ["whole", "group"])
        .selectExpr(
            "whole",
            "group",
            "id",
            "bands",
            "elements",
            "close",
            page_expr,
            partner_expr,
        )
        .withColumns(
            {"low": F.least("page", "partner"), "high": F.greatest("page", "partner")}
        )
    )


def _prune_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Drop sets that share too few elements to reach ``threshold``.

    Adds ``private``, the number of elements that occur in no other set.
    """
    private_counts = (
        sets.select("id", F.explode("elements").alias("element"))
        .groupBy("element")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("private"))
    )
    shared_ratio = (F.size("elements") - F.col("private")) / F.size("elements")
    return (
        sets.join(private_counts, "id", "left")
        .fillna(0, ["private"])
        .filter(shared_ratio >= threshold)
    )


def _link_outliers(sets: pa.Table, threshold: float) -> pa.Table:
    num_sets = len(sets)
    elements = sets["elements"].combine_chunks()
    sizes = elements.value_lengths().to_numpy()
    bands = sets["bands"].combine_chunks().flatten().to_numpy().reshape(num_sets, -1)
    _, codes, freqs = np.unique(
        elements.flatten(), return_inverse=True, return_counts=True
    )
    # Index each set by its symmetric difference from the majority set to keep posting lists short.
    majority_pairs = np.flatnonzero(freqs * 2 > num_sets)[
        :, None
    ] * num_sets + np.arange(num_sets)
    pairs = codes * num_sets + np.repeat(np.arange(num_sets), sizes)
    diff_codes, set_idx = np.divmod(
        np.setxor1d(pairs, majority_pairs.ravel(), assume_unique=True), num_sets
    )
    starts = np.searchsorted(diff_codes, diff_codes)
    lengths = np.bincount(diff_codes)[diff_codes]
    diff_sizes = np.bincount(set_idx, minlength=num_sets)
    set_entries = np.split(np.argsort(set_idx), np.cumsum(diff_sizes))

    union_find = UnionFind(sets["id"].to_numpy())
    for outlier in np.flatnonzero(~sets["close"].to_numpy()):
        hits = set_idx[
            concat_ranges(starts[set_entries[outlier]], lengths[set_entries[outlier]])
        ]
        distances = (
            diff_sizes[outlier] + diff_sizes - 2 * np.bincount(hits, minlength=num_sets)
        )
        size_sums = sizes[outlier] + sizes
        similar = np.flatnonzero(
            (size_sums - distances) / (size_sums + distances) >= threshold
        )
        # Require a shared band so that grouping by cluster and by bucket connect the same sets.
        similar = similar[np.isin(bands[similar], bands[outlier]).any(axis=1)]
        union_find.connect(np.full_like(similar, outlier), similar)
    return pa.Table.from_batches([union_find.links()])
