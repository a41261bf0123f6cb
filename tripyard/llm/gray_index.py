"""Hamming-distance similarity join over 64-bit fingerprints, using a Gray-order hierarchical index.

Neighbours in Gray order share many bits. Each index node stores the bits common to all of its
descendants, excluding those already stored by its ancestors. A search accumulates the Hamming
distance top-down and prunes a subtree once it exceeds the threshold (Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Spark sorts the fingerprints and splits them into *pages*, the top-level index nodes, and a task
holds at most two pages at a time. To avoid comparing all page pairs, the data is sorted several
times, each by a different subset of bits (the *blocking key*). Fingerprints within the threshold
match exactly on at least one key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.forest import EDGE_SCHEMA, UnionFind
from tripyard.runtime import checkpoint, get_shuffle_partitions

PAGE_SIZE = 4_096

_FAN_OUT = 4
_PROBE_BATCH_SIZE = 256
_PAGE_SCHEMA = (
    "key_mask bigint, first_key bigint, last_key bigint, mask bigint, pattern bigint, "
    "members array<bigint>"
)


class GrayIndex:
    """Hierarchical index over one page of fingerprints, sorted in Gray order by the caller."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        layers = [(fingerprints, fingerprints)]
        while len(layers[0][0]) > 1:
            bit_and, bit_or = layers[0]
            starts = np.arange(0, len(bit_and), _FAN_OUT)
            parent_layer = np.bitwise_and.reduceat(
                bit_and, starts
            ), np.bitwise_or.reduceat(bit_or, starts)
            layers.insert(0, parent_layer)

        self.levels = []
        ancestor_mask = np.zeros(1, np.int64)
        for bit_and, bit_or in layers:
            shared_mask = ~(bit_and ^ bit_or)
            mask = shared_mask & ~ancestor_mask[: len(shared_mask)]
            self.levels.append((mask, bit_and & mask))
            ancestor_mask = np.repeat(shared_mask, _FAN_OUT)

    def search(
        self, probes: np.ndarray, max_bits: int, key_mask: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probe and member indices of pairs within ``max_bits`` that match on ``key_mask``."""
        probe_idx = np.arange(len(probes))
        node_idx = np.zeros_like(probe_idx)
        distance = np.zeros(len(probes), np.uint8)
        for mask, pattern in self.levels:
            children = node_idx[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            masked_probes = probes[probe_idx, None] & mask.take(children, mode="clip")
            diff_bits = masked_probes ^ pattern.take(children, mode="clip")
            distance = distance[:, None] + np.bitwise_count(diff_bits.view(np.uint64))
            matches = (
                (distance <= max_bits)
                & (diff_bits & key_mask == 0)
                & (children < len(mask))
            )
            probe_idx = probe_idx[matches.nonzero()[0]]
            node_idx = children[matches]
            distance = distance[matches]
        return probe_idx, node_idx


def find_hamming_edges(
    fingerprints: DataFrame, max_bits: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``(source, target)`` edges connecting ``fingerprint`` values within ``max_bits``.

    The edges have the same connected components as the full set of matching pairs, but each task
    emits fewer edges than the number of fingerprints it reads.
    """
    if not 0 <= max_bits < 64:
        raise ValueError("The distance limit must be from 0 to 63 bits.")
    distinct = checkpoint(fingerprints.select("fingerprint").distinct())
    masks = F.lit(key_masks(max_bits, distinct.count() // page_size)).cast(
        "array<bigint>"
    )
    entries = distinct.withColumn("key_mask", F.explode(masks)).withColumns(
        {
            "key": F.expr("fingerprint & key_mask"),
            "rank": gray_rank(F.col("fingerprint")),
        }
    )
    sort_cols = ["key_mask", "key", "rank"]
    pages = checkpoint(
        entries.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("key_mask", "fingerprint")
        .mapInArrow(partial(_split_into_pages, page_size=page_size), _PAGE_SCHEMA)
        .withColumn("page", F.monotonically_increasing_id())
    )
    intra_page = pages.selectExpr("key_mask", "members", "null as probes")
    cross_page = (
        _candidate_page_pairs(pages, max_bits)
        .join(pages.select("page", "key_mask", "members"), "page")
        .join(pages.selectExpr("page as other", "members as probes"), "other")
    )
    return (
        intra_page.unionByName(cross_page.select(intra_page.columns))
        .repartition(get_shuffle_partitions(pages.sparkSession))
        .mapInArrow(partial(_search_pages, max_bits=max_bits), EDGE_SCHEMA)
    )


def gray_rank(code: Column) -> Column:
    """Return the position of a bit pattern in the reflected Gray code."""

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), code, xor_shift)


def key_masks(max_bits: int, num_pages: int) -> list[int]:
    """Return blocking-key masks such that fingerprints within ``max_bits`` match on at least one.

    The 64 bits are split into blocks, and each combination of all but ``max_bits`` blocks is a key.
    More blocks give longer keys; this uses the fewest that give at least ``num_pages`` key values.
    """
    num_blocks = next(
        n
        for n in range(max_bits + 1, 65)
        if n == 64 or 2 ** (64 // n * (n - max_bits)) >= num_pages
    )
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - max_bits)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, fingerprints = (column.to_numpy() for column in batch.columns)
        mask_starts = np.flatnonzero(masks[1:] != masks[:-1]) + 1
        bounds = sorted({*range(0, len(masks), page_size), *mask_starts, len(masks)})
        for start, end in pairwise(bounds):
            members = fingerprints[start:end]
            key_mask = masks[start]
            bit_and = np.bitwise_and.reduce(members)
            page = {
                "key_mask": key_mask,
                "first_key": members[0] & key_mask,
                "last_key": members[-1] & key_mask,
                "mask": ~(bit_and ^ np.bitwise_or.reduce(members)),
                "pattern": bit_and,
                "members": members,
            }
            yield pa.RecordBatch.from_pylist([page])


def _candidate_page_pairs(pages: DataFrame, max_bits: int) -> DataFrame:
    """Return page pairs that share a key and whose distance lower bound is at most ``max_bits``."""
    page_ends = pages.selectExpr(
        "page", "key_mask", "last_key as key", "mask", "pattern"
    )
    page_starts = pages.selectExpr(
        "page as other",
        "key_mask",
        "first_key as key",
        "mask other_mask",
        "pattern other_pattern",
    )
    return (
        page_ends.join(page_starts, ["key_mask", "key"])
        .filter("page < other")
        .filter(
            F.expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
            <= max_bits
        )
        .select("page", "other")
    )


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Probe each page with another page's fingerprints, or with its own if ``probes`` is null."""
    for batch in batches:
        for key_mask, page, probe_page in zip(*batch.columns):
            members = page.values.to_numpy()
            fingerprints = (
                np.append(members, probe_page.values.to_numpy())
                if probe_page.is_valid
                else members
            )
            index = GrayIndex(members)
            union_find = UnionFind(fingerprints)
            probe_offset = len(members) if probe_page.is_valid else 0
            for start in range(probe_offset, len(fingerprints), _PROBE_BATCH_SIZE):
                probes = fingerprints[start : start + _PROBE_BATCH_SIZE]
                probe_idx, member_idx = index.search(probes, max_bits, key_mask.as_py())
                union_find.connect(probe_idx + start, member_idx)
            yield union_find.links()
