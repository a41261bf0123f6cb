"""Test SimHash fingerprints, the Gray-order index and grouping against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tripyard.llm import plans
from tripyard.llm.gray_index import GrayIndex, find_hamming_edges, gray_rank, key_masks
from tripyard.llm.simhash import mark_near_duplicates


def simhash(text: str | None) -> int:
    words = split_words(text)
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints by flipping a few bits of earlier ones, forming chains and hot keys."""
    rng = random.Random(count)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64)).view(np.int64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_plan_matches_all_pairs_comparison(spark, corpus_dir, corpus_sql):
    hashes = {
        n: simhash(text) for n, text in corpus_sql("SELECT doc_id, text FROM documents")
    }
    pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if distance(hashes[a], hashes[b]) <= 4
    ]
    components = brute_force.components(pairs)
    result = plans.near_copies(spark, corpus_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert any(hashes[a] != hashes[b] for a, b in pairs)
    assert_same_rows(
        result, [(n, f"{hashes[n]:016x}", components.get(n, n)) for n in hashes]
    )


@pytest.mark.parametrize("count", [3, 64, 300])
def test_index_matches_brute_force_hamming_search(count):
    values = clustered_fingerprints(count)
    is_match = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 4
    assert sorted(zip(*GrayIndex(values).search(values, 4))) == sorted(
        zip(*is_match.nonzero())
    )


@pytest.mark.parametrize("pages", [1, 10**5, 10**7])
def test_four_bit_flips_leave_at_least_one_key_unchanged(pages):
    rng, masks = random.Random(0), key_masks(4, pages)
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_gray_rank_inverts_gray_code(spark):
    ranks = spark.range(300).select(
        "id", gray_rank(F.expr("id ^ (id >> 1)")).alias("rank")
    )
    assert ranks.filter("id != rank").isEmpty()


def test_preserves_connected_components_across_index_pages(spark):
    values = clustered_fingerprints(400).tolist()
    edges = find_hamming_edges(
        create_df(spark, zip(values), "fingerprint bigint"), 4, page_size=16
    )
    pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= 4]
    assert brute_force.components(collect_tuples(edges)) == brute_force.components(
        pairs
    )


def test_handles_edge_case_rows(spark):
    marked = mark_near_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    result = marked.selectExpr(
        "doc_id", "fingerprint = 0", "component_id", "group_size", "kept"
    )
    blank_rows = [(n, True, 1, 4, n == 1) for n in (1, 2, 3, None)]
    unique_rows = [(n, False, n, 1, True) for n in (None, 4, -(2**63), 2**63 - 1, 5, 6)]
    assert_same_rows(result, blank_rows + unique_rows + [(4, False, 4, 2, True)] * 2)
    assert mark_near_duplicates(documents(spark, [])).isEmpty()
