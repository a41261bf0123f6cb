"""Test substring deduplication against a brute-force comparison of all windows and paragraphs."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests import brute_force
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tripyard.llm import plans
from tripyard.llm.minhash import Banding, assign_page_pairs, find_similarity_edges
from tripyard.llm.substring_dedup import remove_repeated_passages


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def paragraph_spans(text: str) -> list[tuple[int, int, bool]]:
    """Return each paragraph's start and end word offsets and whether it spans multiple lines."""
    words, line_offsets = split_words(text), [0]
    for line in text.split("\n"):
        line_offsets.append(line_offsets[-1] + len(split_words(line)))
    fixed_splits = {0, len(words)}.union(
        *(span for span in pairwise(line_offsets) if span[1] - span[0] >= 50)
    )
    candidates = {
        pos
        for pos in line_offsets
        if all(abs(pos - split) >= 50 for split in fixed_splits)
    }

    def rank(pos: int) -> tuple:
        prev_hash, next_hash = (
            xxh3_64_intdigest(word.encode()) for word in words[pos - 1 : pos + 1]
        )
        return line_offsets.count(pos) == 1, (prev_hash ^ next_hash) >> 1, pos

    selected_splits = {
        pos
        for pos in candidates
        if pos == min((n for n in candidates if abs(n - pos) < 50), key=rank)
    }
    spans = (
        (a, b)
        for a, b in pairwise(sorted(fixed_splits | selected_splits))
        if b - a >= 50
    )
    return [(a, b, any(a < pos < b for pos in line_offsets)) for a, b in spans]


def expected_words_after_dedup(texts: dict[int, str]) -> dict[int, list[str]]:
    """Return each document's words after removing windows and paragraphs seen in earlier documents."""
    window_spans = defaultdict(list)
    paragraphs = defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words(text)
        for pos in range(len(words) - 49):
            window_spans[tuple(words[pos : pos + 50])].append((doc_id, pos, pos + 50))
        for start, end, is_multiline in paragraph_spans(text):
            shingles = [tuple(words[pos : pos + 5]) for pos in range(start, end - 4)]
            paragraphs[frozenset(shingles)].append(
                (doc_id, start, is_multiline, shingles)
            )
    shingle_sets = list(paragraphs)
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] & shingle_sets[b]
    )
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    component_ids = brute_force.components(similar_pairs)
    components = defaultdict(list)
    for set_id, shingles in enumerate(shingle_sets):
        components[component_ids.get(set_id, set_id)] += paragraphs[shingles]

    removed = set()
    for members in components.values():
        for n, start, is_multiline, shingles in members:
            seen_shingles = {
                shingle
                for other_id, *_, other_shingles in members
                if other_id < n
                for shingle in other_shingles
            }
            duplicate_offsets = [
                pos
                for pos, shingle in enumerate(shingles, start)
                if shingle in seen_shingles or not is_multiline
            ]
            if seen_shingles and duplicate_offsets:
                removed |= {
                    (n, pos)
                    for pos in range(duplicate_offsets[0], duplicate_offsets[-1] + 5)
                }
    for spans in window_spans.values():
        canonical_id = min(spans)[0]
        removed |= {
            (n, pos)
            for n, start, end in spans
            if n != canonical_id
            for pos in range(start, end)
        }
    return {
        doc_id: [
            word
            for pos, word in enumerate(split_words(text))
            if (doc_id, pos) not in removed
        ]
        for doc_id, text in texts.items()
    }


def test_plan_matches_brute_force(spark, corpus_dir, corpus_sql):
    texts = dict(corpus_sql("SELECT doc_id, text FROM documents"))
    result = plans.trimmed_documents(spark, corpus_dir)
    rows = collect_tuples(result.select("doc_id", "text", "n_removed_words"))
    assert {
        doc_id: split_words(text) for doc_id, text, _ in rows
    } == expected_words_after_dedup(texts)
    for doc_id, text, num_removed in rows:
        assert len(split_words(texts[doc_id])) - len(split_words(text)) == num_removed
        assert num_removed or text == texts[doc_id]


def test_removes_rewrapped_and_edited_duplicates_but_keeps_short_matches(spark):
    passage = generate_text(1, 50)
    paragraph = generate_text(2, 98)
    short_passage = passage.rsplit(" ", 1)[0]
    texts = {
        1: f"{passage}\n{paragraph}",
        2: f"before {passage.replace('a', 'A').replace(' ', chr(10), 20)} after",
        3: f"head\n{edited(paragraph, 49)}\ntail",
        4: f"{generate_text(4, 20)} {short_passage} words",
        5: f"{generate_text(3, 60)}\n" * 2,
    }
    result = remove_repeated_passages(documents(spark, texts.items()))
    assert_same_rows(
        result.drop("removed"),
        [
            (1, texts[1], True, 0, []),
            (2, "before after", True, 50, [1]),
            (3, "head\ntail", True, 98, [1]),
            (4, texts[4], False, 0, []),
            (5, texts[5], False, 0, []),
        ],
    )


def wrap_text(text: str, words_per_line: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[pos : pos + words_per_line])
        for pos in range(0, len(words), words_per_line)
    )


def test_removes_line_wrapped_near_duplicates_and_keeps_surrounding_text(spark):
    passage = generate_text(1, 96)
    before = wrap_text(generate_text(2, 120), 9)
    after = wrap_text(generate_text(3, 120), 9)
    # No edited copy shares 50 consecutive words with another document.
    texts = {
        1: wrap_text(passage, 25),
        2: wrap_text(edited(passage, 30, 60), 25),
        3: f"{before}\n\n{wrap_text(edited(passage, 47), 7)}\n\n{after}",
        4: f"head\n{wrap_text(edited(passage, 48), 12)}\ntail",
    }
    result = remove_repeated_passages(documents(spark, texts.items()))
    assert_same_rows(
        result.drop("removed"),
        [
            (1, texts[1], True, 0, []),
            (2, "", True, 96, [1]),
            (3, f"{before}\n\n{after}", True, 96, [1]),
            (4, "head\ntail", True, 96, [1]),
        ],
    )


def test_many_near_duplicates_and_common_passage_match_brute_force(
    spark, without_broadcasts
):
    rng = random.Random(0)
    original = generate_text(1, 90)
    passage = generate_text(2, 55)
    texts = [
        edited(original, *rng.sample(range(90), n % 4), mark=f"x{n % 3}")
        for n in range(150)
    ]
    texts += [f"{generate_text(n, n % 30)} {passage}" for n in range(10, 160)]
    rows = collect_tuples(remove_repeated_passages(documents(spark, enumerate(texts))))
    assert {row[0]: split_words(row[1]) for row in rows} == expected_words_after_dedup(
        dict(enumerate(texts))
    )


def test_lsh_collision_rate_at_threshold_meets_target_recall():
    banding, num_pairs = Banding.tuned(0.8), 5_000
    elements = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 100), np.uint64)
    left = banding.sign(elements[:, :90].ravel(), np.full(num_pairs, 90))
    right = banding.sign(elements[:, 10:].ravel(), np.full(num_pairs, 90))
    assert (left == right).any(axis=1).mean() >= 0.998
    assert (left == right).mean() == pytest.approx(0.8**banding.rows, abs=0.01)


def test_finds_transitive_matches_far_from_cluster_center_across_pages(spark):
    rng = random.Random(1)
    sets = {
        n: set(range(start := rng.randrange(400), start + rng.randint(36, 40)))
        for n in range(120)
    }
    rows = [(n, [0], sorted(elements)) for n, elements in sets.items()]
    df = create_df(
        spark, rows, "id bigint, bands array<bigint>, elements array<bigint>"
    )
    expected_edges = [
        (a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.8
    ]
    edges = collect_tuples(find_similarity_edges(df, 0.8, page_elements=800))
    assert brute_force.components(edges) == brute_force.components(expected_edges)


def chained_bands(n: int) -> list[int]:
    """Return band hashes that set ``n`` shares only with sets ``n - 1`` and ``n + 1``."""
    return [n // 2, 1_000 + (n + 1) // 2]


@pytest.mark.parametrize("page_elements", [100, 100_000])
def test_chained_bucket_components_are_independent_of_page_size(spark, page_elements):
    sets = {
        n: set(range(start := 4 * n + 8 * (n // 10), start + 40)) for n in range(60)
    }
    rows = [(n, chained_bands(n), sorted(elements)) for n, elements in sets.items()]
    df = create_df(
        spark, rows, "id bigint, bands array<bigint>, elements array<bigint>"
    )
    expected_edges = [
        (a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.8
    ]
    edges = collect_tuples(find_similarity_edges(df, 0.8, page_elements))
    assert brute_force.components(edges) == brute_force.components(expected_edges)


def test_replicates_chained_cluster_per_band_and_dense_cluster_once(spark):
    chained_rows = [
        (0, n, chained_bands(n), list(range(40)), n == 0) for n in range(400)
    ]
    dense_rows = [(1, n, [-1, -2], list(range(40)), n > 400) for n in range(400, 403)]
    schema = "cluster bigint, id bigint, bands array<bigint>, elements array<bigint>, close boolean"
    replica_counts = (
        assign_page_pairs(create_df(spark, chained_rows + dense_rows, schema), 100)
        .groupBy("whole")
        .count()
    )
    # In each cluster, one outlier is paired with a page of close sets as well as its own page.
    assert_same_rows(replica_counts, [(False, 2 * 399 + 1), (True, 3 + 1)])


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (7, generate_text(1, 60))]
    result = remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (doc_id, text if text and doc_id is not None else "") for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
