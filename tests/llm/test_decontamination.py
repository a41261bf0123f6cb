"""Test benchmark contamination detection against SQL and brute-force sliding-window references."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts, create_df
from tripyard.llm import plans
from tripyard.llm.decontamination import find_contamination
from tripyard.llm.plans import sql
from tripyard.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def expected_overlap(doc_id: int, text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split_words(item, WORD_PATTERN)) for item_id, item in items
    ):
        size = min(len(item), 10)
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


def test_plan_matches_reference_sql(spark, corpus_dir, corpus_sql):
    expected = corpus_sql(sql.BENCHMARK_OVERLAP)
    assert any(row[-1] for row in expected)
    assert_same_rows(plans.benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize("alphabet", [1, 2, 30])
def test_suffixes_are_sorted(alphabet):
    symbols = [*np.random.default_rng(0).integers(0, alphabet, 400).tolist(), alphabet]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


def test_finds_all_matches_with_small_shards_and_blocks(spark):
    rng = random.Random(0)

    def generate_rows(count: int, sizes: range) -> list[tuple]:
        return [
            (n, " ".join(rng.choices(["a", "B,"], k=rng.choice(sizes))))
            for n in range(count)
        ]

    rows = generate_rows(150, range(60))
    items = generate_rows(12, range(7, 16))
    result = find_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA), 10, 100, 500
    )
    assert_same_rows(
        result.select(result.columns[:4]),
        [expected_overlap(*row, items) for row in rows],
    )


def test_locates_longest_match_without_crossing_document_boundaries(spark):
    item = generate_text(1, 30).split()
    rows = enumerate(
        [" ".join(item[:9]), " ".join(item[9:18]), f"x y {'-'.join(item[3:28])} z"]
    )
    result = find_contamination(
        documents(spark, rows),
        create_df(spark, [(7, " ".join(item))], BENCHMARK_SCHEMA),
    )
    (row,) = collect_dicts(result.filter("n_hit > 0"))
    assert (row["doc_id"], row["longest_match"]) == (2, 25)
    assert row["matches"] == [{"start": 2, "length": 25, "item_id": "7"}]


def test_finds_full_and_partial_matches_of_long_item(spark):
    item = generate_text(1, 30_000)
    docs = documents(spark, [(1, f"x {item}"), (2, " ".join(item.split()[500:800]))])
    result = find_contamination(docs, create_df(spark, [(7, item)], BENCHMARK_SCHEMA))
    metrics = result.selectExpr("doc_id", "n_hit", "longest_match", "size(matches)")
    assert_same_rows(metrics, [(1, 30_000, 30_000, 1), (2, 300, 300, 1)])


def test_handles_edge_case_rows(spark):
    suffix = " ".join(generate_text(3, 150_000).split()[-10:])
    items = [
        (1, None),
        (2, "?!"),
        (None, "another TEXT"),
        (10, suffix),
        (9, suffix),
        (9, suffix),
    ]
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    for benchmark in (items, []):
        result = find_contamination(docs, create_df(spark, benchmark, BENCHMARK_SCHEMA))
        expected = [expected_overlap(*row, benchmark) for row in edge_case_rows()]
        assert_same_rows(result.select(result.columns[:4]), expected)
    assert find_contamination(
        docs.limit(0), create_df(spark, items, BENCHMARK_SCHEMA)
    ).isEmpty()
