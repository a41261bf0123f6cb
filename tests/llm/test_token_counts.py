"""Test token counts against tokenizing each word independently."""

import os
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_tuples
from tripyard.llm import plans, recipe
from tripyard.llm.token_counts import (
    TRIE_DEPTH,
    WORD_START,
    ForwardTrie,
    UnigramVocabulary,
    count_tokens,
)

SMALL_VOCABULARY = UnigramVocabulary(
    {"▁": -1, "a": -2, "b": -2, "c": -2, "▁ab": -3, "bc": -1, "zzz": -1}
)


def test_plan_matches_unigram_tokenizer(spark, corpus_dir, corpus_sql):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies.")
    fallback_tokens = [(f"<0x{byte:02X}>", -1.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", -1.0), *fallback_tokens, *recipe.load_vocabulary().scores.items()],
        0,
        True,
    )
    count_word_tokens = cache(
        lambda word: len(model.tokenize(WORD_START + word.decode()))
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text.split()),
            sum(map(count_word_tokens, text.split())),
        )
        for doc_id, text in corpus_sql("SELECT doc_id, encode(text) FROM documents")
    ]
    result = plans.token_counts(spark, corpus_dir)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(result, expected)


def test_best_segmentation_can_differ_from_prefix_segmentation(spark):
    expected_counts = {"ab": 1, "abc": 3, "ab abc\nab": 5, "aé": 4, "😀": 5}
    result = count_tokens(
        documents(spark, enumerate(expected_counts)), SMALL_VOCABULARY
    )
    assert_same_rows(
        result.select("doc_id", "n_tokens"), enumerate(expected_counts.values())
    )


def test_unknown_character_is_one_token_without_byte_fallback(spark):
    vocabulary = UnigramVocabulary(SMALL_VOCABULARY.scores, byte_fallback=False)
    assert collect_tuples(count_tokens(documents(spark, [(1, "é😀")]), vocabulary)) == [
        (1, 6, 1, 3)
    ]


@given(st.lists(st.text("▁abczé", max_size=30)), st.integers(0, 20), st.integers(0, 8))
def test_trie_limits_do_not_affect_counts(words, max_nodes, max_depth):
    limited_trie = ForwardTrie(SMALL_VOCABULARY, max_nodes, max_depth)
    default_trie = ForwardTrie(SMALL_VOCABULARY)
    assert list(map(limited_trie.count, words)) == list(map(default_trie.count, words))


def test_very_long_word_is_fully_counted_in_bounded_memory():
    trie = ForwardTrie(SMALL_VOCABULARY)
    assert trie.count("zzzbc" * 100_000) == 200_000
    assert len(trie) == TRIE_DEPTH


def test_handles_edge_case_rows(spark):
    rows = collect_tuples(
        count_tokens(
            with_conflicting_columns(documents(spark, edge_case_rows())),
            SMALL_VOCABULARY,
        )
    )
    assert len(rows) == len(edge_case_rows()) == len(set(rows)) + 1
    assert {
        (1, 0, 0, 0),
        (None, 0, 0, 0),
        (3, 6, 0, 0),
        (6, 300_000, 1, 100_001),
    } < set(rows)
    assert count_tokens(documents(spark, []), SMALL_VOCABULARY).isEmpty()
