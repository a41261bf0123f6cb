"""Test unigram scores against a Python reference and the context-mixing model on held-out text."""

import math
import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples
from tripyard.llm import plans
from tripyard.llm.context_mixing import Scorer, fit_mixing_model
from tripyard.llm.lm_scoring import score_documents

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def expected_unigram_rows(
    rows: list[tuple], train_texts: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str | None]:
        return [*split_words(text), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def training(spark):
    return documents(spark, [(n, generate_text(n, 300)) for n in range(200)])


def test_plan_matches_unigram_reference_and_outperforms_zlib(
    spark, corpus_dir, corpus_sql
):
    rows = corpus_sql("SELECT doc_id, text FROM documents")
    held_out = {n: text for n, text in rows if zlib.crc32(str(n).encode()) % 7 == 2}
    result = plans.language_model_scores(spark, corpus_dir)
    train_texts = [text for n, text in rows if n not in held_out]
    assert_same_rows(
        result.select(BASE_COLUMNS), expected_unigram_rows(rows, train_texts)
    )

    scores = dict(collect_tuples(result.filter("held_out").select("doc_id", "score")))
    compressed = zlib.compress("".join(held_out.values()).encode().lower(), 9)
    assert scores.keys() == held_out.keys()
    assert -sum(scores.values()) / math.log10(2) < 0.85 * 8 * len(compressed)


def test_bit_cost_is_near_entropy_for_unseen_text_and_higher_for_noise(training):
    model = fit_mixing_model(training)
    text = generate_text(999, 3_000).encode()
    entropy = 3_000 * (2 + 2.5 * math.log2(20))
    original_bits, uppercase_bits, reversed_bits = Scorer(model)(
        [text, text.upper(), text[::-1]]
    )
    assert 0.98 * entropy < original_bits == uppercase_bits < 1.15 * entropy
    assert reversed_bits > 2 * original_bits


def test_scores_are_independent_of_partitioning_and_batching(training):
    texts = [generate_text(n, 50).encode() for n in (1, 999)]
    model_a, model_b = (fit_mixing_model(training.repartition(n), 14) for n in (1, 5))
    unbatched_costs = [Scorer(model_b)([text])[0] for text in texts]
    assert Scorer(model_a)(texts) == pytest.approx(unbatched_costs, rel=1e-9)


def test_unseen_contexts_do_not_collide_with_training_contexts(spark):
    # Synthetic random letters produce over a million highest-order contexts.
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5_000)))
        for n in range(30)
    ]
    model = fit_mixing_model(documents(spark, rows))
    # A byte has the same cost in every unseen context, so byte order must not affect the total.
    digits = b"0123456789" * 20
    costs = Scorer(model)(
        [b"0" + bytes(rng.sample(digits, len(digits))) for _ in range(5)]
    )
    assert costs == pytest.approx([costs[0]] * 5, rel=1e-9)


def test_ngram_join_scores_match_broadcast_scores(spark, training):
    texts = [generate_text(1, 300), generate_text(999, 300), "", "0123 " * 50]
    expected = Scorer(fit_mixing_model(training))([text.encode() for text in texts])
    result = score_documents(documents(spark, enumerate(texts)), training, 10)
    scores = [
        score for _, score in sorted(collect_tuples(result.select("doc_id", "score")))
    ]
    assert scores == pytest.approx(expected * -math.log10(2), rel=1e-9)


@pytest.mark.parametrize("common_words", [0, 10])
def test_handles_edge_case_rows(spark, common_words):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result = score_documents(
        docs, docs.filter("doc_id is distinct from 5"), 12, common_words
    )
    train_texts = [text for n, text in edge_case_rows() if n != 5]
    assert_same_rows(
        result.select(BASE_COLUMNS),
        expected_unigram_rows(edge_case_rows(), train_texts),
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_tuples(result.select("score"))
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = documents(spark, [(1, "a b")])
    empty_docs = documents(spark, [])
    expected = (1, 3, 0, 0, 0.0, -32 * math.log10(2), 8.0)
    assert_same_rows(score_documents(docs, empty_docs), [expected])
    assert score_documents(empty_docs, empty_docs).isEmpty()
