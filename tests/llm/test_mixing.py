"""Test sampling rates fitted by raking (iterative proportional fitting) and mixture sampling."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, physical_plan, collect_tuples
from tripyard.llm import plans
from tripyard.llm.mixing import (
    MixtureTarget,
    draw_mixture,
    keyword_topic,
    fit_sampling_rates,
    sample_mixture,
    word_count,
)

TARGETS = [
    MixtureTarget("source", exponent=0),
    MixtureTarget("lang", {"en": 0.3}),
    MixtureTarget("topic", {"law": 0.4, "art": 0.6}),
]


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus where one source has half of all rows and most English rows."""
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "id as doc_id",
        "'' as text",
        "if(id % 2 = 0, 'hot', string(nullif(id % 3, 0))) as source",
        "if(id % 7 < if(id % 2 = 0, 5, 2), 'en', 'fr') as lang",
        "if(id % 5 = 0, 'law', 'art') as topic",
        "1 + id % 11 as size",
    )


def shares(df, column: str, weight_expr: str) -> dict:
    totals = dict(df.groupBy(column).agg(F.expr(f"sum({weight_expr})")).collect())
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_mixture_matches_all_target_marginals(corpus):
    mixture = draw_mixture(corpus, TARGETS, "size", 0.2).select(
        "row.*", "rate", "copies"
    )
    target_shares = {
        "source": dict.fromkeys(["hot", "1", "2", None], 0.25),
        "lang": {"en": 0.3, "fr": 0.7},
        "topic": {"law": 0.4, "art": 0.6},
    }
    for column, expected in target_shares.items():
        assert shares(mixture, column, "size * rate") == pytest.approx(
            expected, abs=1e-3
        )
        assert shares(mixture, column, "size * copies") == pytest.approx(
            expected, abs=0.02
        )
    assert mixture.selectExpr("sum(size * rate) / sum(size)").first()[
        0
    ] == pytest.approx(0.2)


def test_upsamples_rare_source_to_max_rate_regardless_of_partitioning(corpus):
    args = [MixtureTarget("source", {"1": 0.5, "missing": 0.5})], "size", 1.0, 2.5
    sample = sample_mixture(corpus, *args)
    copy_counts = sample.groupBy("doc_id", "source").count().drop("doc_id").distinct()
    assert_same_rows(copy_counts, [("1", 2), ("1", 3)])
    assert_same_rows(sample_mixture(corpus.repartition(7), *args), sample)


def test_rates_are_unchanged_without_broadcast_joins(request, corpus):
    expected = collect_tuples(fit_sampling_rates(corpus, TARGETS[:1], "size", 0.2))
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(fit_sampling_rates(corpus, TARGETS[:1], "size", 0.2), expected)


def test_plan_meets_targets_without_python_udfs(spark, data_dir):
    result = plans.source_mixture(spark, str(data_dir / "sf0.1"))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    weights = {
        name: share**0.5 for name, share in shares(result, "source", "n_tokens").items()
    }
    expected = {
        name: weight / sum(weights.values()) for name, weight in weights.items()
    }
    assert shares(result, "source", "n_tokens * probability") == pytest.approx(
        expected, abs=1e-3
    )
    assert shares(result, "lang", "n_tokens * probability")["en"] == pytest.approx(
        0.5, abs=1e-3
    )


def test_assigns_first_topic_with_matching_keyword(spark):
    texts = create_df(
        spark, zip(["Oil PAINT law", "paint", "none", None]), "text string"
    )
    topics = texts.select(
        keyword_topic("text", {"law": ["Law"], "art": ["paint"]}, "other")
    )
    assert collect_tuples(topics) == [("law",), ("art",), ("other",), ("other",)]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    targets = [MixtureTarget(F.col("doc_id") % 2)]
    assert_same_rows(sample_mixture(docs, targets, word_count("text"), 1.0), docs)
    assert sample_mixture(docs.limit(0), targets, word_count("text"), 1.0).isEmpty()
