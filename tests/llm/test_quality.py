"""Test the quality classifier on held-out labels and against the Gaussian density formula."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from tripyard.llm import plans, recipe
from tripyard.llm.quality import STATISTICS, QualityModel, fit_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    labels = recipe.read_table(spark, sf_dir, "labels")
    scored = plans.quality_scores(spark, sf_dir).join(labels, "doc_id")
    positive_rates = dict(
        scored.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.25


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir):
    docs, labels = (
        recipe.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(recipe.is_label_held_out(), 1 - labels["quality"]).otherwise(
        labels["quality"]
    )
    flipped_model = recipe.train_quality_model(
        docs, labels.withColumn("quality", flipped)
    )
    assert flipped_model.poor.mean == pytest.approx(
        recipe.train_quality_model(docs, labels).poor.mean
    )


def test_probabilities_match_gaussian_class_posterior():
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    classes = [
        rng.normal(0, 1, (300, num_features)),
        rng.normal(0.2, 1.3, (500, num_features)),
    ]
    augmented = [np.insert(rows, 0, 1, axis=1) for rows in classes]
    model = QualityModel.from_moments(
        np.array([rows.T @ rows for rows in augmented]), 0, 1e-12
    )

    def weighted_density(rows: np.ndarray, point: np.ndarray) -> float:
        deviation = point - rows.mean(axis=0)
        covariance = np.cov(rows.T, bias=True)
        kernel = np.exp(-deviation @ np.linalg.inv(covariance) @ deviation / 2)
        return (len(rows) + 1) * kernel / np.linalg.det(covariance) ** 0.5

    point = rng.normal(size=num_features)
    poor, good = (weighted_density(rows, point) for rows in classes)
    assert model.probabilities(point[None]) == pytest.approx([good / (good + poor)])


def test_fits_with_one_example_per_class(spark):
    train_docs = documents(
        spark, [(1, generate_text(1, 80)), (2, "BUY NOW!!! $$$ " * 30)]
    )
    model = fit_quality(train_docs, create_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA))
    test_docs = documents(
        spark, [(3, generate_text(3, 90)), (4, "WIN CASH!!! ### " * 20)]
    )
    assert collect_tuples(test_docs.select(F.round(model.score("text")))) == [
        (1,),
        (0,),
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    labels = create_df(
        spark,
        [(1, 0), (4, 1), (4, 1), (4, 0), (5, None), (None, 1), (6, 7)],
        LABELS_SCHEMA,
    )
    scores = collect_tuples(
        docs.select("text", fit_quality(docs, labels).score("text").alias("value"))
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert set(
        collect_tuples(docs.select(fit_quality(docs.limit(0), labels).score("text")))
    ) == {(0.5,)}
