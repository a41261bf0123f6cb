"""Per-stage tests on synthetic and edge-case rows, and end-to-end tests on the supplied tables."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tripyard.llm import plans
from tripyard.llm.recipe import read_table

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("exact_dedup", [0]),
        ("simhash_near_dedup", [1, 2]),
        ("benchmark_decontamination", [3]),
    ],
)
def test_stage_drops_only_expected_rows(spark, corpus_dir, corpus_sql, stage, dropped):
    ((item,),), text = corpus_sql("SELECT min(text) FROM benchmark"), generate_text(
        0, 2_000
    )
    texts = [
        text,
        f"{text}\n",
        f"{text} more",
        f"{generate_text(1, 50)} {item}",
        generate_text(2, 50),
    ]
    result = STAGES[stage](spark, documents(spark, enumerate(texts)), corpus_dir)
    assert_same_rows(result, [row for row in enumerate(texts) if row[0] not in dropped])


@pytest.mark.parametrize("stage", STAGES)
def test_stage_does_not_modify_retained_edge_case_rows(spark, corpus_dir, stage):
    metadata_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.expr("string(doc_id % 2)"),
    }
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()).withColumns(metadata_cols)
    )
    result = STAGES[stage](spark, docs, corpus_dir)
    rows = collect_tuples(result)
    assert (
        result.dtypes == docs.dtypes and rows and set(rows) <= set(collect_tuples(docs))
    )
    if stage.endswith("dedup"):
        assert len(rows) == len(set(rows)) == 8
    assert STAGES[stage](spark, docs.limit(0), corpus_dir).isEmpty()


def test_output_is_quality_filtered_deduplicated_and_decontaminated(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    result = corpus_pipeline.run(spark, corpus_dir)
    assert result.exceptAll(docs).isEmpty() and result.count() > docs.count() / 4
    rejected_dfs = [
        plans.quality_scores(spark, corpus_dir).filter("predicted = 0"),
        plans.benchmark_overlap(spark, corpus_dir).filter("contaminated"),
    ]
    assert all(result.join(df, "doc_id").isEmpty() for df in rejected_dfs)
    assert (
        STAGES["simhash_near_dedup"](spark, result, corpus_dir).count()
        == result.count()
    )


def test_output_is_unchanged_by_read_task_retries(spark, data_dir, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    def flaky_stage(df):
        staged = original_stage(df)
        return staged.mapInArrow(fail_first_attempt, staged.schema)

    sf_dir = str(data_dir / "sf0.001")
    original_stage = corpus_pipeline.stage
    expected = collect_tuples(corpus_pipeline.run(spark, sf_dir))
    monkeypatch.setattr(corpus_pipeline, "stage", flaky_stage)
    assert_same_rows(corpus_pipeline.run(spark, sf_dir), expected)
