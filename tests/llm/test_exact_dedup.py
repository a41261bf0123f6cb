"""Test exact deduplication against reference SQL and hand-written duplicate groups."""

import re

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan
from tripyard.llm import plans
from tripyard.llm.exact_dedup import (
    PREFIX_BYTES,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tripyard.llm.plans import sql


def test_plan_matches_reference_sql_without_python_udfs(spark, corpus_dir, corpus_sql):
    result = plans.exact_copies(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert_same_rows(result, corpus_sql(sql.EXACT_COPIES))


def test_keeps_longest_text_and_ignores_prefix_only_matches(spark):
    prefix = "p" * PREFIX_BYTES
    texts = ["ab", "a b", "a\tb", "a b", "AB", f"{prefix}1", f"{prefix}2"]
    marked = mark_exact_duplicates(documents(spark, enumerate(texts))).drop("text")
    duplicates = [(0, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)]
    assert_same_rows(marked, duplicates + [(n, n, 1, True) for n in range(3, 7)])


def test_handles_edge_case_rows(spark):
    marked = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).drop("text")
    blank_rows = [(n, 3, 4, n == 3) for n in (1, 2, 3, None)]
    unique_rows = [(n, n, 1, True) for n in (None, 4, -(2**63), 2**63 - 1, 5, 6)]
    assert_same_rows(marked, blank_rows + unique_rows + [(4, 4, 2, True)] * 2)
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()


def test_deduplicates_skewed_input(spark, without_broadcasts):
    docs = spark.range(0, 3_000, 1, 8).selectExpr(
        "id doc_id", "string(if(id % 3 = 1, 1, id)) text"
    )
    assert_same_rows(drop_exact_duplicates(docs), docs.where("doc_id = text"))
