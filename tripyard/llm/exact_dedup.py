"""Exact copies, found by progressive refinement with built-in functions only.

Documents are grouped by length, those that share a length by a hash of their first bytes, and only
those that still have company are read again for a SHA-256 of their whole content. All grouping is
done on narrow rows and folded inside each task, so a text may have any number of copies.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.documents import (
    WHITESPACE,
    first_document,
    keep_representatives,
    select_keyed_text,
)
from tripyard.operators.joins import lookup_join, sparse_join, split_by_keys
from tripyard.runtime import checkpoint

PREFIX_BYTES = 256

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """The text with every ASCII space, tab and line break deleted."""
    return reduce(
        lambda rest, character: F.replace(rest, F.lit(character)), WHITESPACE, text
    )


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Each row's ``doc_id`` and ``text`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are copies if they are equal after ``normalise``; null equals empty. Of a group, the
    document with the most code points stays, then the one with the smallest id, null last.
    Repeated rows all count towards the size and get the same marks. Other columns are ignored.
    Texts of any length are compared whole, and an empty table gives no rows.
    """
    return sparse_join(
        select_keyed_text(docs), _find_duplicate_members(docs, normalise), "doc"
    ).selectExpr(
        "doc.doc_id",
        "text",
        "if(kept is null, doc.doc_id, keep_id) as keep_id",
        "coalesce(group_size, 1) as group_size",
        "coalesce(kept, true) as kept",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """One unchanged row for each document that :func:`mark_exact_copies` keeps."""
    return keep_representatives(docs, _find_duplicate_members(docs, normalise))


def _find_duplicate_members(docs: DataFrame, normalise: Normaliser) -> DataFrame:
    """Each ``doc`` whose group has several rows, with its marks."""
    texts = select_keyed_text(docs)
    content = normalise(F.col("text")).cast("binary")
    outlines = checkpoint(
        texts.select("doc", content.alias("content")).select(
            "doc",
            F.length("content").alias("size"),
            F.xxhash64(F.substring("content", 1, PREFIX_BYTES)).alias("prefix"),
        )
    )
    same_size = _filter_duplicate_keys(outlines, ["size"])
    same_prefix = checkpoint(
        _filter_duplicate_keys(same_size, ["size", "prefix"]).select("doc")
    )

    # The few other texts that slip through this filter end up in groups of one.
    survivors, _ = split_by_keys(texts, same_prefix)
    hashed = checkpoint(
        survivors.select(
            "doc",
            F.length("text").alias("n_chars"),
            F.unhex(F.sha2(content, 256)).alias("digest"),
        )
    )
    groups = hashed.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        first_document(-F.col("n_chars")).alias("keeper"),
    )
    return checkpoint(
        lookup_join(hashed, checkpoint(groups.filter("group_size > 1")), "digest")
        .selectExpr(
            "doc", "keeper.doc_id as keep_id", "group_size", "doc = keeper as kept"
        )
        .distinct()
    )


def _filter_duplicate_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    shared = rows.groupBy(*keys).count().filter("count > 1").drop("count")
    return lookup_join(rows, checkpoint(shared), keys, "left_semi")
