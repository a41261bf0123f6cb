"""Combine and compare table versions: unions, upserts, diffs and interval merging."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import row_hash


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert ``updates``, replacing all stored rows with a matching key. Null keys never match."""
    return stored.join(updates.select(*keys), list(keys), "left_anti").unionByName(
        updates
    )


def count_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both tables, as ``old_copies`` and ``new_copies``.

    Grouping treats nulls as equal and NaNs as equal, and combines duplicates before the shuffle.
    """
    return (
        _signed_union(old, new)
        .groupBy(*old.columns)
        .agg(
            F.expr("count_if(_sign < 0) old_copies"),
            F.expr("count_if(_sign > 0) new_copies"),
        )
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two tables without a key, returning the rows whose occurrence counts differ."""
    return count_copies(old, new).filter("old_copies != new_copies")


def find_changed_groups(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values whose rows differ between two tables, without shuffling full rows.

    Groups are compared by row count and the sum of their row hashes. The collision probability is
    about one in 2**64.
    """
    signed_hash = row_hash(old.columns).cast("decimal(19,0)") * F.col("_sign")
    return (
        _signed_union(old, new)
        .groupBy(key)
        .agg(
            F.sum("_sign").alias("_size_change"),
            F.sum(signed_hash).alias("_hash_change"),
        )
        .filter("_size_change != 0 or _hash_change != 0")
        .select(key)
    )


def merge_intervals(
    intervals: DataFrame, key: str, start: str, end: str, weight: str, max_gap: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or lie within ``max_gap``, summing their weights.

    A key's intervals are sorted in one partition, so aggregate raw events into time buckets first.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    merge_cutoff = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        intervals.withColumn("_after_gap", F.col(start) > merge_cutoff)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            F.sum(weight).alias(weight),
        )
        .drop("_run")
    )


def _signed_union(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
