"""Tests that dataset commits are atomic and never delete existing files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    reopen_dataset,
    stopped_before_commit,
)
from tripyard.sinks.dataset import Append, Replace, ReplacePartitions


def test_replace_can_read_from_target_table(spark, dataset):
    dataset.commit({"t": Replace(spark.range(3))})
    original_df = dataset.read("t")
    dataset.commit({"t": Replace(original_df.selectExpr("string(id * 2) as text"))})
    assert_same_rows(reopen_dataset(dataset).read("t"), [("0",), ("2",), ("4",)])
    assert original_df.count() == 3


def test_failed_write_commits_no_tables_or_marks(spark, dataset):
    dataset.commit({"a": Replace(spark.range(1))}, {"step": 1})
    failing_df = spark.range(1).select(
        F.raise_error("broken row").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="broken row"):
        dataset.commit(
            {"a": Replace(spark.range(5)), "b": Replace(failing_df)}, {"step": 2}
        )
    for instance in (dataset, reopen_dataset(dataset)):
        assert (instance.tables, instance.marks, instance.read("a").count()) == (
            ["a"],
            {"step": 1},
            1,
        )


def test_append_adds_nullable_columns_and_rejects_type_or_partitioning_changes(
    spark, dataset
):
    dataset.commit({"t": Append(create_df(spark, [(1, "x")], "id int, old string"))})
    dataset.commit({"t": Append(create_df(spark, [(True, 2)], "new boolean, id int"))})
    assert_same_rows(dataset.read("t"), [(1, "x", None), (2, None, True)])
    with pytest.raises(ValueError, match="stored as int"):
        dataset.commit({"t": Append(create_df(spark, [("3",)], "id string"))})
    with pytest.raises(ValueError, match="format or partitioning"):
        dataset.commit({"t": Append(dataset.read("t"), "old")})


def test_replace_partitions_overwrites_only_written_and_listed_partitions(
    spark, dataset
):
    schema = "n int, part string"
    initial_df = create_df(spark, [(1, "01"), (2, "b/c"), (3, ""), (4, "kept")], schema)
    dataset.commit({"t": ReplacePartitions(initial_df, "part")})
    assert_same_rows(dataset.read("t"), initial_df)
    overwrite = ReplacePartitions(
        create_df(spark, [(9, "01")], schema), "part", partitions=["b/c", ""]
    )
    dataset.commit({"t": overwrite})
    assert_same_rows(dataset.read("t"), [(9, "01"), (4, "kept")])
    plan = physical_plan(dataset.read("t").filter("part = 'a'"))
    assert "PartitionFilters: [isnotnull(part" in plan


def test_unused_folders_are_listed_but_not_deleted(spark, dataset):
    df = spark.range(2).selectExpr("id", "id as part")
    dataset.commit({"t": Replace(df, "part")})
    dataset.commit({"t": ReplacePartitions(df.filter("part = 1"), "part")})
    with stopped_before_commit():
        dataset.commit({"t": Replace(df, "part")})
    replaced_dir, uncommitted_dir = dataset.unused_folders()
    assert replaced_dir.endswith("part=1") and "_version=00000003" in uncommitted_dir
    assert Path(replaced_dir).is_dir() and dataset.read("t").count() == 2


def test_concurrent_writer_cannot_overwrite_commit(spark, dataset):
    concurrent_writer = reopen_dataset(dataset)
    dataset.commit({"t": Replace(spark.range(1))})
    with pytest.raises(FileExistsError):
        concurrent_writer.commit({"t": Replace(spark.range(2))})
    assert reopen_dataset(dataset).read("t").count() == 1


def test_tables_can_be_queried_by_name(spark, dataset):
    dataset.commit({"numbers": Replace(spark.range(4))})
    dataset.create_views()
    assert spark.sql("select sum(id) from numbers").first()[0] == 6
    assert dataset.read("absent", "id int").isEmpty()
    with pytest.raises(LookupError):
        dataset.read("absent")
