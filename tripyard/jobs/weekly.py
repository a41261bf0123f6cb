"""Weekly job that incrementally updates the summary CSV."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import find_changed_groups, upsert
from tripyard.reports.weekly import SUMMARY_SCHEMA, filter_to_weeks, weekly_summary
from tripyard.runtime import checkpoint
from tripyard.sinks.dataset import Dataset, Replace
from tripyard.sinks.formats import FORMATS, publish_csv

WEEKLY_SUMMARY = "weekly_summary"


def build_summary_write(summary: DataFrame) -> dict[str, Replace]:
    """Build the write that stores the summary as CSV, sorted by period with nulls last."""
    return {
        WEEKLY_SUMMARY: Replace(
            summary.orderBy(F.asc_nulls_last("period")), file_format="csv"
        )
    }


def read_summary(dataset: Dataset) -> DataFrame:
    """Read the stored summary, or return an empty DataFrame if it does not exist."""
    return dataset.read(WEEKLY_SUMMARY, SUMMARY_SCHEMA)


def publish_summary(dataset: Dataset, path: str) -> None:
    """Overwrite ``path`` with the stored summary as a single CSV file, sorted by period."""
    publish_csv(read_summary(dataset), [F.asc_nulls_last("period")], path)


def import_summary(path: str, dataset: Dataset) -> None:
    """Initialize the summary from an external CSV, unless the dataset already has a summary."""
    if WEEKLY_SUMMARY not in dataset.tables:
        summary = FORMATS["csv"].reader(dataset.spark, SUMMARY_SCHEMA).load(path)
        dataset.commit(build_summary_write(summary))


def update_weeks(
    trips: DataFrame, dataset: Dataset, weeks: Sequence[date]
) -> DataFrame:
    """Aggregate the given weeks, upsert them by period, and return the full summary."""
    summary = weekly_summary(trips, weeks)
    if WEEKLY_SUMMARY in dataset.tables:
        summary = upsert(read_summary(dataset), checkpoint(summary), ["period"])
    dataset.commit(build_summary_write(summary))
    return read_summary(dataset)


def split_by_reissue(
    trips: DataFrame, reissued: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``trips`` into the month partitions that ``reissued`` replaces and all the others."""
    months = checkpoint(reissued.select("partition_date").distinct())
    replaced, retained = (
        lookup_join(trips, months, "partition_date", how).select(trips.columns)
        for how in ("left_semi", "left_anti")
    )
    return replaced, retained


def update_changed_weeks(
    trips: DataFrame, reissued: DataFrame, dataset: Dataset, weeks: Sequence[date]
) -> list[date]:
    """Recompute and return the subset of ``weeks`` whose trips change when months are reissued.

    Changes are detected by comparing each week's trips, because a monthly file also contains
    late-arriving trips from other months.
    """
    replaced, retained = split_by_reissue(trips, reissued)
    changed_df = find_changed_groups(
        filter_to_weeks(replaced, weeks), filter_to_weeks(reissued, weeks), "week"
    )
    changed_weeks = sorted(row.week for row in changed_df.collect())
    if changed_weeks:
        update_weeks(retained.unionByName(reissued), dataset, changed_weeks)
    return changed_weeks
