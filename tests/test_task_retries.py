"""Results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tests.support import assert_same_rows, collect_tuples
from tripyard import plans
from tripyard.sources.exports import Exports


@pytest.mark.parametrize(
    "name",
    [
        "load_monthly_trips",
        "sample_trips_by_zone",
        "split_child_tables",
        "trips_with_zones",
    ],
)
def test_results_are_unchanged_when_read_tasks_are_retried(
    spark, odd_dir, monkeypatch, without_broadcasts, name
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    def read_table_with_failures(exports: Exports, table: str):
        df = read_table(exports, table)
        return df.mapInArrow(fail_first_attempt, df.schema)

    plan = plans.catalog()[name]
    read_table = Exports.table
    expected = collect_tuples(plan(spark, odd_dir))
    monkeypatch.setattr(Exports, "table", read_table_with_failures)
    assert_same_rows(plan(spark, odd_dir), expected)
