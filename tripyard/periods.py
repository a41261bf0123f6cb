"""Date ranges and the complete weeks and months inside them."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName, as_column
from tripyard.functions.temporal import midnight

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def next_month(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return (day.replace(day=28) + 4 * DAY).replace(day=1)


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def contains(self, timestamp_col: ColumnOrName) -> Column:
        """Return a range predicate on the untransformed column, so Parquet can skip row groups."""
        timestamp_col = as_column(timestamp_col)
        return (timestamp_col >= midnight(self.start)) & (
            timestamp_col < midnight(self.end)
        )

    def days(self) -> list[date]:
        """Return every date in the range."""
        return [
            self.start + offset * DAY for offset in range((self.end - self.start).days)
        ]

    def weeks(self) -> list[date]:
        """Return the start date (Sunday) of each complete week in the range."""
        return [
            day
            for day in self.days()
            if day.isoweekday() == 7 and day + WEEK <= self.end
        ]

    def months(self) -> list[date]:
        """Return the first day of each complete month in the range."""
        return [
            day for day in self.days() if day.day == 1 and next_month(day) <= self.end
        ]

    def whole_weeks(self) -> "DateRange":
        """Return the subrange covered by :meth:`weeks`."""
        weeks = self.weeks()
        return (
            DateRange(weeks[0], weeks[-1] + WEEK)
            if weeks
            else DateRange(self.start, self.start)
        )


def week_ranges(week_starts: Iterable[date]) -> list[DateRange]:
    """Merge the weeks starting on the given dates into the fewest contiguous ranges."""
    ranges: list[DateRange] = []
    for week in sorted(set(week_starts)):
        start = ranges.pop().start if ranges and ranges[-1].end == week else week
        ranges.append(DateRange(start, week + WEEK))
    return ranges


def date_array(days: Iterable[date]) -> Column:
    """Return the dates as a literal array column."""
    literals = ", ".join(f"date'{day.isoformat()}'" for day in days)
    return F.expr(f"cast(array({literals}) as array<date>)")


def calendar_table(
    spark: SparkSession, days: Iterable[date], date_col: str
) -> DataFrame:
    """Build a date spine with one row per date, used to keep empty periods in a report."""
    return spark.range(1, numPartitions=1).select(
        F.explode(date_array(days)).alias(date_col)
    )
