"""Date and time functions for ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, shifting any that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName, as_column

# Weekday names, indexed by weekday number.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
HOURS_PER_WEEK = 7 * 24
MICROS_PER_SECOND = 1_000_000

_EPOCH = date(1970, 1, 1)
_MICROSECOND_INTERVAL = "interval '0.000001' second"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def midnight(day: date) -> Column:
    """Return a ``timestamp_ntz`` literal for the start of ``day``."""
    return F.expr(f"timestamp_ntz'{day.isoformat()}'")


def week_start(moment: ColumnOrName) -> Column:
    """Return the Sunday on or before a timestamp or date."""
    return F.next_day(F.date_sub(F.to_date(moment), 7), "Sunday")


def month_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def month_key(moment: ColumnOrName) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    day = F.to_date(moment)
    return F.concat(
        F.lpad(F.year(day), 4, "0"), F.lit("-"), F.lpad(F.month(day), 2, "0")
    )


def weekday_number(moment: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(F.to_date(moment)) - 1


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the English name for a :func:`weekday_number`."""
    return F.get(F.lit(list(WEEKDAYS)), as_column(weekday).cast("int"))


def hour_of_week(moment: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Sunday 00:00) to 167 (Saturday 23:00)."""
    return weekday_number(moment) * 24 + F.hour(moment)


def minutes(num_minutes: Column | int) -> Column:
    """Return a day-time interval of ``num_minutes`` minutes."""
    return F.make_dt_interval(mins=F.lit(num_minutes))


def floor_time(moment: ColumnOrName, window_minutes: int) -> Column:
    """Return the start of a timestamp's tumbling window. Rows with a null timestamp are dropped."""
    return F.window(moment, f"{window_minutes} minutes")["start"]


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND_INTERVAL)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 00:00 as an exact decimal."""
    return (as_column(moment) - midnight(_EPOCH)).cast("decimal(20,6)")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to UTC ``timestamp_ntz``. A cast would use the session time zone."""
    return midnight(_EPOCH) + F.expr(_MICROSECOND_INTERVAL) * F.unix_micros(timestamp)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_instant(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp of the form ``2021-03-04T05:06:00.000Z``, returning null if invalid."""
    text = as_column(text)
    matches_format = text.rlike(rf"^{_ISO_DATE_PATTERN}T\d\d:\d\d:\d\d\.\d{{3}}Z\z")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def format_iso_instant(moment: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string. Inverse of :func:`parse_iso_instant`."""
    second = F.date_part(F.lit("second"), moment).cast("double")
    time_part = F.format_string(
        "T%02d:%02d:%06.3fZ", F.hour(moment), F.minute(moment), second
    )
    return F.concat(F.to_date(moment).cast("string"), time_part)
