"""Schemas for trip files, the trips table and the HTTP response log."""

from typing import NamedTuple


class ColumnSpec(NamedTuple):
    """A stored column's name, data type and source column name."""

    name: str
    data_type: str
    source: str


# Columns of the trips table, mapped to their names in the source files.
TRIP_COLUMNS = (
    ColumnSpec("vendor_id", "int", "vendorid"),
    ColumnSpec("pickup_zone_id", "int", "pulocationid"),
    ColumnSpec("dropoff_zone_id", "int", "dolocationid"),
    ColumnSpec("rate_code_id", "double", "ratecodeid"),
    ColumnSpec("payment_type", "int", "payment_type"),
    ColumnSpec("dropoff_datetime", "timestamp_ntz", "tpep_dropoff_datetime"),
    ColumnSpec("pickup_datetime", "timestamp_ntz", "tpep_pickup_datetime"),
    ColumnSpec("trip_distance", "double", "trip_distance"),
    ColumnSpec("passenger_count", "double", "passenger_count"),
    ColumnSpec("total_amount", "double", "total_amount"),
)

# The month of the trip's source file, which may differ from the pickup month.
MONTH_COLUMN = ColumnSpec("partition_date", "string", "file_month")

TRIP_FIELDS = tuple(column.name for column in TRIP_COLUMNS)
SOURCE_TO_STORED_NAMES = {
    column.source: column.name for column in (*TRIP_COLUMNS, MONTH_COLUMN)
}
STORED_TO_SOURCE_NAMES = {
    stored: source for source, stored in SOURCE_TO_STORED_NAMES.items()
}

TRIPS_SCHEMA = ", ".join(
    f"{column.name} {column.data_type}" for column in (*TRIP_COLUMNS, MONTH_COLUMN)
)

TRIP_FILE_SCHEMA = (
    "vendorid bigint, pulocationid bigint, dolocationid bigint, ratecodeid double, "
    "payment_type bigint, tpep_dropoff_datetime timestamp_ntz, tpep_pickup_datetime timestamp_ntz, "
    "trip_distance double, passenger_count double, total_amount double"
)

# One row per attempt to fetch a URL. The status is null if the request timed out.
RESPONSE_LOG_SCHEMA = (
    "response_id bigint, load_id bigint, resource string, url string, fetched_at timestamp_ntz, "
    "status int, body string"
)

# Allowed values for a request's borough.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")
