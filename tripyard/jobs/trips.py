"""Jobs that load monthly trip files and write validated, deduplicated and imputed trip tables."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.operators.conform import conform
from tripyard.operators.merging import union_all
from tripyard.periods import DateRange
from tripyard.reports.estimates import daily_route_sketches
from tripyard.reports.imputation import impute_measures
from tripyard.reports.quality import distinct_trips, validate_trips
from tripyard.runtime import create_empty_dataframe, map_concurrently
from tripyard.sinks.dataset import Dataset, Replace, ReplacePartitions
from tripyard.sources.landing import Landing, with_file_month

TRIPS = "trips"
REJECTED_TRIPS = "rejected_trips"
CLEAN_TRIPS = "clean_trips"
QUARANTINED_TRIPS = "quarantined_trips"
DISTINCT_TRIPS = "distinct_trips"
COMPLETED_TRIPS = "completed_trips"
ROUTE_SKETCHES = "route_sketches"

_MONTH_COLUMN = schemas.MONTH_COLUMN.name
_LOADED_FILES = "trip_files"


def complete_months(date_range: DateRange) -> list[str]:
    """Return the complete months in the range, formatted as ``YYYY-MM``."""
    return [f"{month:%Y-%m}" for month in date_range.months()]


def load_months(
    landing: Landing,
    dataset: Dataset,
    months: Iterable[str],
    file_schema: str | None = None,
    force: bool = False,
) -> list[str]:
    """Overwrite each month's trips partition from its latest file, creating the table if needed.

    Rows are tagged with their file's month, and those that do not conform to the schema go to the
    rejects table. An empty file clears its partition. Unless ``force`` is set, a month is skipped
    if the name, size and modification time of every part file are unchanged since the last load.
    Returns the months that were loaded.

    Column types, order and case vary between source files, so each file's schema is inferred
    unless ``file_schema`` specifies one for all. Files with the same schema share one scan.
    """
    months = set(months)
    files = landing.trip_files(months)
    if missing := months - files.keys():
        raise FileNotFoundError(
            f"No trip file for {sorted(missing)} in {landing.folder.path}"
        )
    loaded = dataset.marks.get(_LOADED_FILES, {})
    pending_months = sorted(
        month
        for month in months
        if force or loaded.get(month) != files[month].signature
    )
    if not pending_months:
        create_trips_table(dataset)
        return []

    scans = _scan_by_schema(
        dataset.spark, [files[month].path for month in pending_months], file_schema
    )
    columns = (*schemas.TRIP_COLUMNS, schemas.MONTH_COLUMN)
    accepted, rejected = zip(*(conform(df, columns) for df in scans))
    # Sort by pickup time so that a few outlier timestamps don't defeat Parquet data skipping.
    trips = union_all(accepted).sortWithinPartitions(_MONTH_COLUMN, "pickup_datetime")
    signatures = {month: files[month].signature for month in pending_months}
    dataset.commit(
        {
            TRIPS: ReplacePartitions(trips, _MONTH_COLUMN, partitions=pending_months),
            REJECTED_TRIPS: ReplacePartitions(
                union_all(rejected), _MONTH_COLUMN, partitions=pending_months
            ),
        },
        {_LOADED_FILES: loaded | signatures},
    )
    return pending_months


def create_trips_table(dataset: Dataset) -> None:
    """Create an empty trips table with the expected schema if it does not exist."""
    if TRIPS not in dataset.tables:
        dataset.commit(
            {
                TRIPS: Replace(
                    create_empty_dataframe(dataset.spark, schemas.TRIPS_SCHEMA),
                    _MONTH_COLUMN,
                )
            }
        )


def quarantine_invalid_trips(
    trips: DataFrame, zones: DataFrame, dataset: Dataset
) -> DataFrame:
    """Write clean and quarantined trips by month, and return counts per month and verdict."""
    validated = validate_trips(trips, zones)
    dataset.commit(
        {
            CLEAN_TRIPS: Replace(
                validated.filter("verdict = 'ok'").drop("verdict"), _MONTH_COLUMN
            ),
            QUARANTINED_TRIPS: Replace(
                validated.filter("verdict != 'ok'"), _MONTH_COLUMN
            ),
        }
    )
    clean = dataset.read(CLEAN_TRIPS).withColumn("verdict", F.lit("ok"))
    return (
        clean.unionByName(dataset.read(QUARANTINED_TRIPS))
        .groupBy(F.col(_MONTH_COLUMN).alias("file_month"), "verdict")
        .agg(F.count("*").alias("num_trips"))
    )


def deduplicate_trips(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Write and return the trips with duplicates removed."""
    dataset.commit({DISTINCT_TRIPS: Replace(distinct_trips(trips))})
    return dataset.read(DISTINCT_TRIPS)


def complete(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Write and return the trips with missing measures imputed and flagged."""
    dataset.commit({COMPLETED_TRIPS: Replace(impute_measures(trips))})
    return dataset.read(COMPLETED_TRIPS)


def rebuild_route_sketches(
    trips: DataFrame, dataset: Dataset, date_range: DateRange
) -> DataFrame:
    """Rebuild the daily route sketches within ``date_range``, and return the full table."""
    recomputed = daily_route_sketches(trips, date_range)
    retained = dataset.read(ROUTE_SKETCHES, recomputed.schema).filter(
        ~date_range.contains("day")
    )
    dataset.commit({ROUTE_SKETCHES: Replace(retained.unionByName(recomputed))})
    return dataset.read(ROUTE_SKETCHES)


def _scan_by_schema(
    spark: SparkSession, paths: list[str], file_schema: str | None
) -> Iterator[DataFrame]:
    """Yield one DataFrame per distinct file schema, tagging each row with its file's month."""

    def resolve_schema(path: str) -> str:
        return file_schema or spark.read.parquet(path).schema.toDDL()

    paths_by_schema = defaultdict(list)
    for path, schema in zip(paths, map_concurrently(spark, resolve_schema, paths)):
        paths_by_schema[schema].append(path)
    for schema, schema_paths in paths_by_schema.items():
        df = spark.read.load(schema_paths, "parquet", schema, recursiveFileLookup=True)
        yield with_file_month(df, schemas.MONTH_COLUMN.source)
