"""Plans that load trips and zones from landed files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.jobs import monthly
from tripyard.jobs.trips import TRIPS, load_months, complete_months
from tripyard.jobs.zones import ZONES, replace_zones
from tripyard.operators.merging import union_all
from tripyard.plans import CALENDAR, MAP_BOROUGH, new_dataset, new_landing
from tripyard.reports.weekly import SUMMARY_SCHEMA
from tripyard.runtime import checkpoint, new_scratch_path
from tripyard.schemas import TRIP_FILE_SCHEMA
from tripyard.sinks.dataset import Replace
from tripyard.sinks.formats import FORMATS
from tripyard.sources.exports import Exports
from tripyard.sources.geojson import read_features
from tripyard.streaming.trips import stream_monthly_loads

# Names of the published files consumed by spreadsheets and the web map.
SUMMARY_FILE = "trips_by_week.csv"
STATS_FILE = "manhattan_stats.geojson"


def load_monthly_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the monthly trip files and load the reporting months into the typed trips table."""
    landing = new_landing(spark)
    dataset = new_dataset(spark, "trips")
    months = complete_months(CALENDAR)
    landing.deliver_trips(Exports(spark, sf_dir).table("raw_trips"), months)
    load_months(landing, dataset, months, TRIP_FILE_SCHEMA)
    return dataset.read(TRIPS)


def reload_trip_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all months, then overwrite those that were reissued."""
    landing = new_landing(spark)
    dataset = new_dataset(spark, "trips")
    for source_table in ("raw_trips", "reissued_trips"):
        months = landing.deliver_trips(Exports(spark, sf_dir).table(source_table))
        load_months(landing, dataset, months, TRIP_FILE_SCHEMA)
    return dataset.read(TRIPS)


def stream_monthly_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream from the landing zone, loading each monthly file as it arrives."""
    landing = new_landing(spark)
    dataset = new_dataset(spark, "trips")
    landing.deliver_trips(Exports(spark, sf_dir).table("raw_trips"))
    stream_monthly_loads(landing, dataset).awaitTermination()
    return dataset.read(TRIPS)


def load_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the stored zones with a newer CSV export, quarantining malformed lines."""
    reader = Exports(spark, sf_dir)
    landing = new_landing(spark)
    dataset = new_dataset(spark, "zones")
    dataset.commit({ZONES: Replace(reader.zones())})
    landing.deliver_zones(reader.table("zone_csv_lines"))
    return replace_zones(landing, dataset).drop("objectid")


def monthly_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land and load trips, their reissues and the zones, then rebuild the statistics and map."""
    reader = Exports(spark, sf_dir)
    landing = new_landing(spark)
    dataset = new_dataset(spark, "taxi")
    months = complete_months(CALENDAR)
    landing.deliver_trips(reader.table("raw_trips"), months)
    load_months(landing, dataset, months, TRIP_FILE_SCHEMA)
    landing.deliver_trips(reader.table("reissued_trips"))
    landing.deliver_zones(reader.table("zone_csv_lines"))
    return monthly.refresh(landing, dataset, CALENDAR, MAP_BOROUGH, TRIP_FILE_SCHEMA)


def backfill_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the months and then their reissues, reading both published files after each run."""
    reader = Exports(spark, sf_dir)
    publish_dir = new_scratch_path(spark, "public")
    landing = new_landing(spark)
    dataset = new_dataset(spark, "taxi")
    dataset.commit({ZONES: Replace(reader.zones())})
    paths = (f"{publish_dir}/{SUMMARY_FILE}", f"{publish_dir}/{STATS_FILE}")
    run_dfs = []
    for source_table, expected_months in {
        "raw_trips": complete_months(CALENDAR),
        "reissued_trips": [],
    }.items():
        delivered_months = landing.deliver_trips(
            reader.table(source_table), expected_months
        )
        months = [
            month for month in complete_months(CALENDAR) if month in delivered_months
        ]
        monthly.backfill(landing, dataset, months, CALENDAR, MAP_BOROUGH, *paths)
        run_df = _read_published_rows(spark, *paths).select(
            F.lit(len(run_dfs) + 1).alias("run_no"), "*"
        )
        run_dfs.append(checkpoint(run_df))
    return union_all(run_dfs)


def _read_published_rows(
    spark: SparkSession, summary_path: str, stats_path: str
) -> DataFrame:
    weekly_df = FORMATS["csv"].reader(spark, SUMMARY_SCHEMA).load(summary_path)
    zone_stats_df = read_features(spark, stats_path, "zone string, num_trips bigint")
    return weekly_df.selectExpr(
        f"'{SUMMARY_FILE}' as file_name", "period as label", "num_trips", "total_amount"
    ).union(zone_stats_df.selectExpr(f"'{STATS_FILE}'", "zone", "num_trips", "null"))
