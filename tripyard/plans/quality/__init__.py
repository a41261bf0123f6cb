"""Plans that check trip data quality. Results use the source files' column names."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.trips import complete, deduplicate_trips, quarantine_invalid_trips
from tripyard.jobs.weekly import split_by_reissue
from tripyard.operators.merging import diff_rows
from tripyard.plans import new_dataset
from tripyard.reports import quality
from tripyard.schemas import STORED_TO_SOURCE_NAMES
from tripyard.sources.exports import Exports


def quarantine_bad_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store valid trips, quarantine invalid ones and count validation results per month."""
    reader = Exports(spark, sf_dir)
    return quarantine_invalid_trips(
        reader.trips(), reader.zones(), new_dataset(spark, "checked")
    )


def dedup_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate trips within and across files, and store the result."""
    trips_df = deduplicate_trips(
        Exports(spark, sf_dir).trips(), new_dataset(spark, "distinct")
    )
    return trips_df.withColumnsRenamed(STORED_TO_SOURCE_NAMES)


def stray_trips_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the count and total amount of trips that arrived in another month's file."""
    return quality.summarize_arrival_months(Exports(spark, sf_dir).trips())


def reissue_row_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the trips added or removed by a reissued file."""
    reader = Exports(spark, sf_dir)
    reissued_df = reader.trips("reissued_trips")
    replaced_df, _ = split_by_reissue(reader.trips(), reissued_df)
    return diff_rows(replaced_df, reissued_df).withColumnsRenamed(
        STORED_TO_SOURCE_NAMES
    )


def match_refunds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse and report unmatched refunds."""
    return quality.refund_matches(Exports(spark, sf_dir).trips()).withColumnsRenamed(
        STORED_TO_SOURCE_NAMES
    )


def fill_missing_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing distances, amounts and passenger counts with route medians, and flag them."""
    trips_df = complete(Exports(spark, sf_dir).trips(), new_dataset(spark, "completed"))
    return trips_df.withColumnsRenamed(STORED_TO_SOURCE_NAMES)


def trip_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of each monthly file to detect drift before loading."""
    return quality.profile_columns(
        Exports(spark, sf_dir).table("raw_trips"), "file_month"
    )
