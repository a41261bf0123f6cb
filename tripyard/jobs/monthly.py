"""Monthly job that downloads and loads the source files, then publishes the map layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripyard.jobs.trips import TRIPS, load_months, complete_months
from tripyard.jobs.weekly import publish_summary, update_weeks
from tripyard.jobs.zones import (
    ZONES,
    publish_map_layer,
    publish_stats_file,
    publish_zone_stats,
    replace_zones,
)
from tripyard.periods import DateRange
from tripyard.runtime import checkpoint
from tripyard.sinks.dataset import Dataset
from tripyard.sources.http import HttpClient, download
from tripyard.sources.landing import ZONE_FILE_NAME, Landing, trip_file_name


def download_sources(
    landing: Landing,
    months: Sequence[str],
    trips_url: str,
    zones_url: str,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Download monthly trip files and the zones CSV into a new delivery, and return each status.

    ``trips_url`` contains a ``{month}`` placeholder. If a download fails, the file from an earlier
    delivery remains in use.
    """
    files = [
        (trips_url.replace("{month}", month), trip_file_name(month)) for month in months
    ]
    files.append((zones_url, ZONE_FILE_NAME))
    manifest = landing.spark.createDataFrame(files, "url string, target string")
    delivery = landing.new_delivery()
    report = checkpoint(download(manifest, delivery.path, client))
    if delivery.names():
        landing.publish(delivery)
    return report


def refresh(
    landing: Landing,
    dataset: Dataset,
    date_range: DateRange,
    borough: str,
    file_schema: str | None = None,
) -> DataFrame:
    """Load the range's months and the zones, then rebuild a borough's statistics and map layer.

    Months whose files are already loaded are skipped, so an interrupted run can resume.
    Returns the statistics.
    """
    load_months(landing, dataset, complete_months(date_range), file_schema)
    zones = replace_zones(landing, dataset)
    stats = publish_zone_stats(dataset.read(TRIPS), zones, dataset, borough)
    publish_map_layer(dataset)
    return stats


def backfill(
    landing: Landing,
    dataset: Dataset,
    months: Sequence[str],
    summary_range: DateRange,
    borough: str,
    summary_path: str,
    stats_path: str,
) -> None:
    """Force a reload of ``months``, recompute the weeks in ``summary_range``, and publish the
    weekly CSV and the borough's GeoJSON. The zones must already be loaded.

    Each output file is replaced only once the new one is complete, so it is never partial.
    """
    load_months(landing, dataset, months, force=True)
    update_weeks(dataset.read(TRIPS), dataset, summary_range.weeks())
    publish_zone_stats(dataset.read(TRIPS), dataset.read(ZONES), dataset, borough)
    publish_summary(dataset, summary_path)
    publish_stats_file(dataset, stats_path)
