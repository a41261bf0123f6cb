"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripyard import plans
from tripyard.jobs import (
    downloads,
    ingest,
    inventory,
    launches,
    monthly,
    requests,
    weekly,
)
from tripyard.jobs.extract import Extractions
from tripyard.jobs.gate import RefusedLoad, accepted_loads, enforce_audit
from tripyard.jobs.trips import TRIPS, load_months, complete_months
from tripyard.jobs.zones import ZONES, publish_stats_file, replace_zones
from tripyard.periods import DateRange
from tripyard.runtime import build_session
from tripyard.sinks.dataset import Dataset
from tripyard.sources.landing import Landing
from tripyard.sources.request_folder import poll_folder
from tripyard.streaming.trips import stream_monthly_loads


def download(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the monthly trip files for a date range and the zones CSV to the landing zone."""
    landing = Landing(spark, args.landing)
    months = complete_months(_get_date_range(args))
    report = monthly.download_sources(landing, months, args.trips_url, args.zones_url)
    failed_urls = [
        row.url for row in report.filter("last_status is distinct from 200").collect()
    ]
    if failed_urls:
        raise SystemExit(f"Could not download: {', '.join(sorted(failed_urls))}")
    return report


def load_trips(spark: SparkSession, args: Namespace) -> None:
    """Load the given months from the landing zone into the trips table."""
    landing = Landing(spark, args.landing)
    dataset = Dataset(spark, args.dataset)
    loaded_months = load_months(landing, dataset, args.month_keys, force=args.force)
    print("Loaded:", ", ".join(loaded_months) or "nothing new")


def load_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the zones table with the CSV from the landing zone."""
    return replace_zones(Landing(spark, args.landing), Dataset(spark, args.dataset))


def refresh_months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a range of months and the zones, then rebuild a borough's statistics and map."""
    landing = Landing(spark, args.landing)
    dataset = Dataset(spark, args.dataset)
    stats = monthly.refresh(landing, dataset, _get_date_range(args), args.borough)
    if args.publish:
        publish_stats_file(dataset, args.publish)
    return stats


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Reload months, then publish the range's weekly CSV and a borough's GeoJSON at fixed paths."""
    landing = Landing(spark, args.landing)
    dataset = Dataset(spark, args.dataset)
    paths = args.csv, args.geojson
    monthly.backfill(
        landing, dataset, args.month_keys, _get_date_range(args), args.borough, *paths
    )


def watch_trips(spark: SparkSession, args: Namespace) -> None:
    """Load monthly files as they arrive."""
    landing = Landing(spark, args.landing)
    dataset = Dataset(spark, args.dataset)
    stream_monthly_loads(landing, dataset, args.interval).awaitTermination()


def update_weeks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the complete weeks in a date range into the weekly summary."""
    trips = Dataset(spark, args.source).read(TRIPS)
    dataset = Dataset(spark, args.dataset)
    if args.existing_csv:
        weekly.import_summary(args.existing_csv, dataset)
    summary = weekly.update_weeks(trips, dataset, _get_date_range(args).weeks())
    if args.publish:
        weekly.publish_summary(dataset, args.publish)
    return summary


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count a borough's trips by hour and weekday over a date range."""
    dataset = Dataset(spark, args.dataset)
    return requests.publish_profile(
        *_read_taxi_tables(spark, args), dataset, args.borough, _get_date_range(args)
    )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Poll the request directory once and process new and modified request files."""
    dataset = Dataset(spark, args.dataset)
    poll = poll_folder(spark, args.requests, requests.last_served_poll(dataset) + 1)
    requests.serve(poll, *_read_taxi_tables(spark, args), dataset, args.outputs)


def ingest_launches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the launch API's collections and, if they pass the audit, load them as tables."""
    raw_dataset = Dataset(spark, args.raw)
    derived_tables = launches.DERIVED_FROM_RECORDS
    urls = [
        (name, f"{args.base_url.rstrip('/')}/{name}") for name in launches.RESOURCES
    ]
    responses = downloads.fetch_load(
        spark.createDataFrame(urls, ["resource", "url"]), raw_dataset
    )
    extractions = Extractions(raw_dataset).land(responses)
    latest_load = extractions.loads(complete_only=False)[-1]
    try:
        enforce_audit(extractions, latest_load, launches.RESOURCES, derived_tables)
    except RefusedLoad as error:
        if error.failed_urls or not args.allow_empty:
            raise SystemExit(f"{error} Nothing was stored; see {args.raw}.") from error
    loads = extractions.loads() if args.allow_empty else accepted_loads(extractions)
    if args.mode == "snapshot":
        snapshots = ingest.snapshot_loads(
            extractions, args.dataset, "load", derived_tables, loads
        )
        *_, dataset = snapshots.values()
    else:
        dataset = Dataset(spark, args.dataset)
        write_loads = (
            ingest.append_loads if args.mode == "append" else ingest.replace_with_latest
        )
        write_loads(extractions, dataset, derived_tables, loads)
    return inventory.row_counts(dataset).orderBy("load_id", "table_name")


def tables(spark: SparkSession, args: Namespace) -> None:
    """List a dataset's tables, their data directories and any unused directories."""
    dataset = Dataset(spark, args.dataset)
    for name in dataset.tables:
        print(name, *dataset.folders(name), sep="\n  ")
    print("(unused)", *dataset.unused_folders(), sep="\n  ")


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over a dataset's tables."""
    Dataset(spark, args.dataset).create_views()
    return spark.sql(args.query)


def plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined plan on a directory of exported tables."""
    return plans.catalog()[args.name](spark, args.exports)


_ARGUMENTS = {
    "--landing": {"help": "folder where source files arrive"},
    "--dataset": {"help": "folder of the dataset that the command keeps"},
    "--source": {"help": "folder of the dataset with the trips and zones tables"},
    "--start": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "--end": {"type": date.fromisoformat, "help": "day after the last one"},
    "--borough": {"default": plans.MAP_BOROUGH},
    "--trips-url": {"help": "url of a monthly file, with {month} for YYYY-MM"},
    "--zones-url": {"help": "url of the zones CSV"},
    "--interval": {"default": None, "help": "keep watching, such as every '5 minutes'"},
    "--existing-csv": {
        "default": None,
        "help": "summary to start from if there is none yet",
    },
    "--requests": {"help": "folder of request files"},
    "--outputs": {"help": "folder for the reports"},
    "--base-url": {"help": "url under which the collections lie"},
    "--raw": {"help": "folder of the dataset with the raw responses"},
    "--mode": {"default": "append", "choices": ["append", "replace", "snapshot"]},
    "--exports": {"help": "folder of exported Parquet tables"},
    "--save": {"default": None, "help": "new folder for the result as Parquet"},
    "--force": {
        "default": False,
        "action": "store_true",
        "help": "load unchanged files too",
    },
    "--publish": {
        "default": None,
        "help": "path of a single file to replace by the result",
    },
    "--csv": {"help": "path of the weekly summary to replace"},
    "--geojson": {"help": "path of the zone statistics to replace"},
    "--allow-empty": {
        "default": False,
        "action": "store_true",
        "help": "accept empty tables",
    },
    "month_keys": {
        "nargs": "+",
        "type": lambda key: key[:7],
        "help": "YYYY-MM or YYYY-MM-DD",
    },
    "query": {},
    "name": {
        "choices": sorted(plans.catalog()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}

_COMMANDS = {
    download: "--landing --start --end --trips-url --zones-url",
    load_trips: "--landing --dataset --force month_keys",
    load_zones: "--landing --dataset",
    refresh_months: "--landing --dataset --start --end --borough --publish",
    backfill: "--landing --dataset --start --end --borough --csv --geojson month_keys",
    watch_trips: "--landing --dataset --interval",
    update_weeks: "--source --dataset --start --end --existing-csv --publish",
    profile: "--source --dataset --borough --start --end",
    serve: "--source --dataset --requests --outputs",
    ingest_launches: "--base-url --raw --dataset --mode --allow-empty",
    tables: "--dataset",
    sql: "--dataset --save query",
    plan: "name --exports --save",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Options without a default are required."""
    parser = argparse.ArgumentParser(prog="tripyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, save=None)
        for argument in arguments.split():
            options = _ARGUMENTS[argument]
            if argument.startswith("--"):
                options = {"required": "default" not in options, **options}
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or show the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripyard").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(40, truncate=40)


def _get_date_range(args: Namespace) -> DateRange:
    return DateRange(args.start, args.end)


def _read_taxi_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    source = Dataset(spark, args.source)
    return source.read(TRIPS), source.read(ZONES)
