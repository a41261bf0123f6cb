"""Query plans for analyzing ingestion run timings."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.reports import sweeps
from tripyard.sources.exports import Exports


def fastest_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the fastest worker configuration in each parameter sweep."""
    return sweeps.get_fastest_runs(Exports(spark, sf_dir).table("load_runs"))


def mask_slower_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mask the slower runs in each sweep so that a chart can highlight the fastest."""
    return sweeps.highlight_fastest(Exports(spark, sf_dir).table("load_runs"))


def extract_time_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each sweep's extraction time by worker count and buffer size."""
    return sweeps.pivot_extract_times(Exports(spark, sf_dir).table("load_runs"))


def extract_worker_speedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute extraction speedup by worker count across sweeps to show diminishing returns."""
    return sweeps.compute_extract_speedups(Exports(spark, sf_dir).table("load_runs"))
