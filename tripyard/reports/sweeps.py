"""Benchmark reports for parameter sweeps over ingestion worker counts and buffer sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import is_finite
from tripyard.operators.joins import lookup_join
from tripyard.runtime import checkpoint

WORKER_SETTINGS = ("extract_workers", "normalize_workers", "load_workers")
# Buffer sizes benchmarked in extraction sweeps.
BUFFER_SIZES = (1, 200, 5_000, 10_000)


def get_fastest_runs(runs: DataFrame) -> DataFrame:
    """Return each sweep's fastest run and the number of tied runs, breaking ties by lowest index."""
    settings = [*WORKER_SETTINGS, "buffer_max_items"]
    runs_by_time = (
        _filter_timed_runs(runs)
        .groupBy("sweep_id", "execution_time")
        .agg(
            F.min("run_index").alias("run_index"),
            *(F.min_by(name, "run_index").alias(name) for name in settings),
            F.count("*").alias("num_tied"),
        )
    )
    columns = ["run_index", *settings, "execution_time", "num_tied"]
    return runs_by_time.groupBy("sweep_id").agg(
        *(F.min_by(name, "execution_time").alias(name) for name in columns)
    )


def highlight_fastest(runs: DataFrame) -> DataFrame:
    """Flag each sweep's fastest runs, and null out worker counts and execution time for the rest."""
    best_times = (
        _filter_timed_runs(runs)
        .groupBy("sweep_id")
        .agg(F.min("execution_time").alias("best_time"))
    )
    is_fastest = F.expr("(execution_time = best_time) is true")
    return lookup_join(runs, checkpoint(best_times), "sweep_id", "left").select(
        "run_index",
        "sweep_id",
        is_fastest.alias("is_fastest"),
        *(
            F.when(is_fastest, F.col(c)).alias(c)
            for c in (*WORKER_SETTINGS, "execution_time")
        ),
    )


def pivot_extract_times(
    runs: DataFrame, buffer_sizes: Sequence[int] = BUFFER_SIZES
) -> DataFrame:
    """Average extract-only run times per sweep and worker count, pivoted by buffer size."""
    finite_time = F.when(is_finite("execution_time"), F.col("execution_time"))
    pivot_exprs = [
        F.avg(F.when(F.col("buffer_max_items") == size, finite_time)).alias(
            f"buffer_{size}"
        )
        for size in buffer_sizes
    ]
    return (
        _filter_extract_only_runs(runs)
        .groupBy("sweep_id", "extract_workers")
        .agg(*pivot_exprs)
    )


def compute_extract_speedups(runs: DataFrame) -> DataFrame:
    """Compute extraction speedup and efficiency per buffer size and worker count across sweeps.

    Sweeps run under different conditions, so each configuration is compared only with the
    single-worker baseline from the same sweep. ``speedup`` is the geometric mean of these ratios.
    """
    mean_times = (
        _filter_extract_only_runs(runs)
        .filter(is_finite("execution_time") & (F.col("execution_time") > 0))
        .groupBy("sweep_id", "buffer_max_items", "extract_workers")
        .agg(F.avg("execution_time").alias("seconds"))
    )
    baseline_window = Window.partitionBy("sweep_id", "buffer_max_items")
    baseline_seconds = F.expr("max(if(extract_workers = 1, seconds, null))").over(
        baseline_window
    )
    return (
        mean_times.withColumn("ratio", baseline_seconds / F.col("seconds"))
        .filter("ratio is not null")
        .groupBy("buffer_max_items", "extract_workers")
        .agg(
            F.count("*").alias("num_sweeps"),
            F.exp(F.avg(F.log("ratio"))).alias("speedup"),
        )
        .withColumn("efficiency", F.try_divide("speedup", "extract_workers"))
    )


def _filter_extract_only_runs(runs: DataFrame) -> DataFrame:
    return runs.filter("normalize_workers is null and load_workers is null")


def _filter_timed_runs(runs: DataFrame) -> DataFrame:
    return runs.filter("execution_time is not null and not isnan(execution_time)")
