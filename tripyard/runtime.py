"""Spark session setup, shared scratch space and reliable checkpoints that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.filesystem import HadoopDirectory

CONCURRENT_JOBS = 8
MIN_TASK_BYTES = 1 << 20

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("tripyard")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=spark_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/tripyard/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet to allow column pruning.

    Iterative joins also need this. A checkpoint retains its plan's size estimate, which multiplies
    with every join until planning takes longer than execution. Files report their actual size.
    """
    spark = rows.sparkSession
    staging_dir = HadoopDirectory(spark, new_scratch_path(spark, "stage"))
    rows.write.parquet(staging_dir.path)
    # Coalesce to avoid one task per small file, which would produce even smaller files downstream.
    num_partitions = staging_dir.total_bytes() // MIN_TASK_BYTES + 1
    return (
        spark.read.schema(rows.schema)
        .parquet(staging_dir.path)
        .coalesce(num_partitions)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Inputs with enough partitions to use most cores are returned unchanged, avoiding a large shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each action gets a copy of the caller's local properties because Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
