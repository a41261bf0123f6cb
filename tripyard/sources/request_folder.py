"""Poll a folder of JSON files into a DataFrame.

Spark's file readers skip empty files and names that start with ``.`` or ``_``, and they treat
subfolders like ``year=2022`` as partitions. To avoid this, a single task lists the folder and the
files are then read in parallel.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.filesystem import HadoopDirectory
from tripyard.functions.temporal import to_utc_ntz
from tripyard.operators.per_record import flat_map_records
from tripyard.runtime import checkpoint
from tripyard.sinks.files import TaskFolder

_LISTING_SCHEMA = "filename string, mtime_micros bigint"


def poll_folder(spark: SparkSession, folder: str, poll_id: int) -> DataFrame:
    """Snapshot each ``*.json`` file directly in the folder, with its UTC mtime and content.

    The folder itself is listed as ``.``, so that polling an empty folder still produces a row.
    ``body`` is null for files that are not valid UTF-8.
    """
    uri = HadoopDirectory(spark, folder).uri

    def list_files(_: dict) -> Iterator[dict]:
        for name, mtime_nanos in TaskFolder(uri).modification_times().items():
            if name.endswith(".json"):
                yield {"filename": name, "mtime_micros": mtime_nanos // 1_000}

    def read_file(entry: dict) -> list[dict]:
        try:
            with TaskFolder(uri).open(entry["filename"]) as stream:
                return [entry | {"content": stream.read()}]
        except FileNotFoundError:
            return []

    single_row = spark.range(1, numPartitions=1)
    listing = flat_map_records(single_row, list_files, _LISTING_SCHEMA)
    repartitioned = listing.repartition(
        spark.sparkContext.defaultParallelism, "filename"
    )
    file_entries = flat_map_records(
        repartitioned, read_file, f"{_LISTING_SCHEMA}, content binary"
    ).select(
        "filename",
        to_utc_ntz(F.timestamp_micros("mtime_micros")).alias("mtime"),
        F.lit(True).alias("is_file"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )
    now = to_utc_ntz(F.current_timestamp())
    folder_entry = single_row.select(F.lit("."), now, F.lit(False), F.lit(None))
    # Files may change at any time, so checkpoint to read them exactly once.
    return checkpoint(
        file_entries.union(folder_entry).withColumn(
            "poll_id", F.lit(poll_id).cast("bigint")
        )
    )
