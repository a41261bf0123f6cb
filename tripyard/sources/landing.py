"""The landing zone for monthly trip files and the zones CSV.

Files are stored in the root or in *deliveries*: subdirectories named ``delivery-<number>...``, of
which the last by name takes precedence. A delivery is visible once it has the ``PUBLISHED`` marker,
so data is written in place and never renamed. A large "file" may be a directory of part files::

    landing/taxi_trips_2023-01.parquet
    landing/delivery-000002-5b1f09ce/file_month=2023-02/part-00000....parquet
    landing/delivery-000002-5b1f09ce/PUBLISHED

A republished month therefore gets a new path, which streams detect, and nothing is overwritten.
"""

import re
import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.filesystem import HadoopDirectory
from tripyard.schemas import MONTH_COLUMN
from tripyard.sinks.dataset import HIVE_DEFAULT_PARTITION, list_partition_folders
from tripyard.sinks.formats import FORMATS

# Names of the upstream source files in the landing zone.
TRIP_FILE_NAME = "taxi_trips_{month}.parquet"
ZONE_FILE_NAME = "taxi_zones.csv"

_DELIVERY_PREFIX = "delivery-"
_PUBLISHED_MARKER = "PUBLISHED"
# Extracts the URL-encoded month from a source file name or a Spark partition directory name.
_MONTH_PATTERN = (
    rf"(?:^|/)(?:taxi_trips_(?=[^/]*\.parquet(?:/|$))|{MONTH_COLUMN.source}=)([^/]*)"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandedFile(NamedTuple):
    """A file's path, and a signature that changes whenever the file is delivered again."""

    path: str
    signature: str


def trip_file_name(month: str) -> str:
    """Return the trip file name for a month."""
    return TRIP_FILE_NAME.format(month=quote(month, safe=""))


def with_file_month(df: DataFrame, output_column: str) -> DataFrame:
    """Add the month parsed from each row's source file path, or null if it is not a trip file."""
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    matches = F.regexp_extract_all(path_suffix, F.lit(_MONTH_PATTERN))
    encoded = F.col(output_column)
    # The month is URL-encoded twice: once in the file name and again in the file's URI.
    decoded = F.url_decode(F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%252B"))))
    month = F.when(encoded == HIVE_DEFAULT_PARTITION, "").when(
        encoded.contains("%"), decoded
    )
    encoded_df = df.withColumn(
        output_column, F.substring_index(F.get(matches, 0), ".parquet", 1)
    )
    return encoded_df.withColumn(output_column, month.otherwise(encoded))


class Landing:
    """Finds, streams and delivers the files under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)

    def trip_files(
        self, months: Collection[str] | None = None
    ) -> dict[str, LandedFile]:
        """Return the latest file for each available month, optionally filtered to ``months``."""
        paths_by_month = {
            unquote(match[1].removesuffix(".parquet")).replace(
                HIVE_DEFAULT_PARTITION, ""
            ): path
            for name, path in self._published()
            if (match := re.match(_MONTH_PATTERN, name))
        }
        selected_months = (
            paths_by_month if months is None else paths_by_month.keys() & months
        )
        return {
            month: self._describe(paths_by_month[month]) for month in selected_months
        }

    def zone_file(self) -> LandedFile:
        """Return the latest zones CSV."""
        relative_path = dict(self._published()).get(ZONE_FILE_NAME)
        if relative_path is None:
            raise FileNotFoundError(f"No {ZONE_FILE_NAME} in {self.folder.path}")
        return self._describe(relative_path)

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the ``file_month`` of each new trip file, and a null for each newly
        published delivery. File contents are not read."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trip_glob = TRIP_FILE_NAME.format(month="*")
        delivery_globs = (trip_glob, f"{MONTH_COLUMN.source}=*", _PUBLISHED_MARKER)
        globs = ",".join(
            [trip_glob, *(f"{_DELIVERY_PREFIX}*/{glob}" for glob in delivery_globs)]
        )
        files_df = reader.load(f"{self.folder.path}/{{{globs}}}")
        return with_file_month(files_df, MONTH_COLUMN.source).select(
            MONTH_COLUMN.source
        )

    def deliver_trips(
        self, raw_trips_df: DataFrame, months: Iterable[str] = ()
    ) -> list[str]:
        """Land one file per ``file_month`` in a single pass, and return the months delivered.

        Each of ``months`` gets a file even if it has no rows.
        """
        delivery = self.new_delivery()
        FORMATS["parquet"].writer(raw_trips_df).save(
            delivery.path, partitionBy=MONTH_COLUMN.source
        )
        written_months = set(
            list_partition_folders(delivery, MONTH_COLUMN.source).values()
        )
        empty_months = set(months) - written_months
        for month in empty_months:
            empty_df = raw_trips_df.drop(MONTH_COLUMN.source).limit(0)
            empty_df.write.parquet(f"{delivery.path}/{trip_file_name(month)}")
        self.publish(delivery)
        return sorted(written_months | empty_months)

    def deliver_zones(self, lines_df: DataFrame) -> None:
        """Land the zones CSV from its ``(line_no, line)`` rows."""
        delivery = self.new_delivery()
        lines_df.orderBy("line_no").select("line").write.text(
            f"{delivery.path}/{ZONE_FILE_NAME}"
        )
        self.publish(delivery)

    def new_delivery(self) -> HadoopDirectory:
        """Return a new delivery directory, which readers ignore until :meth:`publish` is called."""
        last_number = max(
            (int(name.split("-")[1]) for name in self._deliveries()), default=0
        )
        name = f"{_DELIVERY_PREFIX}{last_number + 1:06d}-{uuid.uuid4().hex[:8]}"
        return HadoopDirectory(self.spark, f"{self.folder.path}/{name}")

    def publish(self, delivery: HadoopDirectory) -> None:
        """Write the marker file that makes a delivery visible to readers."""
        delivery.create_text(_PUBLISHED_MARKER, "This delivery is complete.\n")

    def _deliveries(self) -> list[str]:
        pattern = re.compile(rf"{_DELIVERY_PREFIX}\d+(-.*)?")
        return list(filter(pattern.fullmatch, self.folder.names()))

    def _published(self) -> list[tuple[str, str]]:
        """List the name and root-relative path of each published file, oldest delivery first."""
        listings = {
            subdir: self.folder.names(subdir) for subdir in ["", *self._deliveries()]
        }
        return [
            (name, f"{subdir}/{name}".lstrip("/"))
            for subdir, names in listings.items()
            if not subdir or _PUBLISHED_MARKER in names
            for name in names
        ]

    def _describe(self, relative_path: str) -> LandedFile:
        return LandedFile(
            f"{self.folder.path}/{relative_path}", self.folder.signature(relative_path)
        )
