"""File formats with the reader and writer options needed for a lossless round trip."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.functions import ColumnOrName
from tripyard.sinks.files import write_single_file


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its reader and writer options."""

    source: str
    read_options: dict[str, str] = field(default_factory=dict)
    write_options: dict[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        """Return a reader for files with the given schema."""
        return (
            spark.read.format(self.source).schema(schema).options(**self.read_options)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that fails if the output directory already exists."""
        options = dict(self.write_options)
        if self.source == "csv":
            df = df.select(*_format_csv_columns(df))
        for name, data_type in df.dtypes:
            if (self.source, data_type) == ("parquet", "timestamp_ntz"):
                # Skip dictionary encoding: timestamps rarely repeat, so Parquet would discard it.
                options[f"parquet.enable.dictionary#{name}"] = "false"
        return df.write.format(self.source).options(**options)


def publish_csv(df: DataFrame, order_by: Sequence[ColumnOrName], path: str) -> None:
    """Write a summary table as a single sorted CSV file with a header, overwriting ``path``."""
    line = F.to_csv(F.struct(*_format_csv_columns(df)), FORMATS["csv"].write_options)
    lines_df = df.withColumn("text", F.concat(line, F.lit("\n")))
    write_single_file(lines_df, order_by, path, head=",".join(df.columns) + "\n")


def _format_csv_columns(df: DataFrame) -> list[Column]:
    return [
        (
            _format_plain_decimal(df[name]).alias(name)
            if data_type == "double"
            else df[name]
        )
        for name, data_type in df.dtypes
    ]


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as ``18495110.72`` instead of ``1.849511072E7``, unless precision is lost."""
    fixed_point = number.try_cast("decimal(18,2)")
    is_exact = fixed_point.cast("double") == number
    return F.when(is_exact, fixed_point.cast("string")).otherwise(number.cast("string"))


FORMATS = {
    "parquet": FileFormat("parquet"),
    "json": FileFormat("json", {"mode": "FAILFAST"}, {"ignoreNullFields": "false"}),
    "geojson": FileFormat(
        "json",
        {"mode": "FAILFAST", "multiLine": "true"},
        {"ignoreNullFields": "false", "maxRecordsPerFile": "1"},
    ),
    "csv": FileFormat(
        "csv",
        {
            "header": "true",
            "enforceSchema": "false",
            "escape": '"',
            "multiLine": "true",
            "mode": "FAILFAST",
            # An empty field is null anyway; this keeps a quoted empty string from being null too.
            "nullValue": "\0",
        },
        {
            "header": "true",
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    ),
}
