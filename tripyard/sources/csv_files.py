"""Strict CSV reader that flags lines with malformed quoting, which Spark would parse leniently."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import evaluate_once
from tripyard.functions.text import parse_csv_line

_POSITION_TYPES = ("string", "bigint", "bigint")


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the named columns as strings, plus the raw ``line`` and a ``reason`` if it is malformed.

    ``path`` is a file, or a directory of part files with the header in the first. Fields may
    not span lines. Blank lines are skipped.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        ).alias("place"),
    )
    header, header_position = lines_df.select(
        F.min_by("line", "place"), F.min("place")
    ).collect()[0]
    header_names = [name.lower() for name in next(csv.reader([header or ""]))]
    missing = [name for name in required if name.lower() not in header_names]
    if missing:
        raise ValueError(f"The header of {path} lacks {missing}.")

    def extract_field(name: str) -> Column:
        index = header_names.index(name.lower()) if name.lower() in header_names else -1
        return F.get("fields", index).alias(name)

    position_literals = (
        F.lit(value).cast(dtype)
        for value, dtype in zip(header_position, _POSITION_TYPES)
    )
    reason = F.when(F.isnull("fields"), "bad_quoting").when(
        F.size("fields") != len(header_names), "bad_field_count"
    )
    return (
        lines_df.filter(
            (F.col("line") != "") & (F.col("place") != F.struct(*position_literals))
        )
        .select("line", evaluate_once(parse_csv_line("line")).alias("fields"))
        .select(
            *map(extract_field, [*required, *optional]), "line", reason.alias("reason")
        )
    )
