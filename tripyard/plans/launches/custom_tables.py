"""Example table functions to use as templates: one DataFrame-based and one row-wise."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.per_record import flat_map_records


def agencies(crew: DataFrame) -> DataFrame:
    """Count crew members and seats flown per agency, grouping names case-insensitively."""
    totals = F.struct(
        F.count("*").alias("members"), F.sum(F.array_size("launches")).alias("seats")
    )
    return crew.groupBy(F.lower("agency").alias("name")).agg(totals.alias("total"))


def rocket_stacks(rockets: DataFrame) -> DataFrame:
    """Return one row per rocket stage, numbered bottom-up, with the engine count above it."""
    schema = "rocket_id string, stage struct<number int, engines_above bigint>, tags array<string>"
    return flat_map_records(rockets.select("id", "stages"), _rocket_stage_rows, schema)


def _rocket_stage_rows(rocket: dict) -> Iterator[dict]:
    stages = [stage or {} for stage in rocket["stages"] or []]
    for stage_number, stage in enumerate(stages, start=1):
        engines_above = sum(
            upper.get("engines") or 0 for upper in stages[stage_number:]
        )
        yield {
            "rocket_id": rocket["id"],
            "stage": {"number": stage_number, "engines_above": engines_above},
            "tags": stage.get("tags"),
        }
