"""Preconfigured entry points for the jobs and reports.

Each plan is a function ``(spark, sf_dir)``. It reads the exported source files in ``sf_dir``, runs
end to end with the settings below, and returns the result. Plans write their output to a new
directory under ``spark.checkpoint.dir``; call the jobs directly to write to your own dataset.

Plans that can be expressed in SQL have an equivalent DuckDB ``.sql`` file alongside them.
"""

import re
from collections.abc import Callable
from datetime import date
from importlib import import_module, resources
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.extract import Extractions
from tripyard.periods import DateRange
from tripyard.runtime import new_scratch_path
from tripyard.sinks.dataset import Dataset
from tripyard.sources.exports import Exports
from tripyard.sources.landing import Landing

# The reporting period and the borough shown on the map.
CALENDAR = DateRange(date(2023, 1, 1), date(2023, 4, 1))
MAP_BOROUGH = "Manhattan"


def new_dataset(spark: SparkSession, label: str) -> Dataset:
    """Create an empty dataset in the shared scratch space."""
    return Dataset(spark, new_scratch_path(spark, label))


def new_landing(spark: SparkSession) -> Landing:
    """Create an empty landing zone in the shared scratch space."""
    return Landing(spark, new_scratch_path(spark, "landing"))


def landed_responses(spark: SparkSession, sf_dir: str) -> Extractions:
    """Land and parse the exported log of HTTP attempts in the shared scratch space."""
    return Extractions(new_dataset(spark, "extractions")).land(
        Exports(spark, sf_dir).responses()
    )


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans (the public functions of this package's subpackages), keyed by name."""
    packages = (
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    )
    return {
        name: func
        for package in packages
        for name, func in getmembers(package, isfunction)
        if func.__module__ == package.__name__ and not name.startswith("_")
    }


def sql_text(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining each ``{{other}}`` reference as a subquery."""
    for package in resources.files(__name__).iterdir():
        sql_file = package / f"{name}.sql"
        if package.is_dir() and sql_file.is_file():
            template = sql_file.read_text("utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_text(match[1])})", template
            )
    raise LookupError(f"There is no {name}.sql")
