"""Conform source data to a declared schema using lossless casts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripyard.functions.temporal import to_utc_ntz
from tripyard.functions.text import quoted
from tripyard.schemas import ColumnSpec

_INT_RANGE = f"between {-(2**31)} and {2**31 - 1}"


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def conform(df: DataFrame, columns: Sequence[ColumnSpec]) -> ValidationResult:
    """Select, rename and cast the declared columns, matching names case-insensitively.

    Other columns are dropped. A row is rejected if any of its casts would be lossy. Rejected rows
    keep their values as strings, so rejects from files with different types can share one table.
    """
    source_columns = {name.lower(): (name, data_type) for name, data_type in df.dtypes}
    missing = [
        column.source
        for column in columns
        if column.source.lower() not in source_columns
    ]
    if missing:
        raise ValueError(f"The source lacks the columns {missing}.")

    cast_exprs = []
    string_exprs = []
    lossy_conditions = {}
    for column in columns:
        name, source_type = source_columns[column.source.lower()]
        source = quoted(name)
        if (source_type, column.data_type) == ("timestamp", "timestamp_ntz"):
            df = df.withColumn(name, to_utc_ntz(source))
        elif source_type != column.data_type:
            lossy_conditions[column.name] = _lossy_cast_condition(
                source, source_type, column.data_type
            )
        cast_exprs.append(
            f"try_cast({source} as {column.data_type}) as {quoted(column.name)}"
        )
        string_exprs.append(f"cast({source} as string) as {quoted(column.name)}")

    any_lossy = (
        " or ".join(f"({cond})" for cond in lossy_conditions.values()) or "false"
    )
    failed_cols = "".join(
        f", if({cond}, '{name}', null)" for name, cond in lossy_conditions.items()
    )
    reason = f"concat('does not fit: ', concat_ws(', '{failed_cols})) as reason"
    return ValidationResult(
        df.filter(f"({any_lossy}) is not true").selectExpr(*cast_exprs),
        df.filter(any_lossy).selectExpr(*string_exprs, reason),
    )


def _lossy_cast_condition(source: str, source_type: str, target_type: str) -> str:
    if (source_type, target_type) == ("bigint", "int"):
        # A range predicate is pushed down to Parquet, so the reject scan skips valid row groups.
        return f"{source} not {_INT_RANGE}"
    cast_fails = f"{source} is not null and try_cast({source} as {target_type}) is null"
    if target_type == "int":
        return (
            f"{cast_fails} or try_cast({source} as int) != try_cast({source} as double)"
        )
    return cast_fails
