"""Sums, rounding and hashes that are independent of row partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName, as_column

# At or above this magnitude, a double cannot represent every whole number of cents exactly.
_EXACT_CENTS_LIMIT = 2.0**53 / 100


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def finite_sum(value: ColumnOrName) -> Column:
    """Sum the finite values in a group, returning 0 if there are none.

    Whole cents are summed separately from the fractional remainders. This keeps monetary totals
    exact regardless of partitioning or batching, with the performance of double arithmetic.
    """
    value = as_column(value)
    cents = F.when(F.abs(value) < _EXACT_CENTS_LIMIT, F.rint(value * 100)).otherwise(
        0.0
    )
    remainder = F.when(is_finite(value), value - cents / 100)
    return F.coalesce(F.sum(cents) / 100 + F.sum(remainder), F.lit(0.0))


def round_two_decimals(value: ColumnOrName) -> Column:
    """Round to two decimal places using half-even rounding."""
    value = as_column(value)
    return F.when(
        F.abs(value) < _EXACT_CENTS_LIMIT, F.rint(value * 100) / 100
    ).otherwise(value)


def truncate_to_long(value: ColumnOrName) -> Column:
    """Truncate toward zero, returning null on 64-bit overflow."""
    return as_column(value).try_cast("bigint")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit row hash. ``xxhash64`` skips nulls, so null flags are hashed as well."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
