"""Row numbering, top-N and quantiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName
from tripyard.operators.joins import lookup_join
from tripyard.runtime import checkpoint


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle, which
    reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and ``previous`` (the prior row's ``order_by`` values) per group.

    With ``weight_col``, ``position`` is the cumulative weight up to and including the row.

    A plain window would sort each group in a single task. Instead, rows are evenly range
    partitioned, numbered per partition, and offset by their group's total in earlier partitions.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_block": F.spark_partition_id(), "_group": group_key}
        )
    )
    sort_key = F.struct(*order_by)
    weight_sum = F.sum(weight_col or F.lit(1))
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets_df = (
        partitioned_df.groupBy("_block", "_group")
        .agg(weight_sum.alias("size"), F.max(sort_key).alias("last"))
        .select(
            "_block",
            "_group",
            F.sum("size").over(offset_window).alias("_offset"),
            F.max("last").over(offset_window).alias("_last"),
        )
        .filter("_offset is not null")
    )
    partition_window = Window.partitionBy("_block", "_group").orderBy(*order_by)
    cumulative_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    return partitioned_df.join(
        F.broadcast(offsets_df), ["_block", "_group"], "left"
    ).select(
        *df.columns,
        (F.coalesce("_offset", F.lit(0)) + weight_sum.over(cumulative_window)).alias(
            "position"
        ),
        F.coalesce(F.lag(sort_key).over(partition_window), "_last").alias("previous"),
    )


def weighted_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's lower weighted ``median``. Supports high cardinality and null keys."""
    histogram_df = df.groupBy(F.struct(*keys).alias("group"), value_col).agg(
        F.sum(weight_col).alias(weight_col)
    )
    histogram_df = checkpoint(histogram_df)
    totals_df = checkpoint(
        histogram_df.groupBy("group").agg(F.sum(weight_col).alias("total"))
    )
    return (
        lookup_join(
            number_rows(histogram_df, ["group"], [value_col], weight_col),
            totals_df,
            "group",
        )
        .filter(f"2 * position >= total and 2 * (position - {weight_col}) < total")
        .select("group.*", F.col(value_col).alias("median"))
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    frequency_col: str | None = None,
) -> DataFrame:
    """Return ``num_rows`` and the exact nearest-rank percentiles for each group.

    Rows are pre-aggregated into a histogram to reduce skew from hot keys. This suits
    low-cardinality values, such as whole seconds. ``frequency_col`` holds each row's weight.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(frequency_col or F.lit(1)).alias("count"))
        .withColumns(
            {
                "covered": F.sum("count").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "num_rows": F.sum("count").over(unbounded_window),
            }
        )
    )
    scaled_cumulative = F.col("covered") * 100
    total = F.col("num_rows")
    return histogram_df.groupBy(*keys, "num_rows").agg(
        *(
            F.min(
                F.when(scaled_cumulative >= total * percentile, F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
