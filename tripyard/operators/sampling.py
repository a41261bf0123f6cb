"""Deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import row_hash
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import top_per_group
from tripyard.runtime import checkpoint

# Hash buckets per sampled row. Roughly one input row in this many is shuffled.
_BUCKETS_PER_DRAW = 20


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, adding ``weight``, the row count each represents.

    Sampling is uniform within a stratum, and duplicate rows are separate candidates. Randomness
    comes from value hashes, so row order, partitioning and task retries do not affect the sample.

    The first pass counts rows per hash bucket and randomly assigns each bucket a quota. The
    second pass samples only from buckets with a quota, so most rows are never shuffled.
    """
    columns = df.columns
    bucket_id = F.pmod(row_hash(columns, seed), F.lit(size * _BUCKETS_PER_DRAW))
    # Wrap the stratum in a struct to make the join key null-safe.
    bucketed_df = df.withColumns(
        {"_stratum": F.struct(stratum_col), "_slot": bucket_id}
    )
    bucket_keys = ["_stratum", "_slot"]

    bucket_counts_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_members"))
        .withColumn("_total", F.sum("_members").over(Window.partitionBy("_stratum")))
        .withColumn("_identity", row_hash(bucket_keys, seed))
    )
    quotas_df = (
        _sample_groups(bucket_counts_df, ["_stratum"], size)
        .groupBy(*bucket_keys, "_total")
        .count()
    )
    candidates_df = (
        lookup_join(
            bucketed_df,
            checkpoint(quotas_df.withColumnRenamed("count", "_quota")),
            bucket_keys,
        )
        .groupBy(*columns, *bucket_keys, "_total", "_quota")
        .agg(F.count("*").alias("_members"))
        .withColumn("_identity", row_hash(columns, seed))
    )
    return (
        _sample_groups(candidates_df, bucket_keys, size)
        .filter("_rank <= _quota")
        .select(
            *columns, (F.col("_total") / F.least("_total", F.lit(size))).alias("weight")
        )
    )


def _sample_groups(groups_df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Sample up to ``size`` members per key without replacement, given ``_members`` per group.

    Members are ranked by exponentially distributed arrival times. With k members left, a group's
    next arrival has rate k, so arrivals can be generated in order, at most ``size`` per group.
    """
    arrival_index = F.col("_arrived")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("_identity", arrival_index), 11) + 1
    ) / 2.0**53
    interarrival_time = -F.log(uniform) / (F.col("_members") - arrival_index)

    first_arrivals_df = groups_df.withColumn("_arrived", F.lit(0)).withColumn(
        "_time", interarrival_time
    )
    earliest_df = top_per_group(
        first_arrivals_df, keys, ["_time", "_identity"], size, "_rank"
    )
    max_arrivals = F.least("_members", size + 1 - F.col("_rank")).cast("int")
    group_window = Window.partitionBy(*keys, "_rank").orderBy(arrival_index)
    arrivals_df = earliest_df.withColumn(
        "_arrived", F.explode(F.sequence(F.lit(0), max_arrivals - 1))
    )
    arrival_times_df = arrivals_df.withColumn(
        "_time", F.sum(interarrival_time).over(group_window)
    )
    return top_per_group(arrival_times_df, keys, ["_time", "_identity"], size, "_rank")
