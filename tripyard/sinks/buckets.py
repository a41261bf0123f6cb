"""Tables hash-partitioned by key, so that an update rewrites only the affected buckets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.sinks.dataset import Dataset, ReplacePartitions

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 32


def with_bucket(df: DataFrame, key_col: str) -> DataFrame:
    """Add the partition column :data:`BUCKET_COLUMN` by hashing ``key_col``."""
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(key_col), NUM_BUCKETS))


def merge_into_buckets(
    dataset: Dataset,
    table_name: str,
    updates: DataFrame,
    key_col: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> ReplacePartitions:
    """Build a write that overwrites the affected buckets with ``merge_fn(existing, updates)``.

    Buckets without updates are neither read nor written. ``updates`` is evaluated more than once.
    """
    updates = with_bucket(updates, key_col)
    affected_buckets = [
        bucket for (bucket,) in updates.select(BUCKET_COLUMN).distinct().collect()
    ]
    existing = dataset.read(table_name, updates.schema).filter(
        F.col(BUCKET_COLUMN).isin(affected_buckets)
    )
    merged = merge_fn(existing, updates).hint("rebalance", BUCKET_COLUMN)
    return ReplacePartitions(merged, BUCKET_COLUMN, partitions=affected_buckets)
