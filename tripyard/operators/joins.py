"""Skew-tolerant joins between large DataFrames and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.runtime import checkpoint, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.tripyard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that tolerates skewed join keys in ``df``.

    ``lookup`` is measured first. Up to ``spark.tripyard.broadcastBytes`` it is broadcast and
    ``df`` is not shuffled; beyond that, the hot keys are salted. The lookup is evaluated twice, so
    checkpoint it if it is expensive. To measure it only once for several joins, pass the result of
    :func:`fits_broadcast` as ``small``; pass False for a lookup that grows with ``df``.

    Data that is already aggregated by the join key has no skew and needs only a plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined with how={how!r}.")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup) if small is None else small:
        return df.join(F.broadcast(lookup), keys, how)
    return _salted_join(df, lookup, keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, measured as uncompressed JSON, is within the broadcast limit."""
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").collect()[0][0]
    return (size_bytes or 0) <= _broadcast_limit(df)


def sparse_join(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left join wide rows with a low match rate, shuffling only the candidate matches."""
    candidates, unmatched = split_by_keys(df, lookup.select(on))
    return candidates.join(lookup, on, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys``.

    Uses a Bloom filter, stored as a table of 64-bit words capped at the broadcast limit. The false
    positive rate is about 1%, and higher once the filter is saturated. Matching is null-safe.
    ``keys`` is evaluated twice.
    """
    if not set(keys.dtypes) <= set(df.dtypes):
        raise ValueError(f"The rows lack some of the key columns {keys.dtypes}.")
    num_words = max(
        1,
        min(keys.count() // _KEYS_PER_WORD, _broadcast_limit(keys) // _BYTES_PER_WORD),
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12, 18)
    )

    def with_bloom_bits(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_hash", F.xxhash64(*keys.columns)).withColumns(
            {"_word": F.expr(f"(_hash >>> 24) % {num_words}"), "_bits": F.expr(bitmask)}
        )

    bloom_filter = (
        with_bloom_bits(keys).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    probed = with_bloom_bits(df).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.expr("(coalesce(_set, 0) & _bits) = _bits")
    return probed.filter(may_match).select(df.columns), probed.filter(
        ~may_match
    ).select(df.columns)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with salting, giving each key one salt bucket per shuffle partition it would fill."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("_key")).count()
    partition_size = counts.select(F.sum("count") / num_partitions).scalar()
    # Fewer than `num_partitions` keys can exceed the mean partition size, bounding this broadcast.
    hot_keys = F.broadcast(
        checkpoint(
            counts.select(
                "_key", F.ceil(F.col("count") / partition_size).alias("_parts")
            ).filter("_parts > 1")
        )
    )
    num_buckets = F.coalesce("_parts", F.lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_parts")

    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted_df = with_salt(df, F.spark_partition_id() % num_buckets)
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
