"""Select the most frequent entries of a count table for broadcasting."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` top rows by ``count``, using a histogram cutoff to avoid a sort."""
    bucket = F.floor(F.log2("count") * 8)
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(num_rows for _, num_rows in histogram)
    top_buckets = [
        row[0] for row, total in zip(histogram, running_totals) if total <= limit
    ]
    return counts.filter(bucket.isin(top_buckets))
