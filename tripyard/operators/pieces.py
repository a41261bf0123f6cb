"""Split large values into chunks to keep the Arrow batches sent to Python workers small.

Spark caps a batch at 10,000 rows or 64 MiB, and both limits are set by the caller's session.
With one chunk per row, a batch stays near 10 MB regardless of value size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName, as_column

CHUNK_BYTES = 1_024


def split_into_chunks(
    df: DataFrame, content_col: ColumnOrName, keep_cols: Sequence[str] = ("*",)
) -> DataFrame:
    """Split the bytes of ``content_col`` into consecutive rows, each with one chunk in ``piece``.

    ``row`` is a struct of ``keep_cols`` on a value's last chunk and null otherwise. Null or empty
    content produces a single, final chunk. Reassemble the chunks before any filter or shuffle.
    """

    def to_chunks(value: Column) -> Column:
        size = F.greatest(F.length(value), F.lit(1))
        return F.transform(
            F.sequence(F.lit(1), size, F.lit(CHUNK_BYTES)),
            lambda start: F.struct(
                F.substring(value, start, CHUNK_BYTES).alias("piece"),
                F.when(start > size - CHUNK_BYTES, F.col("row")).alias("row"),
            ),
        )

    # Each read of a binary column copies the full value, while a lambda argument is read in place.
    content_array = F.array(as_column(content_col).cast("binary")).alias("boxed")
    wrapped_df = df.select(content_array, F.struct(*keep_cols).alias("row"))
    return wrapped_df.select(F.inline(F.transform("boxed", to_chunks)[0]))
