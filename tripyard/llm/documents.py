"""Document keys, and helpers for filtering and deduplicating documents by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName
from tripyard.operators.joins import split_by_keys
from tripyard.operators.ordering import first_per_group

WHITESPACE = " \t\n\v\f\r"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a deterministic fold in ``[0, num_folds)`` for train/test splits. Null ids get 0."""
    return F.crc32(null_to_empty(doc_id.cast("string"))) % num_folds


def document_key() -> Column:
    """Build the ``doc`` join key from the id and a text hash. It is joinable even with null ids."""
    return F.struct(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("doc")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and ``text``, both non-null."""
    return docs.select(document_key(), null_to_empty("text").alias("text"))


def first_document(*order_by: Column) -> Column:
    """Return a group's first ``doc`` by ``order_by``, then by id (nulls last), then by hash."""
    return F.min(F.struct(*order_by, F.isnull("doc.doc_id"), "doc"))["doc"]


def drop_documents(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc`` is in ``drop_keys``. Most retained rows avoid the shuffle."""
    candidates, unmatched = split_by_keys(_pack_columns(docs), drop_keys.select("doc"))
    return unmatched.unionByName(candidates.join(drop_keys, "doc", "left_anti")).select(
        "row.*"
    )


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return all rows not in ``members (doc, kept)``, plus one row per member marked ``kept``."""
    candidates, unmatched = split_by_keys(_pack_columns(docs), members.select("doc"))
    deduplicated = first_per_group(
        candidates, ["doc"], [F.xxhash64(F.col("row").cast("string"))]
    )
    representatives = deduplicated.join(members.filter("not kept"), "doc", "left_anti")
    return unmatched.unionByName(representatives).select("row.*")


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions with internal columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))
