"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Documents whose fingerprints are within a small Hamming distance are linked, and each connected
component is a group. Fingerprints are deduplicated first, so exact duplicates add no search cost.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripyard.functions import ColumnOrName
from tripyard.llm.batches import map_texts
from tripyard.llm.documents import (
    first_document,
    keep_representatives,
    select_keyed_text,
)
from tripyard.llm.gray_index import find_hamming_edges
from tripyard.operators.components import connected_components
from tripyard.operators.joins import lookup_join
from tripyard.runtime import checkpoint

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# Matches the seed of Spark's xxhash64, so that a shingle's hash can be reproduced in SQL.
_SEED = 42


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts. A text shorter than a shingle is one shingle, and a text with no words hashes to zero.
    """
    return map_texts(
        text, lambda texts: [_simhash(t, shingle_words) for t in texts], "bigint"
    )


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept``.

    A group takes the id of its kept document: the one with the smallest id, nulls last. Null and
    empty texts have fingerprint zero and are matched like any other. Duplicate rows all count
    towards the group size and get the same result. Other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    return _group_near_duplicates(docs, shingle_words, max_bits).selectExpr(
        "doc.doc_id",
        "fingerprint",
        "keeper.doc_id as component_id",
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return one unchanged row for each document that :func:`mark_near_duplicates` keeps."""
    members = _group_near_duplicates(docs, shingle_words, max_bits).filter(
        "group_size > 1"
    )
    return keep_representatives(
        docs, checkpoint(members.select("doc", "kept").distinct())
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    fingerprints = checkpoint(
        select_keyed_text(docs).select(
            "doc", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(find_hamming_edges(fingerprints, max_bits)).toDF(
        "fingerprint", "component"
    )
    labelled = lookup_join(fingerprints, components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    groups = labelled.groupBy("component").agg(
        first_document().alias("keeper"), F.count("*").alias("group_size")
    )
    return (
        lookup_join(
            labelled, checkpoint(groups.filter("group_size > 1")), "component", "left"
        )
        .withColumn("keeper", F.coalesce("keeper", "doc"))
        .withColumn("kept", F.col("doc") == F.col("keeper"))
        .fillna(1, ["group_size"])
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
