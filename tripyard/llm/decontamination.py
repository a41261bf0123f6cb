"""Detect and remove benchmark contamination using suffix arrays over the training text.

Each task splits its documents into shards, builds a word-level suffix array for each shard and
binary-searches it for every suffix of every benchmark item. Document text is not shuffled and words
are not hashed, so matches are exact.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import SLICE_BYTES, TokenizedBatch, map_texts, concat_ranges
from tripyard.llm.documents import drop_documents, select_keyed_text
from tripyard.llm.suffix_array import SuffixArray
from tripyard.runtime import checkpoint

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_OOV_CODE = -1
_MATCHES_SCHEMA = (
    "n_words bigint, item_ids array<string>, "
    "matches array<struct<start bigint, length bigint, item_id string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Find the passages in each document that match benchmark items ``(item_id, text)``.

    Words are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters. A match is
    ``window_words`` or more consecutive words of an item, or all words of a shorter item.
    In addition to ``doc_id`` and ``n_words``, the result has:

    - ``n_hit``: the number of words covered by any match;
    - ``item_ids``: the distinct ids of all matched items, as sorted strings;
    - ``matches``: the ``start`` and ``length`` in words of each maximal match, with one item id;
    - ``longest_match``: the maximum match length, or zero.

    Null and empty texts never match. An item with a null id is matched but omitted from
    ``item_ids``. Duplicate rows each get the same result, and other columns are ignored.
    Texts are never truncated. Empty ``docs`` produce no rows, and an empty benchmark produces no
    matches.

    The benchmark is measured and broadcast in blocks of about ``block_bytes``, each of which needs
    one pass over the documents. Larger shards are more efficient for a large benchmark, but use
    40 bytes of memory per byte of text.
    """
    results = _find_matches(docs, benchmark, window_words, block_bytes, shard_bytes)
    return results.select(
        "doc.doc_id",
        "n_words",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        "item_ids",
        "matches",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match.

    All other rows, including duplicates, are returned unchanged.
    """
    results = _find_matches(docs, benchmark, window_words, block_bytes, shard_bytes)
    return drop_documents(
        docs, checkpoint(results.filter("size(matches) > 0").select("doc"))
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    def search_block(block: Broadcast) -> DataFrame:
        search_shard = partial(_search_shard, block=block, window_words=window_words)
        result = map_texts("text", search_shard, _MATCHES_SCHEMA, shard_bytes)
        return (
            select_keyed_text(docs)
            .select("doc", result.alias("found"))
            .select("doc", "found.*")
        )

    def merge_arrays(name: str) -> Column:
        return F.sort_array(F.array_union(name, F.coalesce(f"more.{name}", name)))

    results, *remaining_results = map(search_block, _blocks(benchmark, block_bytes))
    for block_df in remaining_results:
        hits = (
            block_df.filter("size(matches) > 0")
            .selectExpr("doc", "struct(*) as more")
            .distinct()
        )
        joined = results.join(hits, "doc", "left")
        merged_columns = {name: merge_arrays(name) for name in ("item_ids", "matches")}
        results = joined.withColumns(merged_columns).drop("more")
    return results


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[Broadcast]:
    """Broadcast the benchmark in blocks of (item ids, item word bounds, word codes, vocabulary)."""
    items = benchmark.selectExpr("string(item_id) as item_id", "binary(text) as text")
    items = checkpoint(items.filter("text is not null").distinct())
    total_bytes = items.selectExpr(
        "sum(length(text) + coalesce(length(item_id), 0))"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    blocks = []
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = TokenizedBatch(block["text"].to_pylist(), _SEPARATORS)
        payload = (block["item_id"].to_pylist(), words.bounds, *words.encoded())
        blocks.append(items.sparkSession.sparkContext.broadcast(payload))
    return blocks


def _search_shard(
    texts: list[bytes], block: Broadcast, window_words: int
) -> list[dict]:
    words = TokenizedBatch(texts, _SEPARATORS)
    codes, vocabulary = words.encoded()
    text_indices = np.arange(len(texts))
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    index = SuffixArray(
        np.insert(codes, words.bounds[1:], len(vocabulary) + text_indices)
    )
    pos_to_text = np.repeat(text_indices, words.counts() + 1)

    item_ids, item_bounds, *item_words = block.value
    pattern = np.insert(
        _remap_codes(*item_words, vocabulary), item_bounds[1:], _OOV_CODE
    )
    item_sizes = np.diff(item_bounds)
    pos_to_item = np.repeat(np.arange(len(item_ids)), item_sizes + 1)
    min_lengths = np.minimum(item_sizes, window_words)[pos_to_item]

    longest, longest_item = np.zeros((2, len(pos_to_text)), np.int64)
    window_items = defaultdict(set)
    for length, starts, low, high in index.search(pattern, window_words):
        for hit in np.flatnonzero(min_lengths[starts] == length):
            window_items[low[hit], high[hit]].add(item_ids[pos_to_item[starts[hit]]])
        matches = np.flatnonzero(min_lengths[starts] <= length)
        matches = matches[np.unique(low[matches], return_index=True)[1]]
        occurrences = high[matches] - low[matches]
        positions = index.order[concat_ranges(low[matches], occurrences)]
        longest[positions] = length
        longest_item[positions] = np.repeat(pos_to_item[starts[matches]], occurrences)

    results = [
        {"n_words": count, "item_ids": set(), "matches": []} for count in words.counts()
    ]
    for (low, high), matched_ids in window_items.items():
        for text_index in np.unique(pos_to_text[index.order[low:high]]):
            results[text_index]["item_ids"] |= matched_ids - {None}
    for pos in _maximal_match_starts(longest):
        text_index = pos_to_text[pos]
        start = pos - text_index - words.bounds[text_index]
        results[text_index]["matches"].append(
            (start, longest[pos], item_ids[longest_item[pos]])
        )
    return [result | {"item_ids": sorted(result["item_ids"])} for result in results]


def _remap_codes(
    codes: np.ndarray, source_vocab: pa.Array, target_vocab: pa.Array
) -> np.ndarray:
    return (
        pc.index_in(source_vocab, target_vocab).fill_null(_OOV_CODE).to_numpy()[codes]
    )


def _maximal_match_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start positions of matches that are not contained in an earlier match."""
    starts = np.flatnonzero(lengths)
    max_ends = np.maximum.accumulate(starts + lengths[starts])
    return starts[np.diff(max_ends, prepend=0) > 0]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["start"] + match["length"])
        newly_covered = max_end - F.greatest(acc["reach"], match["start"])
        return F.struct(
            (acc["size"] + newly_covered).alias("size"), max_end.alias("reach")
        )

    return F.aggregate(matches, F.expr("struct(0L as size, 0L as reach)"), add_match)[
        "size"
    ]
