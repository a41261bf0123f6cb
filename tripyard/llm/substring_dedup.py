"""Cross-document passage deduplication using paragraph-level MinHash banding.

Paragraphs whose signatures collide in a band are verified by exact Jaccard similarity, and each
connected component is kept only in its first document. A paragraph is a line of ``min_words`` words
or more, or several shorter lines *joined* to that length using content-defined boundaries. Joining
may include unrelated neighbouring lines, so such a paragraph keeps its unique prefix and suffix.

Paragraph matching misses passages that are embedded in a longer paragraph or wrapped differently.
To find those, every sliding window of ``min_words`` words is also checked for exact matches, with
its minimum hash as its only band. Consecutive windows usually share that band and are merged into
one segment (see the ``stretches`` column), which reduces the row count to a sixteenth.

Identical paragraphs are deduplicated before any search, and only texts with a collision are reread.
Words, shingles and windows are compared by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import (
    TokenizedBatch,
    matrix_to_list_array,
    map_texts,
    range_sums,
    concat_ranges,
    rolling_hashes,
    sliding_reduce,
)
from tripyard.llm.documents import first_document, select_keyed_text
from tripyard.llm.minhash import Banding, find_candidate_ids, find_similarity_edges
from tripyard.operators.components import connected_components
from tripyard.operators.joins import lookup_join, split_by_keys
from tripyard.operators.ordering import first_per_group
from tripyard.runtime import checkpoint, stage

_SPAN_SCHEMA = "start int, end int, content bigint"
_SKETCH_SCHEMA = (
    f"paragraphs array<struct<{_SPAN_SCHEMA}, joined boolean, bands array<bigint>>>, "
    f"stretches array<struct<{_SPAN_SCHEMA}, band bigint>>"
)
_TRIMMED_SCHEMA = (
    "text string, removed array<struct<start int, end int>>, n_removed_words bigint"
)


@dataclass(frozen=True)
class RepetitionRule:
    """Criteria for a duplicate: ``min_words`` consecutive matching words, or a paragraph at least
    that long whose shingle Jaccard similarity with another reaches ``threshold``."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "Shingles must fit into a passage, and the threshold into (0, 1]."
            )


def find_repeated_passages(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Return the byte ranges ``start`` to ``end`` that each ``doc`` shares with another document,
    and the ``keeper`` document that retains them. Ranges within a document may overlap.
    """
    texts = select_keyed_text(docs)
    banding = Banding.tuned(rule.threshold, rule.recall)
    sketch = map_texts(
        "text", lambda batch: _sketch_texts(batch, rule, banding), _SKETCH_SCHEMA
    )
    sketches = stage(
        texts.select("doc", sketch.alias("sketch")).select("doc", "sketch.*")
    )
    similar = _find_similar_paragraphs(
        texts, sketches.select("doc", F.inline("paragraphs")), rule
    )
    exact = _find_duplicate_windows(
        texts, sketches.select("doc", F.inline("stretches")), rule
    )
    return similar.unionByName(exact)


def remove_repeated_passages(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing passages found in an earlier document.

    Words are split on ASCII whitespace and compared with A-Z lowercased. A passage is kept in the
    document with the smallest id, nulls last. Repeats within one document are kept. Also returns:

    - ``has_repeats``: whether the document shares a passage, even one that it retains;
    - ``removed``: the byte ranges removed from the original text;
    - ``n_removed_words``: the number of words in those ranges;
    - ``kept_in``: the ids of the documents that retain the removed passages.

    Null texts become empty strings. Duplicate rows count as one document and get the same result.
    Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    is_duplicate = F.col("doc") != F.col("keeper")
    removals = checkpoint(
        find_repeated_passages(docs, rule)
        .groupBy("doc")
        .agg(
            F.sort_array(
                F.collect_set(F.when(is_duplicate, F.struct("start", "end")))
            ).alias("spans"),
            F.sort_array(
                F.collect_set(F.when(is_duplicate, F.col("keeper.doc_id")))
            ).alias("kept_in"),
        )
    )
    candidates, unmatched = split_by_keys(
        select_keyed_text(docs), removals.select("doc")
    )
    trimmed = F.udf(_remove_spans, _TRIMMED_SCHEMA, useArrow=True)(
        "text", "spans.start", "spans.end"
    )
    return (
        candidates.join(removals, "doc", "left")
        .select("doc", "kept_in", trimmed.alias("cut"))
        .select("doc", "kept_in", "cut.*")
        .unionByName(unmatched, allowMissingColumns=True)
        .selectExpr(
            "doc.doc_id",
            "text",
            "kept_in is not null as has_repeats",
            "coalesce(n_removed_words, 0) as n_removed_words",
            "coalesce(removed, array()) as removed",
            "coalesce(kept_in, array()) as kept_in",
        )
    )


def _find_similar_paragraphs(
    texts: DataFrame, paragraphs: DataFrame, rule: RepetitionRule
) -> DataFrame:
    candidate_ids = find_candidate_ids(
        paragraphs.selectExpr("content as id", "bands")
    ).toDF("content")
    candidates, _ = split_by_keys(paragraphs, checkpoint(candidate_ids))
    distinct = first_per_group(candidates, ["content"], ["doc", "start"])
    shingles = map_texts(
        "piece", lambda batch: _shingle_sets(batch, rule), "array<bigint>"
    )
    shingle_sets = _with_span_bytes(texts, distinct).select(
        F.col("content").alias("id"), "bands", shingles.alias("elements")
    )
    # Deduplicate by id, since duplicate rows of a document each produce the same span.
    edges = find_similarity_edges(
        first_per_group(shingle_sets, ["id"], ["id"]), rule.threshold
    )
    components = connected_components(edges).toDF("content", "component")
    labelled = lookup_join(
        paragraphs.drop("bands"), components, "content", "left", small=False
    )
    content = F.coalesce("component", "content").alias("content")
    is_multiline_match = F.expr("joined and component is not null as ragged")
    spans = stage(labelled.select("doc", "start", "end", content, is_multiline_match))
    return _trim_unique_ends(
        texts, stage(_find_cross_document_spans(spans, "content", "ragged")), rule
    )


def _trim_unique_ends(
    texts: DataFrame, matches: DataFrame, rule: RepetitionRule
) -> DataFrame:
    """Trim each ``ragged`` span marked for removal to its first and last duplicate shingle.
    A shingle is a duplicate if an earlier document has it in the same component."""
    needs_trim = F.expr("ragged and doc != keeper")
    members, _ = split_by_keys(matches, matches.filter(needs_trim).select("content"))
    shingles = _span_windows(rule.shingle_words).alias("shingles")
    shingle_spans = (
        stage(_with_span_bytes(texts, members).select(*matches.columns, shingles))
        .select(*matches.columns, F.explode("shingles").alias("shingle"))
        .withColumn("content", F.xxhash64("content", "shingle.content"))
    )
    first_docs = shingle_spans.groupBy("content").agg(first_document().alias("first"))
    trimmed = (
        lookup_join(
            shingle_spans.filter(needs_trim), first_docs, "content", small=False
        )
        .filter("doc != first")
        .groupBy("doc", "start", "keeper")
        .agg(F.min("shingle.start").alias("low"), F.max("shingle.end").alias("high"))
        .selectExpr("doc", "start + low as start", "start + high as end", "keeper")
    )
    keeper = F.when(needs_trim, F.col("doc")).otherwise(F.col("keeper")).alias("keeper")
    return matches.select("doc", "start", "end", keeper).unionByName(trimmed)


def _find_duplicate_windows(
    texts: DataFrame, segments: DataFrame, rule: RepetitionRule
) -> DataFrame:
    candidates = checkpoint(_filter_candidate_spans(segments, "band"))
    full_matches = checkpoint(_find_cross_document_spans(candidates))

    # At passage boundaries, different segments share a band and may share some of their windows.
    band_flags = candidates.groupBy("band").agg(
        F.expr("min(content) != max(content) as mixed")
    )
    unresolved, _ = split_by_keys(
        candidates, checkpoint(band_flags.filter("mixed").select("band"))
    )
    unresolved = unresolved.join(
        full_matches.filter("doc != keeper"), ["doc", "start"], "left_anti"
    )
    windows = _span_windows(rule.min_words)
    windowed = _with_span_bytes(texts, unresolved).select(
        "doc", "start", windows.alias("windows")
    )
    window_spans = (
        stage(windowed)
        .select("doc", F.col("start").alias("offset"), F.inline("windows"))
        .selectExpr("doc", "offset + start as start", "offset + end as end", "content")
    )
    return full_matches.unionByName(_find_cross_document_spans(window_spans))


def _filter_candidate_spans(spans: DataFrame, column: str) -> DataFrame:
    """Return spans whose ``column`` value occurs more than once, plus a few false positives."""
    duplicate_keys = spans.groupBy(column).count().filter("count > 1").select(column)
    return split_by_keys(spans, checkpoint(duplicate_keys))[0]


def _find_cross_document_spans(spans: DataFrame, *columns: str) -> DataFrame:
    """Return spans whose ``content`` occurs in several documents, with the first as ``keeper``."""
    flags = spans.groupBy("content").agg(
        F.expr("min(xxhash64(doc)) != max(xxhash64(doc)) many")
    )
    candidates = stage(
        split_by_keys(spans, checkpoint(flags.filter("many").select("content")))[0]
    )
    first_docs = candidates.groupBy("content").agg(
        first_document().alias("keeper"), F.expr("min(doc) != max(doc) as many")
    )
    first_docs = checkpoint(first_docs.filter("many").drop("many"))
    matches = lookup_join(candidates, first_docs, "content", small=False)
    return matches.select("doc", "start", "end", "keeper", *columns)


def _with_span_bytes(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's bytes as the ``piece`` column."""
    span = F.struct(*spans.drop("doc").columns)
    spans_by_doc = checkpoint(
        spans.groupBy("doc").agg(F.collect_set(span).alias("spans"))
    )
    candidates, _ = split_by_keys(texts, spans_by_doc.select("doc"))
    return (
        candidates.join(spans_by_doc, "doc")
        .selectExpr("doc", "binary(text) as bytes", "spans")
        .select("doc", "bytes", F.inline("spans"))
        .select(
            *spans.columns, F.expr("substring(bytes, start + 1, end - start) as piece")
        )
    )


def _span_windows(size: int) -> Column:
    return map_texts(
        "piece",
        lambda batch: _hash_windows(batch, size),
        f"array<struct<{_SPAN_SCHEMA}>>",
    )


def _sketch_texts(
    texts: list[bytes], rule: RepetitionRule, banding: Banding
) -> pa.Array:
    words = TokenizedBatch(texts)
    hashes = words.hashes()
    first, last, is_multiline = _find_paragraph_bounds(
        texts, words, hashes, rule.min_words
    )

    shingles = rolling_hashes(hashes, rule.shingle_words)
    sizes = last - first + 2 - rule.shingle_words
    paragraphs = words.spans(
        first,
        last,
        content=range_sums(shingles, first, first + sizes).view(np.int64),
        joined=is_multiline,
        bands=matrix_to_list_array(
            banding.sign(shingles[concat_ranges(first, sizes)], sizes)
        ),
    )
    segments = _build_segments(words, hashes, rule.min_words)
    return pa.StructArray.from_arrays(
        [paragraphs, segments], ["paragraphs", "stretches"]
    )


def _find_paragraph_bounds(
    texts: list[bytes], words: TokenizedBatch, hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each paragraph's first and last word index, and whether it spans multiple lines."""
    line_ends = np.flatnonzero(
        np.frombuffer(b"\n".join([*texts, b""]), np.uint8) == ord("\n")
    )
    next_words = np.append(0, np.searchsorted(words.places, line_ends))
    lines, newline_counts = np.unique(next_words, return_counts=True)
    long_lines = np.flatnonzero(np.diff(lines) >= min_words)
    runs = np.union1d(words.bounds, lines[[long_lines, long_lines + 1]])

    run = np.searchsorted(runs, lines[:-1], side="right")
    interior = np.flatnonzero(
        np.minimum(lines[:-1] - runs[run - 1], runs[run] - lines[:-1]) >= min_words
    )
    breaks = lines[interior]
    # Rank blank lines first, then rank by the hashes of the two words around each break.
    ranks = (hashes[breaks - 1] ^ hashes[breaks]) >> 1
    ranks |= (newline_counts[interior] == 1).astype(np.uint64) << 63
    bounds = np.union1d(runs, _find_local_minima(breaks, ranks, min_words))
    valid = np.diff(bounds) >= min_words
    return (
        bounds[:-1][valid],
        bounds[1:][valid] - 1,
        np.diff(np.searchsorted(lines, bounds))[valid] > 1,
    )


def _find_local_minima(
    positions: np.ndarray, ranks: np.ndarray, radius: int
) -> np.ndarray:
    """Return sorted positions that rank lowest at distances below ``radius``, earliest on ties."""
    suppressed = np.zeros(len(positions), bool)
    for lag in range(1, radius):
        near = positions[lag:] - positions[:-lag] < radius
        later_lower = ranks[lag:] < ranks[:-lag]
        suppressed[:-lag] |= near & later_lower
        suppressed[lag:] |= near & ~later_lower
    return positions[~suppressed]


def _build_segments(words: TokenizedBatch, hashes: np.ndarray, size: int) -> pa.Array:
    # Shingles span two fifths of a window so that common phrases do not cause collisions.
    shingle_size = max(1, size * 2 // 5)
    starts = _window_starts(words, size)
    bands = sliding_reduce(
        rolling_hashes(hashes, shingle_size), size - shingle_size + 1, np.minimum
    )[starts]
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (np.diff(bands) != 0) | (np.diff(words.owners()[starts]) != 0)
    first = starts[is_start]
    last = starts[np.roll(is_start, -1)]
    content = range_sums(rolling_hashes(hashes, size), first, last + 1).view(np.int64)
    return words.spans(
        first, last + size - 1, content=content, band=bands[is_start].view(np.int64)
    )


def _hash_windows(texts: list[bytes], size: int) -> pa.Array:
    words = TokenizedBatch(texts)
    starts = _window_starts(words, size)
    content = rolling_hashes(words.hashes(), size)[starts].view(np.int64)
    return words.spans(starts, starts + size - 1, content=content)


def _shingle_sets(texts: list[bytes], rule: RepetitionRule) -> list[np.ndarray]:
    words = TokenizedBatch(texts)
    shingles = rolling_hashes(words.hashes(), rule.shingle_words).view(np.int64)
    ends = words.bounds[1:] - rule.shingle_words + 1
    return [np.unique(shingles[start:end]) for start, end in zip(words.bounds, ends)]


def _window_starts(words: TokenizedBatch, size: int) -> np.ndarray:
    """Return the start index of every window of ``size`` words that fits within one text."""
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts() - size + 1, 0))


def _remove_spans(text: str, starts: list[int] | None, ends: list[int] | None) -> tuple:
    """Remove sorted spans, stripping whitespace on only one side of each to avoid merging lines."""
    data, removed = text.encode(), []
    for start, end in zip(starts or (), ends or ()):
        if removed and not data[removed[-1][1] : start].strip():
            removed[-1] = removed[-1][0], max(end, removed[-1][1])
        else:
            removed.append((start, end))
    bounds = [0, *(offset for span in removed for offset in span), len(data)]
    chunks = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    for i in range(len(removed)):
        if chunks[i].rstrip(b" \t")[-1:] in (b"", b"\n") and chunks[i + 1].strip():
            chunks[i + 1] = chunks[i + 1].lstrip()
        else:
            chunks[i] = chunks[i].rstrip()
    n_removed_words = sum(len(data[start:end].split()) for start, end in removed)
    return b"".join(chunks).decode(), removed, n_removed_words
