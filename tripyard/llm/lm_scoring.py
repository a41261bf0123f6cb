"""Document scoring with a context-mixing language model and a word-unigram baseline."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import (
    TokenizedBatch,
    group_structs_by_text,
    map_texts,
    iter_text_slices,
)
from tripyard.llm.context_mixing import BROADCAST_BITS, fit_mixing_model
from tripyard.llm.documents import select_keyed_text
from tripyard.llm.frequent import most_frequent
from tripyard.operators.joins import lookup_join
from tripyard.runtime import stage

COMMON_WORDS = 1 << 18

_MAX_COMMON_WORD_BYTES = 64
_SLICE_BYTES = 1 << 19
_WORD_STATS_SCHEMA = "n_words bigint, known bigint, log_counts double, rare array<struct<word binary, uses bigint>>"


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    broadcast_bits: int = BROADCAST_BITS,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Score each row of ``docs`` with models fitted on all of ``training``. Return ``doc_id`` and:

    - ``score``: context-mixing log10 probability of the text's bytes and end-of-sequence (EOS) marker;
    - ``bits_per_byte``: the corresponding cross-entropy, counting EOS as one byte;
    - ``n_tokens``: number of words split on ASCII whitespace, plus one EOS token;
    - ``n_known``: number of those tokens seen in training;
    - ``train_tokens``: total number of training tokens;
    - ``base_score``: log10 probability of the tokens under a unigram model with add-one smoothing
      and one extra type for all out-of-vocabulary tokens.

    Both models lowercase ASCII letters. Null text is treated as empty and contains only EOS. Rows
    with null or duplicate ids are trained on and scored as usual, and other columns are ignored.
    Texts are never truncated, and empty ``docs`` yields no rows. If ``training`` is empty, every
    token is out of vocabulary and ``base_score`` is zero.

    Counts for up to ``common_words`` short words are broadcast to avoid shuffling frequent words;
    the rest are joined. Costs for ``2 ** broadcast_bits`` byte n-grams are broadcast in the same
    way. Neither setting affects the results.
    """
    model = fit_mixing_model(training, broadcast_bits)
    partial_counts = training.select("text").mapInArrow(
        _count_words, "word binary, count bigint"
    )
    vocabulary = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocab_size, total_words = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    eos_count = training.count()
    denominator = total_words + eos_count + vocab_size + bool(eos_count) + 1

    common = docs.sparkSession.sparkContext.broadcast(
        _collect_common_words(vocabulary, common_words)
    )
    compute_stats = partial(_compute_word_stats, common=common)
    scored = stage(
        select_keyed_text(docs).select(
            F.monotonically_increasing_id().alias("row"),
            "doc.doc_id",
            (F.octet_length("text") + 1).alias("n_bytes"),
            model.sums("text").alias("grams"),
            map_texts("text", compute_stats, _WORD_STATS_SCHEMA, _SLICE_BYTES).alias(
                "sums"
            ),
        )
    )
    rare_word_stats = (
        lookup_join(
            scored.select("row", F.inline("sums.rare")), vocabulary, "word", small=False
        )
        .groupBy("row")
        .agg(
            F.expr("sum(uses) as known"),
            F.expr("sum(uses * log10(count + 1)) as log_counts"),
        )
    )
    rare_ngram_bits = model.rare_bits(scored.select("row", F.inline("grams.rare")))
    bits = F.expr("grams.bits + coalesce(bits, 0)")
    n_tokens = F.col("sums.n_words") + 1
    log_counts = F.expr("sums.log_counts + coalesce(log_counts, 0)") + math.log10(
        eos_count + 1
    )
    totals = scored.withColumns(
        {c: F.col(c).dropFields("rare") for c in ("grams", "sums")}
    )
    joined = totals.join(rare_word_stats, "row", "left").join(
        rare_ngram_bits, "row", "left"
    )
    return joined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.expr("sums.known + coalesce(known, 0)") + min(eos_count, 1)).alias(
            "n_known"
        ),
        F.lit(total_words + eos_count).cast("bigint").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(denominator)).alias("base_score"),
        (bits * -math.log10(2)).alias("score"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (texts for batch in batches for texts in iter_text_slices(batch[0])):
        word_ids, vocab = TokenizedBatch(texts).encoded()
        yield pa.record_batch(
            {"word": vocab.cast(pa.binary()), "count": np.bincount(word_ids)}
        )


def _collect_common_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words to the driver."""
    short_words = vocabulary.filter(F.length("word") <= _MAX_COMMON_WORD_BYTES)
    return most_frequent(short_words, limit).toArrow().combine_chunks()


def _compute_word_stats(texts: list[bytes], common: Broadcast) -> pa.Array:
    """Return per-text aggregates for broadcast words and term frequencies for all other words."""
    words = TokenizedBatch(texts)
    word_ids, vocab = words.encoded()
    counts = np.zeros(len(vocab) + 1, np.int64)
    common_ids = pc.index_in(common.value["word"], vocab.cast(pa.binary())).fill_null(
        len(vocab)
    )
    counts[common_ids.to_numpy()] = common.value["count"].to_numpy()
    is_common = counts[word_ids] > 0

    pairs, freqs = np.unique(
        (words.owners() * len(counts) + word_ids)[~is_common], return_counts=True
    )
    text_idx, rare_ids = np.divmod(pairs, len(counts))
    stats = {
        "n_words": words.counts(),
        "known": words.totals(is_common),
        "log_counts": words.totals(np.log10(counts + 1)[word_ids]),
        "rare": group_structs_by_text(
            text_idx, len(texts), word=vocab.take(rare_ids), uses=freqs
        ),
    }
    return pa.StructArray.from_arrays(list(stats.values()), list(stats))
