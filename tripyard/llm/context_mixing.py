"""A byte-level language model based on logistic context mixing (Mahoney, 2005).

Text is predicted bit by bit. Each *predictor* looks up how often a 0 and a 1 followed its context:
a fixed number of preceding bytes and the earlier bits of the current byte. A *mixer* computes a
weighted sum of their log odds, and a *gate* selects the weight set based on the context counts. An
adaptive probability map (APM) then calibrates the result.

The prediction for a byte depends only on its *n-gram*: the byte plus its longest context. Spark
therefore counts n-grams across the corpus, and bit-level work runs once per distinct n-gram.
Contexts are hash-partitioned into *shards*, whose number scales with the number of n-grams. Within
a shard, contexts are compared in full, so hash collisions cannot affect the counts. The mixer and
APM are trained online in each shard, predicting before each update, and the parameters are then
averaged (McDonald, Hall and Mann, 2010). The model does not depend on the input partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName
from tripyard.llm.batches import (
    GOLDEN_RATIO_64,
    group_structs_by_text,
    map_texts,
    iter_text_slices,
)
from tripyard.llm.frequent import most_frequent
from tripyard.operators.joins import lookup_join
from tripyard.runtime import stage

# Context length of each predictor, in bytes.
ORDERS = (1, 2, 3, 4, 5)
# An n-gram and its cost take 16 bytes, so this broadcasts at most 32 MiB.
BROADCAST_BITS = 21

# This byte never occurs in UTF-8. It terminates each text and pads its initial context.
_END_MARKER = b"\xff"
_MAX_ORDER = max(ORDERS)
_PRIOR_COUNT = 0.2
_MAX_LOG_ODDS = 12
_COUNT_THRESHOLDS = (1, 3, 16, 128)
_NUM_GATES = (len(_COUNT_THRESHOLDS) + 1) ** 2 * 2
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 2
_LEARNING_RATE = 0.05

_SLICE_BYTES = 1 << 18
_CACHE_BITS = 21
# Contexts are sharded by a suffix of this many bytes. Counts for shorter contexts are broadcast.
_SHARD_ORDER = 3
_NGRAMS_PER_SHARD = 1 << 15
_NGRAMS_PER_STEP = 256
_NGRAMS_PER_BATCH = 2_048
_NGRAM_SUMS_SCHEMA = "bits double, rare array<struct<gram bigint, uses bigint>>"


class _Predictor:
    """Counts for one context order, stored as prefix sums over the sorted n-grams."""

    def __init__(self, order: int, ngrams: pa.Table) -> None:
        self._mask = 256 ** (order + 1) - 1
        self._keys, inverse = np.unique(
            ngrams["gram"].to_numpy() & self._mask, return_inverse=True
        )
        self._totals = np.append(
            0.0, np.bincount(inverse, ngrams["count"].to_numpy()).cumsum()
        )

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the context's zero and one counts for each bit of each n-gram's last byte."""
        range_sizes = 256 >> np.arange(9)
        starts = (ngrams & self._mask)[:, None] & -range_sizes
        lower, upper = self._totals[
            np.searchsorted(self._keys, [starts, starts + range_sizes])
        ]
        # How often the context was followed by the byte's first 0, 1, ... 8 bits.
        prefix_counts = upper - lower
        total = prefix_counts[:, :-1].ravel()
        matching = prefix_counts[:, 1:].ravel()
        ones = np.where(_bits(ngrams), matching, total - matching)
        return np.column_stack([total - ones, ones])


class ContextCounts:
    """Exact context counts for a corpus's ``text`` column, stored in the n-gram table ``grams``."""

    def __init__(self, docs: DataFrame) -> None:
        partial_counts = docs.select("text").mapInArrow(
            _count_ngrams, "gram bigint, count bigint"
        )
        total = F.sum("count").alias("count")
        self.grams = stage(partial_counts.groupBy("gram").agg(total))
        self._shards = math.ceil(self.grams.count() / _NGRAMS_PER_SHARD) or 1
        suffix = (F.col("gram") % 256**_SHARD_ORDER).alias("gram")
        suffix_counts = self.grams.groupBy(suffix).agg(total).toArrow()
        low_order = [
            _Predictor(order, suffix_counts) for order in ORDERS if order < _SHARD_ORDER
        ]
        self._short = docs.sparkSession.sparkContext.broadcast(low_order)

    def per_shard(
        self, func: Callable, schema: str, query_ngrams: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``func`` to each shard and its predictors, adding ``query_ngrams`` with count 0."""
        ngrams, low_order = self.grams, self._short
        if query_ngrams is not None:
            ngrams = ngrams.unionByName(query_ngrams.selectExpr("gram", "0L as count"))

        def apply(shard: pa.Table) -> pa.Table:
            high_order = [
                _Predictor(order, shard) for order in ORDERS if order >= _SHARD_ORDER
            ]
            return func(shard, low_order.value + high_order)

        context = F.shiftright("gram", 8) % 256**_SHARD_ORDER
        return ngrams.groupBy(F.pmod(F.xxhash64(context), self._shards)).applyInArrow(
            apply, schema
        )


@dataclass(frozen=True)
class MixingModel:
    """A fitted model: context ``counts``, mixer ``weights`` per gate, and calibrated probabilities
    at the APM ``knots``."""

    counts: ContextCounts
    weights: np.ndarray
    knots: np.ndarray
    common_grams: int

    def sums(self, text: ColumnOrName) -> Column:
        """Return the cost in ``bits`` of a text's common n-grams, and the ``rare`` n-grams left for
        :meth:`rare_bits`. Text is ASCII-lowercased and gets an end marker; null counts as empty.
        """
        return map_texts(
            text, _BroadcastCostScorer(self._common), _NGRAM_SUMS_SCHEMA, _SLICE_BYTES
        )

    def rare_bits(self, rare_ngrams: DataFrame) -> DataFrame:
        """Aggregate ``(row, gram, uses)`` records into a total cost in ``bits`` per ``row``."""
        costs = stage(self.costs(rare_ngrams.select("gram").distinct()))
        with_costs = lookup_join(rare_ngrams, costs, "gram", small=False)
        return with_costs.groupBy("row").agg(F.expr("sum(uses * bits) as bits"))

    def costs(self, ngrams: DataFrame) -> DataFrame:
        """Return the cost in ``bits`` of each ``gram``'s last byte, even if unseen in training."""
        score_shard = partial(_score_shard, weights=self.weights, knots=self.knots)
        return self.counts.per_shard(score_shard, "gram bigint, bits double", ngrams)

    @cached_property
    def _common(self) -> Broadcast:
        ngrams = most_frequent(self.counts.grams, self.common_grams)
        costs = self.costs(ngrams).toArrow().sort_by("gram")
        # Append a sentinel larger than any n-gram to keep binary search results in bounds.
        table = np.append(costs["gram"], 256 ** (_MAX_ORDER + 1)), np.append(
            costs["bits"], np.nan
        )
        return ngrams.sparkSession.sparkContext.broadcast(table)


class Scorer:
    """Computes the cost in bits of in-memory UTF-8 texts. Each call runs a Spark job."""

    def __init__(self, model: MixingModel) -> None:
        self._model = model

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        ngrams, inverse = np.unique(_encode_ngrams(texts), return_inverse=True)
        query_df = self._model.counts.grams.sparkSession.createDataFrame(
            pa.table({"gram": ngrams})
        )
        costs = self._model.costs(query_df).toArrow().sort_by("gram")["bits"].to_numpy()
        return np.add.reduceat(costs[inverse], _ngram_offsets(texts))


class _BroadcastCostScorer:
    """Sums the broadcast n-gram costs per text, caching recent lookups in a fixed-size table."""

    def __init__(self, common: Broadcast) -> None:
        self._common, self._memo = common, None

    def __call__(self, texts: list[bytes]) -> pa.Array:
        ngrams = _encode_ngrams(texts)
        starts = _ngram_offsets(texts)
        costs = self._costs(ngrams)
        rare_indices = np.flatnonzero(np.isnan(costs))
        costs[rare_indices] = 0
        distinct, codes = np.unique(ngrams[rare_indices], return_inverse=True)
        text_indices = np.searchsorted(starts, rare_indices, side="right") - 1
        pairs, counts = np.unique(
            text_indices * len(ngrams) + codes, return_counts=True
        )
        text_indices, codes = np.divmod(pairs, len(ngrams))
        rare = group_structs_by_text(
            text_indices, len(texts), gram=distinct[codes], uses=counts
        )
        return pa.StructArray.from_arrays(
            [np.add.reduceat(costs, starts), rare], ["bits", "rare"]
        )

    def _costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram, or NaN if it is not in the broadcast table."""
        if self._memo is None:
            self._memo = np.full(
                1 << _CACHE_BITS, -1, [("gram", np.int64), ("bits", np.float64)]
            )
        cached = self._memo.take(_cache_slots(ngrams))
        misses = np.flatnonzero(cached["gram"] != ngrams)
        uncached, inverse = np.unique(ngrams[misses], return_inverse=True)
        common, bits = self._common.value
        positions = np.searchsorted(common, uncached)
        costs = np.where(common[positions] == uncached, bits[positions], np.nan)
        cached["bits"][misses] = costs[inverse]
        self._memo[_cache_slots(uncached)] = np.rec.fromarrays(
            [uncached, costs], self._memo.dtype
        )
        return cached["bits"]


def fit_mixing_model(
    docs: DataFrame, broadcast_bits: int = BROADCAST_BITS
) -> MixingModel:
    """Fit a model on every byte of ``text``. Null counts as empty, and duplicate rows all count.

    The costs of up to ``2 ** broadcast_bits`` frequent n-grams are broadcast and the rest are
    joined; this setting does not affect results. With no training text, every bit costs one bit.
    Other columns are ignored.
    """
    counts = ContextCounts(docs)
    training_stats = (
        counts.per_shard(_train_shard, "part string, sums array<double>")
        .select("part", F.posexplode("sums"))
        .groupBy("part", "pos")
        .sum("col")
    )
    # Initialise the weights and knots with one pseudo-observation from the untrained model.
    identity = np.tile(_sigmoid(np.arange(_NUM_KNOTS) - float(_MAX_LOG_ODDS)), 8)
    sums = {
        "weights": np.column_stack([_uniform_weights(), np.ones(_NUM_GATES)]),
        "knots": np.column_stack([1 - identity, identity]),
    }
    for part, position, total in training_stats.collect():
        sums[part].flat[position] += total
    weights = sums["weights"][:, :-1] / sums["weights"][:, -1:]
    knots = sums["knots"][:, 1] / sums["knots"].sum(axis=1)
    return MixingModel(counts, weights, knots, 1 << broadcast_bits)


def _encode_ngrams(texts: list[bytes]) -> np.ndarray:
    """Pack the n-gram ending at each byte and end marker into the low bytes of an integer."""
    data = b"".join(_END_MARKER * 7 + text.lower() + _END_MARKER for text in texts)
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1).astype(np.int64)
    # After each text, skip the seven windows that end in the next text's padding.
    run_lengths = [length for text in texts for length in (len(text) + 1, 7)]
    valid_mask = np.repeat(np.tile([True, False], len(texts)), run_lengths)[:-7]
    return windows[valid_mask] & (256 ** (_MAX_ORDER + 1) - 1)


def _ngram_offsets(texts: list[bytes]) -> np.ndarray:
    return np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])


def _cache_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts in a fixed-size hash table. Emit collisions for Spark to sum."""
    keys = np.full(1 << _CACHE_BITS, -1)
    counts = np.zeros(1 << _CACHE_BITS, np.int64)
    for texts in (
        texts for batch in batches for texts in iter_text_slices(batch[0], _SLICE_BYTES)
    ):
        ngrams = _encode_ngrams(texts)
        slots = _cache_slots(ngrams)
        misses = np.flatnonzero(keys[slots] != ngrams)
        insertable = misses[keys[slots[misses]] < 0]
        keys[slots[insertable]] = ngrams[insertable]
        collisions = misses[keys[slots[misses]] != ngrams[misses]]
        np.add.at(counts, np.delete(slots, collisions), 1)
        yield pa.record_batch(
            [*np.unique_counts(ngrams[collisions])], ["gram", "count"]
        )
    yield pa.record_batch({"gram": keys[keys >= 0], "count": counts[keys >= 0]})


def _parts(values: pa.Array | np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.asarray(values), range(_NGRAMS_PER_BATCH, len(values), _NGRAMS_PER_BATCH)
    )


def _bits(ngrams: np.ndarray) -> np.ndarray:
    """Unpack the last byte of each n-gram into eight bits, most significant first."""
    return (ngrams[:, None] >> np.arange(7, -1, -1) & 1).ravel()


def _lookup_counts(ngrams: np.ndarray, predictors: list[_Predictor]) -> np.ndarray:
    return np.stack([predictor.counts(ngrams) for predictor in predictors])


def _inputs_and_gates(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictors' log odds and the gate index for each bit.

    The gate encodes the bucketed counts of the two longest contexts and whether the longest is
    deterministic (at most one bit value observed).
    """
    zeros, ones = counts[..., 0], counts[..., 1]
    totals = zeros[-2:] + ones[-2:]
    second, longest = sum(
        (totals >= threshold).view(np.int8) for threshold in _COUNT_THRESHOLDS
    )
    gates = (second * (len(_COUNT_THRESHOLDS) + 1) + longest) * 2 + (
        zeros[-1] * ones[-1] == 0
    )
    return np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)), gates


def _mix(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (inputs * weights.T).sum(axis=0).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _locate_knots(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each prediction's lower knot in its bit position's APM, and the next knot's weight."""
    knot = (log_odds + _MAX_LOG_ODDS).astype(np.int64)
    return (
        knot + (np.arange(len(knot)) & 7) * _NUM_KNOTS,
        log_odds + _MAX_LOG_ODDS - knot,
    )


def _uniform_weights() -> np.ndarray:
    return np.full((_NUM_GATES, len(ORDERS)), 1 / len(ORDERS))


def _score_shard(
    shard: pa.Table,
    predictors: list[_Predictor],
    weights: np.ndarray,
    knots: np.ndarray,
) -> pa.Table:
    """Compute the cost in bits of the last byte of each query n-gram (count 0) in the shard."""

    def score(ngrams: np.ndarray) -> np.ndarray:
        inputs, gates = _inputs_and_gates(_lookup_counts(ngrams, predictors))
        log_odds = _mix(inputs, weights[gates])
        knot, fraction = _locate_knots(log_odds)
        calibrated = knots[knot] * (1 - fraction) + knots[knot + 1] * fraction
        prob_one = (_sigmoid(log_odds) + calibrated) / 2
        return -np.log2(
            np.where(_bits(ngrams), prob_one, 1 - prob_one).reshape(-1, 8).prod(axis=1)
        )

    queries = np.sort(shard["gram"].to_numpy()[shard["count"].to_numpy() == 0])
    return pa.table(
        {"gram": queries, "bits": np.concatenate([*map(score, _parts(queries))])}
    )


def _train_shard(shard: pa.Table, predictors: list[_Predictor]) -> pa.Table:
    """Run one online AdaGrad pass. Return mixer weights scaled by gate usage and APM bit counts."""
    shard = shard.sort_by("gram")
    ngrams = shard["gram"].to_numpy()
    counts = shard["count"].to_numpy()
    # Split frequent n-grams into several samples so that they do not dominate a single step.
    repeats = np.ceil(counts / counts.mean()).astype(np.int64)
    order = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(ngrams)), repeats)
    )

    weights = _uniform_weights()
    grad_sq_sum = np.full((_NUM_GATES, len(ORDERS)), 1.0)
    gate_usage = np.zeros((_NUM_GATES, 1))
    apm_counts = np.zeros(8 * _NUM_KNOTS * 2)
    for minibatch in np.split(
        order, range(_NGRAMS_PER_STEP, len(order), _NGRAMS_PER_STEP)
    ):
        bits = _bits(ngrams[minibatch])
        sample_weights = (counts[minibatch] / repeats[minibatch]).repeat(8)
        # Leave-one-out: exclude each bit's own count so that it is predicted like unseen text.
        loo_counts = _lookup_counts(ngrams[minibatch], predictors) - np.eye(2)[bits]
        inputs, gates = _inputs_and_gates(loo_counts)
        log_odds = _mix(inputs, weights[gates])

        errors = (bits - _sigmoid(log_odds)) * sample_weights
        gradient = np.column_stack(
            [np.bincount(gates, row * errors, _NUM_GATES) for row in inputs]
        )
        grad_sq_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        gate_usage[:, 0] += np.bincount(gates, sample_weights, _NUM_GATES)
        knot, fraction = _locate_knots(log_odds)
        np.add.at(apm_counts, 2 * knot + bits, sample_weights * (1 - fraction))
        np.add.at(apm_counts, 2 * knot + 2 + bits, sample_weights * fraction)
    weight_sums = np.hstack([weights * gate_usage, gate_usage]).ravel()
    return pa.table({"part": ["weights", "knots"], "sums": [weight_sums, apm_counts]})
