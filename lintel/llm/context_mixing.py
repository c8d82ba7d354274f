"""A byte-level language model using online logistic context mixing (Mahoney 2005).

Each bit is predicted from hashed bit counts for contexts of zero, one, two or more preceding bytes.
A mixer combines their logits using weights selected by a gate, and an adaptive probability map
(APM) refines the result. The mixer and APM are trained online in a single pass.

Counts are exact sums over the whole training corpus, so they can be aggregated in parallel. One
mixer is then trained per shard of n-grams, also in parallel, and the weights are averaged. Scoring
does not update the model, so a score does not depend on previously scored texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import avg, col

from lintel.llm.arrays import RaggedArray, sigmoid, splitmix64_mix
from lintel.llm.byte_grams import (
    count_keys,
    last_bytes,
    sum_over_ngrams,
    extract_text_ngrams,
)
from lintel.llm.frames import hash_bucket, share, to_utf8_bytes, with_computed_columns
from lintel.workspace import materialized

_NGRAMS_PER_SHARD = 2**19
_NGRAMS_PER_BATCH = 2**11
_COST_CACHE_SIZE = 2**21
_NUM_STRIPES = 256
_MAX_COUNT = 2**15
_PRIOR_COUNT = 0.2

# The gate combines the bit's position in its byte and the confidence of the three longest contexts.
_GATED_CONTEXTS = 3
_CONFIDENCE_THRESHOLDS = (0.5, 8, 64)
_NUM_GATES = 8 * (len(_CONFIDENCE_THRESHOLDS) + 1) ** _GATED_CONTEXTS

# For each partial byte, the APM has an interpolation knot at every integer logit in this range.
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 2

_LEARNING_RATE = 0.05
_UPDATES_PER_SHARD = 512


@dataclass(frozen=True)
class BitPredictors:
    """Counts of the 0 and 1 bits following each hashed context. ``counts`` has one row per slot."""

    order: int
    counts: np.ndarray

    def consult(
        self, ngrams: np.ndarray, counted: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-context logits and the gate index for each bit of each n-gram's last byte.

        Set ``counted`` if the n-grams are already included in the counts. One occurrence is then
        subtracted (leave-one-out), so the mixer learns how to weight each context on unseen text.
        """
        slots = _context_slots(ngrams, self.order, len(self.counts))
        bit_counts = self.counts.take(slots, axis=0).astype(np.float32)
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        if counted:
            bits = _last_byte_bits(ngrams)
            zeros = np.maximum(zeros - ~bits, 0)
            ones = np.maximum(ones - bits, 0)
        gates = np.tile(np.arange(8), len(ngrams))
        for total in zeros[-_GATED_CONTEXTS:] + ones[-_GATED_CONTEXTS:]:
            gates *= len(_CONFIDENCE_THRESHOLDS) + 1
            for threshold in _CONFIDENCE_THRESHOLDS:
                gates += total > threshold
        return np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)), gates


class Mixer:
    """Gated mixer weights and the APM, stored as two views of a single ``parameters`` vector."""

    def __init__(self, predictors: BitPredictors, parameters: np.ndarray | None = None):
        n_inputs = predictors.order + 1
        if parameters is None:
            parameters = np.append(
                np.full(n_inputs * _NUM_GATES, 1 / n_inputs), np.zeros(256 * _NUM_KNOTS)
            )
        self.predictors = predictors
        self.parameters = parameters

    def cost(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of each n-gram's last byte."""
        costs = np.empty(len(ngrams))
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            batch = ngrams[start : start + _NGRAMS_PER_BATCH]
            refined, _, _ = self._refine(
                self._mix(*self.predictors.consult(batch)), batch
            )
            nats = -np.log(sigmoid(np.where(_last_byte_bits(batch), refined, -refined)))
            costs[start : start + len(batch)] = nats.reshape(-1, 8).sum(
                axis=1
            ) / math.log(2)
        return costs

    def learn(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """Update the parameters with one epoch of mini-batch AdaGrad.

        A frequent n-gram is repeated with its count split across the repeats, which keeps step
        sizes even.
        """
        repeats = np.ceil(counts / counts.mean()).astype(np.int64)
        shuffled_indices = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(ngrams)), repeats)
        )
        sample_weights = counts / repeats / counts.mean()
        squared_grad_sum = np.full_like(self.parameters, 0.1)
        for batch_indices in np.array_split(
            shuffled_indices, min(_UPDATES_PER_SHARD, len(shuffled_indices))
        ):
            gradient = self._gradient(
                ngrams[batch_indices], np.repeat(sample_weights[batch_indices], 8)
            )
            squared_grad_sum += gradient**2
            self.parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    def _gradient(self, ngrams: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Compute the log loss gradient: weights use the mixed logits, the APM the refined ones."""
        logits, gates = self.predictors.consult(ngrams, counted=True)
        mixed = self._mix(logits, gates)
        refined, knots, upper_weight = self._refine(mixed, ngrams)
        bits = _last_byte_bits(ngrams)
        mixer_error, apm_error = (
            sample_weights * (sigmoid(logit) - bits) for logit in (mixed, refined)
        )
        weight_grads = [
            np.bincount(gates, mixer_error * logit, _NUM_GATES) for logit in logits
        ]
        apm_grad = np.bincount(knots, apm_error * (1 - upper_weight), 256 * _NUM_KNOTS)
        apm_grad += np.bincount(knots + 1, apm_error * upper_weight, 256 * _NUM_KNOTS)
        return np.concatenate([*weight_grads, apm_grad])

    def _mix(self, logits: np.ndarray, gates: np.ndarray) -> np.ndarray:
        weights = self.parameters[: len(logits) * _NUM_GATES].reshape(-1, _NUM_GATES)
        return (weights.take(gates, axis=1) * logits).sum(axis=0)

    def _refine(self, mixed: np.ndarray, ngrams: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return APM-corrected logits, lower knot indices and upper knot interpolation weights."""
        corrections = self.parameters[-256 * _NUM_KNOTS :]
        position = np.clip(mixed, -_MAX_LOGIT, _MAX_LOGIT) + _MAX_LOGIT
        lower_knot = position.astype(np.int64)
        knots = _partial_bytes(ngrams) * _NUM_KNOTS + lower_knot
        upper_weight = position - lower_knot
        refined = (
            mixed
            + corrections[knots] * (1 - upper_weight)
            + corrections[knots + 1] * upper_weight
        )
        return refined, knots, upper_weight


class _CostCache:
    """Fixed-size, direct-mapped cache for ``Mixer.cost``, as most n-grams recur across batches."""

    def __init__(self, mixer: Mixer):
        self.mixer = mixer
        self.slots = None

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        if self.slots is None:
            self.slots = np.zeros(
                _COST_CACHE_SIZE, [("gram", np.uint64), ("cost", float)]
            )
            self.slots["gram"] = np.iinfo(np.uint64).max
        slot_indices = (splitmix64_mix(ngrams) & _COST_CACHE_SIZE - 1).view(np.int64)
        entries = self.slots.take(slot_indices)
        misses = np.flatnonzero(entries["gram"] != ngrams)
        entries["gram"][misses], entries["cost"][misses] = ngrams[
            misses
        ], self.mixer.cost(ngrams[misses])
        self.slots.put(slot_indices[misses], entries[misses])
        return entries["cost"]


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted context mixing model.

    Texts are normalized to lowercase words, each followed by a space, plus an end-of-text marker.
    """

    mixer: Mixer

    def score(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (the log10 probability of the whole text), ``bits`` and ``bits_per_byte``.

        Nulls are treated as empty text, whose cost is that of the end-of-text marker. Identical
        texts get identical scores, and empty input gives an empty result. Existing columns with
        these three names are overwritten.
        """
        cache_broadcast = share(docs_df.sparkSession, _CostCache(self.mixer))
        ngram_length = self.mixer.predictors.order + 1

        def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
            bits, n_bytes = sum_over_ngrams(texts, ngram_length, cache_broadcast.value)
            return -bits * math.log10(2), bits, bits / n_bytes

        schema = "score double, bits double, bits_per_byte double"
        return with_computed_columns(docs_df, to_utf8_bytes(text), score_batch, schema)


def fit_context_mixing(
    docs_df: DataFrame, *, order: int = 5, table_bits: int = 23, text: str = "text"
) -> ContextMixingModel:
    """Fit a model on every byte of ``docs_df``. The result does not depend on partitioning.

    Nulls are treated as empty text, and duplicate rows are each counted. A model fitted on empty
    input assigns a cost of eight bits to every byte.

    Args:
        order: the maximum context length in bytes; at most 5.
        table_bits: all contexts share a hash table of ``2 ** table_bits`` four-byte slots. This
            determines the model size regardless of corpus size.
    """
    texts_df = docs_df.select(to_utf8_bytes(text).alias("text"))
    counts_df = count_keys(
        texts_df, lambda batch: extract_text_ngrams(batch["text"], order + 1).values
    )
    with materialized(counts_df.withColumnRenamed("key", "gram")) as ngram_counts_df:
        n_shards = max(1, math.ceil(ngram_counts_df.count() / _NGRAMS_PER_SHARD))
        shards = ngram_counts_df.withColumn(
            "shard", hash_bucket(n_shards, "gram")
        ).groupBy("shard")
        predictors = BitPredictors(order, _count_bits(shards, order, 2**table_bits))
        return ContextMixingModel(_train_mixer(shards, predictors))


def _count_bits(shards: GroupedData, order: int, n_slots: int) -> np.ndarray:
    """Build a bit count table for each shard, then sum the tables by stripe (range of slots)."""

    def count_shard(ngram_counts: pa.Table) -> pa.Table:
        ngrams, counts = _events_to_numpy(ngram_counts)
        table = np.zeros(2 * n_slots, np.int64)
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            batch = slice(start, start + _NGRAMS_PER_BATCH)
            for indices in 2 * _context_slots(
                ngrams[batch], order, n_slots
            ) + _last_byte_bits(ngrams[batch]):
                np.add.at(table, indices, np.repeat(counts[batch], 8))
        compressed = [
            pa.compress(stripe, "zstd", True)
            for stripe in table.reshape(_NUM_STRIPES, -1)
        ]
        return pa.table({"stripe": np.arange(_NUM_STRIPES), "counts": compressed})

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_slots // _NUM_STRIPES, 2), np.int64)
        for batch in batches:
            for compressed in batch["counts"]:
                stripe = pa.decompress(compressed.as_buffer(), total.nbytes, "zstd")
                total += np.frombuffer(stripe, np.int64).reshape(-1, 2)
        scaled = total / np.maximum(total.max(axis=1, keepdims=True) / _MAX_COUNT, 1)
        counts = scaled.astype("<f2").tobytes()
        yield pa.record_batch({"stripe": batch["stripe"][:1], "counts": [counts]})

    schema = "stripe long, counts binary"
    stripes = (
        shards.applyInArrow(count_shard, schema)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, schema)
        .toArrow()
    )
    if not stripes.num_rows:
        return np.zeros((n_slots, 2), np.float16)
    return RaggedArray.of_binary(
        stripes.sort_by("stripe")["counts"], "<f2"
    ).values.reshape(-1, 2)


def _train_mixer(shards: GroupedData, predictors: BitPredictors) -> Mixer:
    predictors_broadcast = share(shards.session, predictors)

    def train_shard(ngram_counts: pa.Table) -> pa.Table:
        mixer = Mixer(predictors_broadcast.value)
        mixer.learn(*_events_to_numpy(ngram_counts))
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    shard_params_df = shards.applyInArrow(train_shard, "place long, value double")
    # Average as decimals so that the result does not depend on summation order.
    mean = avg(col("value").cast("decimal(18, 12)")).cast("double").alias("value")
    mean_params = shard_params_df.groupBy("place").agg(mean).toArrow().sort_by("place")
    predictors_broadcast.destroy()
    return Mixer(
        predictors, mean_params["value"].to_numpy() if mean_params.num_rows else None
    )


def _events_to_numpy(ngram_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ngram_counts = ngram_counts.sort_by("gram")
    return (
        ngram_counts["gram"].to_numpy().view(np.uint64),
        ngram_counts["count"].to_numpy(),
    )


def _last_byte_bits(ngrams: np.ndarray) -> np.ndarray:
    """Return the bits of each n-gram's last byte, most significant first."""
    return np.unpackbits(ngrams.astype(np.uint8)).view(bool)


def _partial_bytes(ngrams: np.ndarray) -> np.ndarray:
    """For each bit of the last byte, return a sentinel 1 followed by that byte's preceding bits."""
    with_sentinel = (ngrams & 0xFF | 0x100).view(np.int64)
    return (with_sentinel[:, None] >> np.arange(8, 0, -1)).ravel()


def _context_slots(ngrams: np.ndarray, order: int, n_slots: int) -> np.ndarray:
    """Return the count table slot for each context and bit. A context's slots are close together."""
    contexts = [
        last_bytes(ngrams >> 8, length) | (length + 1 << 56)
        for length in range(order + 1)
    ]
    base_slots = (splitmix64_mix(np.stack(contexts)) & n_slots - 1).view(np.int64)
    return np.repeat(base_slots, 8, axis=1) ^ _partial_bytes(ngrams)
