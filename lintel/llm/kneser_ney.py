"""A pair of interpolated Kneser-Ney models (Chen and Goodman 1999) that share their backoff counts.

Each model has a vocabulary of sufficiently frequent words and backs off to byte-level n-grams of
decreasing order.

Positive (marked) examples are scarce and consist mostly of ordinary language, so independently
trained models would differ mainly by sampling noise. Class-specific counts are therefore used only
for words and n-grams that are significantly more frequent in the positive class. Rare and neutral
terms use pooled counts, and unseen terms get the same backoff weight, so they favour neither class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from lintel.llm.arrays import RaggedArray, run_offsets, sum_by_key
from lintel.llm.byte_grams import last_bytes

DISCOUNT = 0.5

# The lowest orders are fully shared, so that individual characters never penalize a text.
_SHARED_LEVELS = 2

# A word enters the vocabulary if it is distinctive or occurs in at least this many documents.
_MIN_TEXTS = 8

# A term is distinctive if its positive-class odds exceed three times the expected odds, at a
# significance level of about 1 in 10,000.
_MIN_ODDS = 3
_MIN_STATISTIC = 14


@dataclass(frozen=True)
class ClassCounts:
    """Term and document frequencies of each key in the positive and negative classes."""

    keys: np.ndarray
    counts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, doc_counts: np.ndarray
    ) -> ClassCounts:
        """Aggregate counts by key. Keys may be unsorted and contain duplicates."""
        keys, sums = sum_by_key(keys, np.hstack([counts, doc_counts]))
        return cls(keys, sums[:, :2], sums[:, 2:])

    def is_distinctive(self) -> np.ndarray:
        """Flag keys that are overrepresented in the positive class, by a likelihood-ratio test.

        The test uses document frequencies so that no single document can make a key distinctive.
        """
        class_priors = (self.texts.sum(axis=0) + 1) / (self.texts.sum() + 2)
        expected = self.texts.sum(axis=1, keepdims=True) * class_priors
        statistic = 2 * (self.texts * np.log(np.maximum(self.texts, 1) / expected)).sum(
            axis=1
        )
        positive_freq, negative_freq = (self.texts / class_priors).T
        return (statistic > _MIN_STATISTIC) & (
            positive_freq > _MIN_ODDS * negative_freq
        )

    def class_counts(self) -> np.ndarray:
        """Return one row of counts per class.

        Distinctive keys use class counts scaled to the pooled total; other keys use pooled counts.
        """
        scaled_counts = self.counts * (
            self.counts.sum() / np.maximum(self.counts.sum(axis=0), 1)
        )
        return np.where(self.is_distinctive(), scaled_counts.T, self.counts.sum(axis=1))


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of a single order.

    ``kept`` holds each n-gram's discounted probability and ``freed`` each context's backoff weight.
    """

    length: int
    grams: np.ndarray
    kept: np.ndarray
    contexts: np.ndarray
    freed: np.ndarray

    @classmethod
    def of(cls, length: int, ngrams: np.ndarray, counts: np.ndarray) -> NgramLevel:
        """Build a level from distinct n-grams sorted in ascending order."""
        offsets = run_offsets(ngrams >> 8)
        totals = np.add.reduceat(counts, offsets[:-1])
        num_successors = np.diff(offsets)
        probs = (counts - DISCOUNT) / np.repeat(totals, num_successors)
        return cls(
            length,
            ngrams,
            probs,
            ngrams[offsets[:-1]] >> 8,
            DISCOUNT * num_successors / totals,
        )

    def backing_off_like(self, pooled: NgramLevel) -> NgramLevel:
        """Return a copy renormalized to use the backoff weights of the ``pooled`` level."""
        backoff_weights = pooled.freed[np.searchsorted(pooled.contexts, self.contexts)]
        scale = ((1 - backoff_weights) / (1 - self.freed))[
            np.searchsorted(self.contexts, self.grams >> 8)
        ]
        return replace(self, kept=self.kept * scale, freed=backoff_weights)

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last byte, interpolated with the lower order."""
        suffixes = last_bytes(ngrams, self.length)
        backoff_weights = _lookup_values(self.contexts, self.freed, suffixes >> 8, 1.0)
        return (
            _lookup_values(self.grams, self.kept, suffixes, 0.0)
            + backoff_weights * lower_order_probs
        )


@dataclass(frozen=True)
class LanguageModel:
    """A word unigram model with byte-level backoff.

    ``words`` is the vocabulary, ``kept`` holds each word's discounted probability, and ``levels``
    are the byte n-gram levels, lowest order first.
    """

    words: np.ndarray
    kept: np.ndarray
    levels: Sequence[NgramLevel]

    @classmethod
    def pair(
        cls, words: ClassCounts, ngrams: ClassCounts, length: int
    ) -> list[LanguageModel]:
        """Build the positive and negative models from words and n-grams of ``length`` bytes."""
        in_vocab = words.is_distinctive() | (words.texts.sum(axis=1) >= _MIN_TEXTS)
        vocab_counts = words.counts[in_vocab].sum(axis=1)
        vocab_mass = (vocab_counts - DISCOUNT).sum() / max(words.counts.sum(), 1)
        pooled_levels = _build_levels(ngrams.keys, ngrams.counts.sum(axis=1), length)
        models = []
        for word_counts, ngram_counts in zip(
            words.class_counts(), ngrams.class_counts()
        ):
            word_mask = in_vocab & (word_counts > 0)
            ngram_mask = ngram_counts > 0
            discounted = word_counts[word_mask] - DISCOUNT
            class_levels = _build_levels(
                ngrams.keys[ngram_mask], ngram_counts[ngram_mask], length
            )
            levels = list(map(NgramLevel.backing_off_like, class_levels, pooled_levels))
            levels[:_SHARED_LEVELS] = pooled_levels[:_SHARED_LEVELS]
            models.append(
                cls(
                    words.keys[word_mask],
                    discounted * vocab_mass / discounted.sum(),
                    levels,
                )
            )
        return models

    def byte_chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last byte given the preceding bytes."""
        probs = np.full(len(ngrams), 1 / 256)
        for level in self.levels:
            probs = level.interpolate(ngrams, probs)
        return probs

    def log_chances(
        self, words: np.ndarray, ngrams: np.ndarray, ngram_indices: RaggedArray
    ) -> np.ndarray:
        """Return each word's log probability, given its key and its indices into ``ngrams``."""
        byte_log_probs = np.log(self.byte_chances(ngrams))[ngram_indices.values]
        backoff_log_probs = np.log1p(-self.kept.sum()) + np.add.reduceat(
            byte_log_probs, ngram_indices.offsets[:-1]
        )
        return np.logaddexp(
            _lookup_values(self.words, np.log(self.kept), words, -np.inf),
            backoff_log_probs,
        )


def _build_levels(
    ngrams: np.ndarray, counts: np.ndarray, length: int
) -> list[NgramLevel]:
    """Build one level per n-gram order, lowest first.

    Lower orders use continuation counts: the number of distinct bytes that precede each n-gram.
    """
    levels = []
    for order in range(length, 0, -1):
        ngrams, counts = sum_by_key(last_bytes(ngrams, order), counts)
        levels.append(NgramLevel.of(order, ngrams, counts))
        counts = np.ones_like(counts)
    return levels[::-1]


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
