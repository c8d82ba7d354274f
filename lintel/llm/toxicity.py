"""Toxicity scoring with a pair of class-conditional Kneser-Ney language models.

The models use byte n-grams of each lowercased word, so they need no word list, work in any language
and generalize to unseen variants of a known insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, shiftright, struct
from xxhash import xxh3_64_intdigest

from lintel.functions.values import column
from lintel.llm.arrays import RaggedArray, sigmoid, iter_batch_slices, run_start_mask
from lintel.llm.byte_grams import TAG_BITS, count_keys, extract_byte_ngrams
from lintel.llm.frames import (
    bounded_sample,
    hash_bucket,
    share,
    to_utf8_bytes,
    with_computed_columns,
)
from lintel.llm.kneser_ney import LanguageModel, ClassCounts
from lintel.llm.words import Words
from lintel.workspace import materialized

NUM_FOLDS = 4

# Added to each text's length so a few unusual bytes cannot flag a very short text as toxic.
_SMOOTHING_BYTES = 50
_NEWTON_STEPS = 100

# In nats per byte. Smaller differences are negligible, however similar the non-toxic examples are.
_MIN_SPREAD = 0.005

# Bit flags in a counted key's tag; the higher bits store the fold index.
_IS_NEW, _IS_TOXIC, _IS_WORD, _FOLD = 1, 2, 4, 8


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of log-likelihood ratios, arcsinh-scaled for robustness to outliers."""

    centre: float = 0.0
    spread: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, log_ratios: np.ndarray, is_toxic: np.ndarray) -> Calibration:
        """Fit using Platt scaling: logistic regression on smoothed labels."""
        n_pos = np.count_nonzero(is_toxic)
        n_neg = np.count_nonzero(~is_toxic)
        weights = np.array([0.0, np.log((n_pos + 1) / (n_neg + 1))])
        if (
            not n_pos
            or not n_neg
            or log_ratios[is_toxic].mean() <= log_ratios[~is_toxic].mean() + 1e-12
        ):
            return cls(intercept=weights[1])
        p05, median, p95 = np.quantile(log_ratios[~is_toxic], [0.05, 0.5, 0.95])
        scaler = cls(median, max(p95 - p05, _MIN_SPREAD))
        features = np.column_stack(
            [scaler._compressed(log_ratios), np.ones_like(log_ratios)]
        )
        targets = np.where(is_toxic, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ weights)
            hessian = features.T * np.maximum(probs * (1 - probs), 1e-4) @ features
            weights -= np.linalg.lstsq(hessian, features.T @ (probs - targets))[0] / 4
        return cls(scaler.centre, scaler.spread, *weights)

    def probability(self, log_ratios: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._compressed(log_ratios) + self.intercept)

    def _compressed(self, log_ratios: np.ndarray) -> np.ndarray:
        return np.arcsinh((log_ratios - self.centre) / self.spread)


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier based on a text's per-byte log-likelihood ratio of toxic to non-toxic."""

    classes: list[LanguageModel]
    calibration: Calibration

    def score(
        self, docs: DataFrame, threshold: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Each score depends only on the row's full text. Null is treated as empty text, which has a
        log-likelihood ratio of zero. Duplicate rows are scored independently, empty input produces
        empty output, and existing columns with either name are replaced.
        """
        model_bc = share(docs.sparkSession, self)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            model = model_bc.value
            return [
                model.calibration.probability(
                    _compute_log_likelihood_ratios(model.classes, texts)
                )
            ]

        scored_df = with_computed_columns(
            docs, to_utf8_bytes(text), score_batch, "score double"
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep_ordinary(
        self, docs: DataFrame, threshold: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        wrapped_df = docs.select(column(text).alias("text"), struct("*").alias("row"))
        return self.score(wrapped_df, threshold).filter("predicted = 0").select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    gram_length: int = 5,
    max_examples: int = 30_000,
    min_count: int = 3,
    max_counts: int = 1_500_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labeled 1 (toxic) or 0 (non-toxic) in ``labels``.

    Probabilities are calibrated on out-of-fold log-likelihood ratios. Other labels and null keys
    are ignored. Examples are deduplicated by key and count as toxic if any of their labels is. If
    either class has no examples, every text is scored with the smoothed fraction of toxic examples.

    Args:
        max_examples: maximum number of labeled documents to train on, sampled by key hash.
        min_count: words and n-grams below this frequency are handled by the backoff levels.
        max_counts: maximum number of count entries in the model; the rarest are pruned first.
    """
    valid_labels_df = (
        labels.select(
            column(key).alias("key"), column(label).try_cast("double").alias("toxic")
        )
        .filter("key IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("key")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    examples_df = (
        docs.select(column(key).alias("key"), to_utf8_bytes(text).alias("text"))
        .join(broadcast(bounded_sample(valid_labels_df, max_examples, "key")), "key")
        .groupBy("key", "toxic")
        .agg(F.max("text").alias("text"))
        .select("text", "toxic", hash_bucket(NUM_FOLDS, "text").alias("fold"))
    )
    with materialized(examples_df) as train_df:
        counts = count_keys(
            train_df, lambda batch: _build_tagged_keys(batch, gram_length)
        )
        total = F.sum("count").over(Window.partitionBy(shiftright("key", TAG_BITS)))
        counts = counts.withColumn("total", total).filter(col("total") >= min_count)
        counts = (
            counts.orderBy(desc("total"), "key")
            .limit(max_counts)
            .drop("total")
            .toArrow()
        )
        fold_models = [
            _build_class_models(counts, gram_length, without=fold)
            for fold in range(NUM_FOLDS)
        ]
        calibration = Calibration.fit(*_score_out_of_fold(train_df, fold_models))
    return ToxicityModel(_build_class_models(counts, gram_length), calibration)


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
        >> TAG_BITS
    )


def _build_tagged_keys(examples: pa.RecordBatch, gram_length: int) -> np.ndarray:
    """Tag each word and n-gram key with its fold, class and a per-example first-occurrence flag."""
    words = Words.of(examples["text"], lower=True)
    (vocab, vocab_indices), doc_indices = words.vocabulary(), words.owners().view(
        np.uint64
    )
    ngrams = extract_byte_ngrams(words.spelled.to_binary(), gram_length)
    tags = (
        _FOLD * examples["fold"].to_numpy() + _IS_TOXIC * examples["toxic"].to_numpy()
    )

    def tag_keys(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        packed = np.sort(keys << TAG_BITS | doc_indices)
        doc_indices = packed % 2**TAG_BITS
        return (
            packed
            - doc_indices
            + (tags[doc_indices] + _IS_NEW * run_start_mask(packed)).astype(np.uint8)
        )

    word_keys = tag_keys(_hash_words(vocab)[vocab_indices], doc_indices) + _IS_WORD
    return np.append(
        word_keys, tag_keys(ngrams.values, np.repeat(doc_indices, ngrams.lengths))
    )


def _build_class_models(
    counts: pa.Table, gram_length: int, without: int = NUM_FOLDS
) -> list[LanguageModel]:
    """Build the toxic and non-toxic models, optionally holding out the fold ``without``."""
    keys, tags = np.divmod(counts["key"].to_numpy().view(np.uint64), 2**TAG_BITS)

    def count_by_class(key_type: int) -> ClassCounts:
        mask = (tags // _FOLD != without) & (tags & _IS_WORD == key_type)
        selected_tags = tags[mask, None].astype(np.uint8)
        class_counts = counts["count"].to_numpy()[mask, None] * (
            selected_tags & _IS_TOXIC == [_IS_TOXIC, 0]
        )
        return ClassCounts.of(
            keys[mask], class_counts, class_counts * (selected_tags & _IS_NEW)
        )

    return LanguageModel.pair(count_by_class(_IS_WORD), count_by_class(0), gram_length)


def _compute_log_likelihood_ratios(
    class_models: list[LanguageModel], texts: pa.Array
) -> np.ndarray:
    words = Words.of(texts, lower=True)
    vocab, vocab_indices = words.vocabulary()
    word_ngrams = extract_byte_ngrams(vocab, len(class_models[0].levels))
    ngrams, ngram_indices = np.unique(word_ngrams.values, return_inverse=True)
    features = (
        _hash_words(vocab),
        ngrams,
        RaggedArray(ngram_indices, word_ngrams.offsets),
    )
    log_ratios = np.subtract(*(model.log_chances(*features) for model in class_models))
    lengths = np.diff(words.spelled.offsets[words.offsets])
    return np.bincount(words.owners(), log_ratios[vocab_indices], len(texts)) / (
        lengths + _SMOOTHING_BYTES
    )


def _score_out_of_fold(
    examples_df: DataFrame, fold_models: list[list[LanguageModel]]
) -> tuple[np.ndarray, np.ndarray]:
    fold_models_bc = share(examples_df.sparkSession, fold_models)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, class_models in enumerate(fold_models_bc.value):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                for rows in (
                    held_out[row_slice]
                    for row_slice in iter_batch_slices(held_out["text"])
                ):
                    log_ratios = _compute_log_likelihood_ratios(
                        class_models, rows["text"]
                    )
                    yield pa.record_batch(
                        {"evidence": log_ratios, "toxic": rows["toxic"]}
                    )

    scores = examples_df.mapInArrow(
        score_partition, "evidence double, toxic int"
    ).toArrow()
    fold_models_bc.destroy()
    scores = scores.sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    return scores["evidence"].to_numpy(), scores["toxic"].to_numpy() == 1
