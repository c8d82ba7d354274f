"""Byte n-gram extraction, corpus-level counting and per-text aggregation.

An n-gram is a byte and its preceding context, packed into one integer with the last byte least
significant. N-grams repeat frequently, so models are evaluated once per distinct n-gram in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.arrays import RaggedArray, iter_batch_slices, run_offsets, sum_by_key
from lintel.llm.words import Words

MAX_NGRAM_LENGTH = 6

# Spare bits in a packed n-gram, available for a tag such as the text's row index in a batch.
TAG_BITS = 64 - 8 * MAX_NGRAM_LENGTH

# This byte never occurs in UTF-8, so it serves as left padding and as the end-of-text marker.
_BOUNDARY = b"\xff"
_HISTORY_BYTES = 7
_MAX_PENDING_KEYS = 2**21


def last_bytes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64(256**length - 1)


def extract_byte_ngrams(
    strings: pa.Array, length: int, ended: bool = False
) -> RaggedArray:
    """Extract one n-gram per byte of each string, plus an end-of-text n-gram if ``ended``."""
    if not 1 <= length <= MAX_NGRAM_LENGTH:
        raise ValueError(f"a gram has 1 to {MAX_NGRAM_LENGTH} bytes")
    padded = pc.binary_join_element_wise(
        _BOUNDARY * _HISTORY_BYTES, strings, _BOUNDARY * ended, b""
    )
    padded = RaggedArray.of_binary(padded)
    windows = np.ndarray(
        max(len(padded.values) - _HISTORY_BYTES, 0), ">u8", padded.values, strides=(1,)
    )
    cross_row_indices = padded.offsets[1:-1, None] - np.arange(1, _HISTORY_BYTES + 1)
    ngrams = np.delete(last_bytes(windows, length), cross_row_indices.ravel())
    return RaggedArray.of_lengths(ngrams, padded.lengths - _HISTORY_BYTES)


def extract_text_ngrams(texts: pa.Array, length: int) -> RaggedArray:
    """Extract the byte n-grams of each normalized text, including an end-of-text n-gram.

    Texts are normalized to lowercase words, each followed by one space.
    """
    return extract_byte_ngrams(Words.of(texts, lower=True).joined(), length, ended=True)


def count_keys(
    df: DataFrame, key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Count the integer keys extracted by ``key_fn``, returning ``key`` and ``count`` columns.

    ``df`` must have a binary ``text`` column. Each task pre-aggregates before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                batch_keys = np.sort(key_fn(batch[batch_slice]).view(np.int64))
                offsets = run_offsets(batch_keys)
                keys, counts = sum_by_key(
                    np.append(keys, batch_keys[offsets[:-1]]),
                    np.append(counts, np.diff(offsets)),
                )
                if len(keys) > _MAX_PENDING_KEYS:
                    yield pa.record_batch({"key": keys, "count": counts})
                    keys = counts = np.empty(0, np.int64)
        yield pa.record_batch({"key": keys, "count": counts})

    partial_counts_df = df.mapInArrow(count_partition, "key long, count long")
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def sum_over_ngrams(
    texts: pa.Array, length: int, value_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of ``value_fn`` over each text's n-grams, and each text's n-gram count."""
    sums = [np.empty(0)]
    counts = [np.empty(0, np.int64)]
    for batch_slice in iter_batch_slices(texts, max_rows=2**TAG_BITS):
        ngrams = extract_text_ngrams(texts[batch_slice], length)
        tagged = (ngrams.values << TAG_BITS) | ngrams.owners().view(np.uint64)
        tagged.sort()
        offsets = run_offsets(tagged >> TAG_BITS)
        values = np.repeat(value_fn(tagged[offsets[:-1]] >> TAG_BITS), np.diff(offsets))
        tagged &= 2**TAG_BITS - 1
        sums.append(np.bincount(tagged.view(np.int64), values, len(ngrams)))
        counts.append(ngrams.lengths)
    return np.concatenate(sums), np.concatenate(counts)
