"""Vectorized tokenization of text batches. A word is a run of bytes other than ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from lintel.llm.arrays import RaggedArray, splitmix64_mix, span_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored in their original order.

    Attributes:
        spelled: The bytes of each word, followed by one space.
        offsets: Text ``i`` contains the words in the range ``offsets[i]:offsets[i + 1]``.
    """

    spelled: RaggedArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Tokenize a binary array with no nulls. ``lower`` lowercases ASCII letters only."""
        padded = RaggedArray.of_binary(pc.binary_join_element_wise(texts, b"", b" "))
        is_space = is_whitespace(padded.values)
        is_word_end = is_space.copy()
        is_word_end[:1] = False
        is_word_end[1:] &= ~is_space[:-1]
        keep_mask = is_word_end | ~is_space
        word_bytes = padded.values[keep_mask]
        word_ends = np.flatnonzero(is_word_end[keep_mask])
        word_bytes[word_ends] = SPACE
        if lower:
            word_bytes |= (word_bytes - ord("A") < 26).view(np.uint8) * np.uint8(0x20)
        offsets = np.searchsorted(np.flatnonzero(is_word_end), padded.offsets)
        return cls(RaggedArray(word_bytes, np.append(0, word_ends + 1)), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def joined(self) -> pa.Array:
        """Rebuild each text from its words, with a single space after every word."""
        return RaggedArray(
            self.spelled.values, self.spelled.offsets[self.offsets]
        ).to_binary()

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and the vocabulary index of each word."""
        encoded = self.spelled.to_binary().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape ``(2, n_words)``."""
        vocab, word_ids = self.vocabulary()
        digests = b"".join(map(xxh3_128_digest, vocab.to_numpy(zero_copy_only=False)))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(word_ids, axis=1)

    def windows(self, window_size: int) -> RaggedArray:
        """Return, per text, the start index of each sliding window of ``window_size`` words."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return RaggedArray.of_lengths(
            span_indices(self.offsets[:-1], window_counts), window_counts
        )


def is_whitespace(byte_values: np.ndarray) -> np.ndarray:
    return (byte_values == SPACE) | (byte_values - 0x09 < 5)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window along the last axis, doubling the span up to ``window_size``."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = splitmix64_mix(hashes[..., :-step]) + hashes[..., step:]
        span += step
    return splitmix64_mix(hashes)
