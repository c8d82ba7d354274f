"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang 2012). Empty bins are densified by copying the first non-empty bin in a per-bin random
probe sequence that is the same for all documents (Shrivastava 2017). Only the low bits of each bin
are stored, and the similarity estimate is corrected for random collisions (Li and König 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lintel.llm.arrays import RaggedArray, iter_batch_slices, splitmix64_mix
from lintel.llm.frames import to_utf8_bytes
from lintel.llm.words import Words, rolling_hashes

_EMPTY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins * bits / 8`` bytes from shingles of lowercased words.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. Null and blank
    texts share one fingerprint, and long texts are not truncated. Fingerprints are deterministic
    across tables and runs.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            not 1 <= self.bits <= 8
            or self.bins < 8
            or self.bins % 8
            or self.shingle_words < 1
        ):
            raise ValueError(
                "use 1 to 8 bits, a multiple of 8 bins and at least one word"
            )

    def add_fingerprints(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add a binary ``fingerprint`` column, replacing any existing column of that name."""
        return docs_df.withColumn("fingerprint", self.fingerprint(text))

    def fingerprint(self, text: str | Column) -> Column:
        """Return a column with the MinHash fingerprint of the full text."""

        @arrow_udf("binary")
        def minhash(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.sketch(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            )

        return minhash(to_utf8_bytes(text))

    def likeness(self, a: str | Column, b: str | Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""

        @arrow_udf("double")
        def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
            return self.compare(left, right)

        return likeness(a, b)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for a binary Arrow array, which must not contain nulls."""
        text_indices, hashes = self._shingles(Words.of(texts, lower=True))
        min_hashes = np.full((len(texts), self.bins), _EMPTY)
        np.minimum.at(
            min_hashes.ravel(),
            text_indices * self.bins + self._bin(hashes),
            hashes >> 1,
        )
        # Mix in the bin index so that values copied by densification get independent low bits.
        values = splitmix64_mix(
            self._densified(min_hashes) + np.arange(self.bins, dtype=np.uint64)
        )
        low_bits = np.unpackbits(values.astype(np.uint8)[..., None], axis=2)[
            ..., -self.bits :
        ]
        lengths = np.full(len(texts), self.bins * self.bits // 8)
        return RaggedArray.of_lengths(np.packbits(low_bits), lengths).to_binary()

    def compare(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Estimate the row-wise Jaccard similarity of two fingerprint arrays."""
        placeholder = bytes(self.bins * self.bits // 8)
        a, b = (
            RaggedArray.of_binary(side.fill_null(placeholder)) for side in (left, right)
        )
        if (a.lengths != len(placeholder)).any() or (
            b.lengths != len(placeholder)
        ).any():
            raise ValueError("a fingerprint was made with other settings")
        diff_bits = np.unpackbits(a.values ^ b.values).reshape(-1, self.bins, self.bits)
        match_rate = 1 - diff_bits.any(axis=2).mean(axis=1)
        collision_prob = 0.5**self.bits
        null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            np.maximum((match_rate - collision_prob) / (1 - collision_prob), 0),
            mask=null_mask,
        )

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each shingle. Every text has at least one shingle."""
        word_hashes = words.hashes()[0]
        windows = words.windows(self.shingle_words)
        text_indices = [windows.owners()]
        shingle_hashes = [
            rolling_hashes(word_hashes, self.shingle_words)[windows.values]
        ]
        for count in np.unique(words.counts[words.counts < self.shingle_words]):
            text_indices.append(np.flatnonzero(words.counts == count))
            short_text_hashes = word_hashes[
                words.offsets[text_indices[-1], None] + np.arange(count)
            ]
            shingle_hashes.append(
                rolling_hashes(short_text_hashes, count).sum(axis=1, dtype=np.uint64)
            )
        return np.concatenate(text_indices), np.concatenate(shingle_hashes)

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        densified = min_hashes.copy()
        text_indices, bin_indices = np.nonzero(min_hashes == _EMPTY)
        probe_seeds = np.arange(1, self.bins + 1, dtype=np.uint64)
        while len(text_indices):
            probed = min_hashes[
                text_indices, self._bin(splitmix64_mix(probe_seeds))[bin_indices]
            ]
            densified[text_indices, bin_indices] = probed
            text_indices = text_indices[probed == _EMPTY]
            bin_indices = bin_indices[probed == _EMPTY]
            probe_seeds += self.bins
        return densified

    def _bin(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)
