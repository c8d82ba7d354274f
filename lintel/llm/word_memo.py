"""Fixed-size cache of token ids for short words, with vectorized lookups."""

from __future__ import annotations

import numpy as np

from lintel.llm.arrays import RaggedArray

_KEY_PARTS = 3
_SLOT_BITS = 22
_MAX_IDS = 2**23

# Odd multipliers, one per key part, that distribute keys across the slots.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class WordTokenCache:
    """Direct-mapped cache. Slots store a word's bytes and its span in ``ids``, so hits are exact.

    A new word evicts the existing entry in its slot. The cache is cleared when ``ids`` is full.
    """

    def __init__(self) -> None:
        self._forget()

    def find(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset in ``ids`` and its token count (0 on a cache miss)."""
        if len(self.ids) > _MAX_IDS:
            self._forget()
        keys, slots = _compute_cache_keys(words)
        *cached_keys, spans = self.slots.take(slots, axis=0).T
        is_hit = np.logical_and.reduce(
            [part == cached_part for part, cached_part in zip(keys, cached_keys)]
        )
        return (spans >> 32).view(np.int64), (spans & 2**32 - 1).view(np.int64) * is_hit

    def add(self, words: RaggedArray, ids: RaggedArray) -> np.ndarray:
        """Append the token ids of distinct words to ``self.ids`` and return their start offsets."""
        starts = len(self.ids) + ids.offsets[:-1]
        self.ids = np.append(self.ids, ids.values)
        keys, slots = _compute_cache_keys(words)
        entries = np.column_stack([*keys, (starts << 32 | ids.lengths).view(np.uint64)])
        cacheable_indices = np.flatnonzero(words.lengths < 8 * _KEY_PARTS)
        slots, first_indices = np.unique(slots[cacheable_indices], return_index=True)
        self.slots[slots] = entries[cacheable_indices[first_indices]]
        return starts

    def _forget(self) -> None:
        self.slots = np.zeros((2**_SLOT_BITS, _KEY_PARTS + 1), np.uint64)
        self.ids = np.empty(0, np.uint32)


def _compute_cache_keys(words: RaggedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each word's key and slot. Keys are prefixes padded with 0xFF (never valid UTF-8)."""
    key_width = 8 * _KEY_PARTS
    word_bytes = np.append(words.values, np.zeros(key_width, np.uint8))
    windows = np.ndarray(
        len(word_bytes) - key_width + 1, f"V{key_width}", word_bytes, strides=(1,)
    )
    padding_masks = np.triu(np.full((key_width + 1, key_width), 0xFF, np.uint8)).view(
        np.uint64
    )
    keys = windows[words.offsets[:-1]].view(np.uint64).reshape(-1, _KEY_PARTS)
    keys |= padding_masks.take(words.lengths, axis=0, mode="clip")
    hashes = sum(
        part * np.uint64(multiplier)
        for part, multiplier in zip(keys.T, _HASH_MULTIPLIERS)
    )
    hashes = (hashes ^ hashes >> 32) * np.uint64(_HASH_MULTIPLIERS[0])
    return list(keys.T), (hashes >> 64 - _SLOT_BITS).view(np.int64)
