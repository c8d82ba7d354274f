"""NumPy building blocks for work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Rows of any length laid end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> RaggedArray:
        """The content of an Arrow binary column without nulls, read as numbers of ``dtype``."""
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def to_binary(self) -> pa.Array:
        offsets = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and then where the last one ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every span, one span after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each place begins a run of equal keys."""
    heads = np.ones(len(keys[0]), bool)
    heads[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return heads


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the total amount of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = run_offsets(keys)[:-1]
    return keys[firsts], np.add.reduceat(amounts[order], firsts)


def splitmix64_mix(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers: the SplitMix64 finaliser and its constants."""
    mixed = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = 2**20, max_rows: int = 4096
) -> Iterator[slice]:
    """Slices of a binary column that hold about ``max_bytes``, to bound memory. Rows stay whole."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = run_offsets(starts // max_bytes, np.arange(len(starts)) // max_rows)
    return starmap(slice, pairwise(cuts.tolist()))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """``1 / (1 + exp(-x))``, without overflow."""
    return 1 / (1 + np.exp(-np.maximum(logits, -80)))
