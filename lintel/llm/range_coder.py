"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next symbol is a weighted sum of three predictions:

- order 0: the frequency of each symbol so far;
- order 1: the symbol that most recently followed the same one-symbol context;
- order 2: the symbol that most recently followed the same two-symbol context.

The weights are learned by online expectation-maximisation, separately for each gate. A gate encodes
whether the order-1 and order-2 predictions agree, and which were correct for the last two symbols.
The model is never serialized: the encoder and decoder start each block from the same initial state
and apply the same updates.

A block is split into lanes that share the model and advance in lockstep, each with its own coder
state. This lets NumPy process thousands of symbols per vectorized operation. All arithmetic is exact.
"""

from __future__ import annotations

import numpy as np

from lintel.llm.arrays import RaggedArray

SYMBOLS_PER_LANE = 1000
MAX_ALPHABET_SIZE = 2**19

_WEIGHT_BITS = 10
_FREQUENCY_BITS = 20
_TOTAL_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
_WORD_BITS = 32
_PAIR_SLOTS = 2**18
_PAIR_HASH_MULTIPLIER = 40_503
_NUM_GATES = 32
_TRAINING_LANES = 256
_MAX_STEPS_PER_REFRESH = 64
_STRIP_ROWS = 64


class _AdaptiveModel:
    """Model state shared by all lanes, plus each lane's mixture distribution for the next symbol."""

    def __init__(self, n_lanes: int, alphabet_size: int):
        self.symbol_type = np.min_scalar_type(alphabet_size - 1)
        self.after_one = np.zeros(alphabet_size, self.symbol_type)
        self.after_two = np.zeros(_PAIR_SLOTS, self.symbol_type)
        self.counts = np.zeros(alphabet_size, np.int64)
        self.credits = np.full((_NUM_GATES, 3), 2**_WEIGHT_BITS)
        # Small alphabets need fewer frequency bits, which keeps their tables in the CPU cache.
        self.spare_bits = max(_FREQUENCY_BITS - alphabet_size.bit_length() - 5, 0)
        self.previous = self.pair = np.zeros(n_lanes, np.int64)
        self.history = np.zeros(n_lanes, np.uint8)
        self.steps, self.seen, self.lessons = 0, [], []
        self._refresh()
        self._predict()

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``.

        Subtracts the order-1 and order-2 probability mass, then looks up the order-0 inverse CDF.
        """
        if self.inverse is None:
            symbols = np.arange(len(self.sizes), dtype=self.symbol_type)
            self.inverse = np.repeat(symbols, self.sizes >> self.spare_bits)
        pred1, pred2 = self.by_one, self.by_two
        offset1 = (
            points
            - self.scale * self.starts.take(pred1)
            - self.mass_two * (pred2 < pred1)
        )
        offset2 = (
            points
            - self.scale * self.starts.take(pred2)
            - self.mass_one * (pred1 <= pred2)
        )
        points = points - np.minimum(np.maximum(offset1, 0), self.mass_one)
        points -= np.minimum(np.maximum(offset2, 0), self.mass_two)
        return self.inverse.take((points >> self.spare_bits) // self.scale)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's interval, then update the model."""
        indices = symbols.astype(np.int64)
        hit1 = self.by_one == symbols
        hit2 = self.by_two == symbols
        components = (
            self.scale * self.sizes[indices],
            self.mass_one * hit1,
            self.mass_two * hit2,
        )
        start = self.scale * self.starts[indices] + self.mass_one * (
            self.by_one < symbols
        )
        start += self.mass_two * (self.by_two < symbols)

        # When lanes share a context, ``put`` keeps the last lane's value.
        self.after_one.put(self.previous, symbols)
        self.after_two.put(self.pair, symbols)
        self.previous, self.pair = (
            indices,
            (self.previous * _PAIR_HASH_MULTIPLIER + indices) & _PAIR_SLOTS - 1,
        )
        self.history = 4 * self.history + 2 * hit2.view(np.uint8) + hit1.view(np.uint8)
        self.seen.append(indices)
        self.lessons.append(
            [values[:_TRAINING_LANES] for values in (self.gates, *components)]
        )
        self.steps += 1
        if len(self.seen) >= min(self.steps / 2, _MAX_STEPS_PER_REFRESH):
            self._learn()
            self._refresh()
        self._predict()
        return start, components[0] + components[1] + components[2]

    def _predict(self) -> None:
        self.by_one, self.by_two = (
            self.after_one[self.previous],
            self.after_two[self.pair],
        )
        predictions_agree = (self.by_one == self.by_two).view(np.uint8)
        self.gates = ((2 * self.history + predictions_agree) & _NUM_GATES - 1).astype(
            np.int64
        )
        self.mass_one, self.mass_two = (
            self.masses[1][self.gates],
            self.masses[2][self.gates],
        )
        self.scale = (2**_TOTAL_BITS - self.mass_one - self.mass_two) >> _FREQUENCY_BITS

    def _learn(self) -> None:
        """Count the buffered symbols and accumulate each order's EM responsibility for them."""
        self.counts += np.bincount(
            np.concatenate(self.seen), minlength=len(self.counts)
        )
        gates, *components = (
            np.concatenate(arrays, dtype=np.int64) for arrays in zip(*self.lessons)
        )
        for responsibilities, component in zip(self.credits.T, components):
            np.add.at(
                responsibilities, gates, (component << _WEIGHT_BITS) // sum(components)
            )
        self.seen, self.lessons = [], []

    def _refresh(self) -> None:
        weights = _quantize_counts(self.credits, _WEIGHT_BITS)
        self.masses = np.ascontiguousarray(weights.T << _FREQUENCY_BITS)
        self.sizes = (
            _quantize_counts(self.counts, _FREQUENCY_BITS - self.spare_bits)
            << self.spare_bits
        )
        self.starts = self.sizes.cumsum(dtype=np.int32) - self.sizes
        self.inverse = None


def lane_count(n_symbols: int) -> int:
    return -(-n_symbols // SYMBOLS_PER_LANE)


def encode(symbols: np.ndarray, alphabet_size: int) -> RaggedArray:
    """Encode a non-empty array of symbols below ``alphabet_size`` into 32-bit words per lane."""
    if alphabet_size > MAX_ALPHABET_SIZE:
        raise ValueError(f"a block can hold at most {MAX_ALPHABET_SIZE} different ids")
    n_lanes = lane_count(len(symbols))
    model = _AdaptiveModel(n_lanes, alphabet_size)
    padded = np.pad(symbols.astype(model.symbol_type), (0, -len(symbols) % n_lanes))
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 2 ** (_TOTAL_BITS + _WORD_BITS))
    lane_ids, words = [], []
    for step_symbols in _blocked_transpose(padded.reshape(n_lanes, -1)):
        start, size = model.advance(step_symbols)
        width >>= _TOTAL_BITS
        low += start * width
        width *= size
        (renorm_lanes,) = (width < 2**_TOTAL_BITS).nonzero()
        renorm_low = low[renorm_lanes]
        lane_ids.append(renorm_lanes.astype(np.min_scalar_type(n_lanes)))
        words.append(renorm_low >> _TOTAL_BITS)
        low[renorm_lanes] = (renorm_low & 2**_TOTAL_BITS - 1) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    lane_ids = np.concatenate([*lane_ids, np.arange(n_lanes, dtype=lane_ids[0].dtype)])
    words = np.concatenate([*words, -(-low >> _TOTAL_BITS)])[
        np.argsort(lane_ids, kind="stable")
    ]
    while len(carry_indices := np.flatnonzero(words >= 2**_WORD_BITS)):
        words[carry_indices] -= 2**_WORD_BITS
        words[carry_indices - 1] += 1
    return RaggedArray.of_lengths(words.astype("<u4"), np.bincount(lane_ids))


def decode(encoded: RaggedArray, n_symbols: int, alphabet_size: int) -> np.ndarray:
    """Decode the output of ``encode`` back into the original symbols."""
    n_lanes = len(encoded)
    # Zero-pad each lane because the decoder reads ahead by one word plus ``_TOTAL_BITS`` bits.
    words = np.insert(encoded.values, np.repeat(encoded.offsets[1:], 2), 0)
    lookahead = words[:-1] << _TOTAL_BITS | words[1:] >> (_WORD_BITS - _TOTAL_BITS)
    cursor = encoded.offsets[:-1] + 2 * np.arange(n_lanes)
    code = words[cursor].astype(np.int64) << _TOTAL_BITS | lookahead[cursor]
    width = np.full(n_lanes, 2 ** (_TOTAL_BITS + _WORD_BITS))
    model = _AdaptiveModel(n_lanes, alphabet_size)
    decoded = np.empty((-(-n_symbols // n_lanes), n_lanes), model.symbol_type)
    for step_symbols in decoded:
        width >>= _TOTAL_BITS
        step_symbols[:] = model.symbols_at(
            (code.view(np.uint64) // width.view(np.uint64)).astype(np.int32)
        )
        start, size = model.advance(step_symbols)
        code -= start * width
        width *= size
        (renorm_lanes,) = (width < 2**_TOTAL_BITS).nonzero()
        cursor[renorm_lanes] = next_cursor = cursor[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | lookahead[next_cursor]
        width[renorm_lanes] <<= _WORD_BITS
    return _blocked_transpose(decoded).ravel()[:n_symbols]


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale ``counts`` to positive integers that sum to ``2 ** bits`` in each row."""
    cumulative = np.cumsum(16 * counts + 1, axis=-1)
    scaled = cumulative * (2**bits - counts.shape[-1]) // cumulative[..., -1:]
    return 1 + np.diff(scaled, prepend=0).astype(np.int32)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Transpose in row blocks, since a naive transpose causes a cache miss on every element."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), _STRIP_ROWS):
        transposed[:, row : row + _STRIP_ROWS] = matrix[row : row + _STRIP_ROWS].T
    return transposed
