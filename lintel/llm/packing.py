"""Pack examples into training sequences subject to multiple capacity limits.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al. 2011): the current sequence
is extended with the segment whose demand vector best aligns with its remaining capacity. Examples
are hash-partitioned into chunks of a few megabytes, and each chunk is packed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    transform,
)

from lintel.functions.values import column
from lintel.llm.arrays import RaggedArray
from lintel.llm.frames import (
    CHUNK_BYTES,
    estimate_chunk_count,
    hash_bucket,
    to_utf8_bytes,
)
from lintel.llm.tokens import TOKEN_ID_DTYPE, sanitize_text, broadcast_encoder

SEGMENT_SCHEMA = (
    "doc_id long, part long, example_id long, doc_tokens long, start long, length long, "
    "loss_tokens long, sequence_id long, offset long, ids binary"
)

# Example and sequence ids store their chunk index in the high bits, shifted left by this amount.
_CHUNK_SHIFT = 32


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024


class Segment(NamedTuple):
    """A token span of one example. The example's first ``prompt`` tokens are masked from the loss."""

    example: int
    start: int
    length: int
    prompt: int

    @property
    def loss_tokens(self) -> int:
        return min(self.length, max(self.start + self.length - self.prompt, 0))

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.length, 1, self.loss_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Segment, Segment]:
        """Split into the longest prefix within the given limits and the remainder."""
        prefix_length = min(
            self.length, max_tokens, max(self.prompt - self.start, 0) + max_loss_tokens
        )
        remainder = Segment(
            self.example,
            self.start + prefix_length,
            self.length - prefix_length,
            self.prompt,
        )
        return Segment(self.example, self.start, prefix_length, self.prompt), remainder


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    max_gap: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    part: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize and pack examples, returning one ``SEGMENT_SCHEMA`` row per segment.

    An example consists of its ``prompt`` tokens, which are masked from the loss, followed by its
    ``text`` tokens and ``end_id``. Every token belongs to exactly one segment. ``start`` is the
    segment's token position in the example, and ``offset`` is its position in the sequence. The
    last ``loss_tokens`` tokens of a segment contribute to the loss. ``ids`` holds little-endian
    uint32s.

    A null or empty text encodes to just ``end_id``, very long texts are split into multiple
    segments, and null keys are preserved. Duplicate rows are packed separately, each with its own
    ``example_id``. Other columns are ignored, and empty input produces empty output. Ties are broken
    by the smaller key, so the result is independent of partitioning. Sequence ids are unique but
    not consecutive.

    Args:
        tokenizer_path: path to a ``tokenizers`` file.
        max_gap: if a sequence has more unused tokens than this and no segment fits, fill it with a
            prefix of another segment. By default, only examples that exceed the limits are split.
        part: numeric column that distinguishes examples with the same key, such as a conversation
            turn.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_chunk(group_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "part", "prompt", "text")]
        )
        prompts = encoder.value.encode(rows["prompt"])
        completions = encoder.value.encode(rows["text"], end_id)
        concatenated = pc.binary_join_element_wise(
            prompts.to_binary(), completions.to_binary(), b""
        )
        ids = RaggedArray.of_binary(concatenated, TOKEN_ID_DTYPE)
        lengths = enumerate(zip(ids.lengths.tolist(), prompts.lengths.tolist()))
        examples = [
            Segment(index, 0, length, prompt_length)
            for index, (length, prompt_length) in lengths
        ]
        sequences = plan_sequences(examples, limits, max_gap)
        return _build_segment_table(
            sequences, rows, ids, group_key[0].as_py() << _CHUNK_SHIFT
        )

    full_text = (
        concat(to_utf8_bytes(prompt), to_utf8_bytes(text))
        if prompt
        else to_utf8_bytes(text)
    )
    examples = docs.select(
        column(key).cast("bigint").alias("doc_id"),
        (column(part) if part else lit(0)).cast("bigint").alias("part"),
        (sanitize_text(prompt) if prompt else lit(b"")).alias("prompt"),
        sanitize_text(text).alias("text"),
    )
    chunk_id = hash_bucket(
        estimate_chunk_count(docs, full_text, chunk_bytes), *examples.columns
    )
    return (
        examples.withColumn("chunk", chunk_id)
        .groupBy("chunk")
        .applyInArrow(pack_chunk, SEGMENT_SCHEMA)
    )


def assemble_sequences(segments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length`` and ``segments`` in order."""
    fields = "offset", "length", "loss_tokens", "doc_id", "start"
    sorted_segments = array_sort(collect_list(struct(*fields, "ids")))
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    padding = np.array([pad_id], TOKEN_ID_DTYPE).tobytes()
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, length * len(padding), lit(padding)).alias("ids"),
            transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def plan_sequences(
    examples: list[Segment], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[Segment]]:
    """Pack one chunk of examples, yielding the segments of each sequence."""
    pool = []
    for remainder in examples:
        while remainder.length:
            prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if prefix.length == limits.tokens:
                yield [prefix]
            else:
                pool.append(prefix)

    demands = (
        np.array([segment.demand for segment in pool], float).reshape(-1, 3).T.copy()
    )
    scale = 1 / np.array(limits, float) ** 2
    pending = np.ones(len(pool), bool)
    while pending.any():
        capacity, sequence = np.array(limits), []
        while capacity[0] and capacity[1]:
            alignment = (capacity * scale) @ demands
            candidates = (
                pending & (demands[0] <= capacity[0]) & (demands[2] <= capacity[2])
            )
            if not candidates.any():
                if (
                    max_gap is None
                    or capacity[0] <= max_gap
                    or not capacity[2]
                    or not pending.any()
                ):
                    break
                candidates = pending
            best = int((alignment * candidates).argmax())
            prefix, pool[best] = pool[best].cut(int(capacity[0]), int(capacity[2]))
            demands[:, best], pending[best] = pool[best].demand, pool[best].length > 0
            capacity -= prefix.demand
            sequence.append(prefix)
        yield sequence


def _build_segment_table(
    sequences: Iterator[list[Segment]], rows: pa.Table, ids: RaggedArray, base_id: int
) -> pa.Table:
    segment_rows, token_slices = [], []
    for sequence_index, sequence in enumerate(sequences):
        offset = 0
        for segment in sequence:
            segment_rows.append(
                (*segment[:3], segment.loss_tokens, sequence_index, offset)
            )
            token_start = ids.offsets[segment.example] + segment.start
            token_slices.append(ids.values[token_start : token_start + segment.length])
            offset += segment.length
    example_index, start, length, loss_tokens, sequence_index, offset = np.array(
        segment_rows
    ).T
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(example_index),
            "part": rows["part"].take(example_index),
            "example_id": base_id + example_index,
            "doc_tokens": ids.lengths[example_index],
            "start": start,
            "length": length,
            "loss_tokens": loss_tokens,
            "sequence_id": base_id + sequence_index,
            "offset": offset,
            "ids": RaggedArray.of_lengths(
                np.concatenate(token_slices), length
            ).to_binary(),
        }
    )
