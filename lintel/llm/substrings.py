"""Exact substring deduplication using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so every window contains a full block. The blocks
form an index, which is probed with the block-length n-gram at *every* position. Each hit is
expanded to its surrounding windows, these are compared with their earliest occurrence, and
overlapping matches are merged into maximal spans. Most text matches no block and costs only four
bytes per word.

Texts are shuffled once, into chunks. Chunks and index buckets exchange packed arrays, with hashes
deduplicated within each chunk. However often a passage recurs, its occurrences are never compared
pairwise and its bucket receives one entry per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from lintel.functions.values import column
from lintel.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
)
from lintel.llm.frames import (
    CHUNK_BYTES,
    estimate_chunk_count,
    hash_bucket,
    to_utf8_bytes,
)
from lintel.llm.words import Words, is_whitespace, rolling_hashes

REMOVAL_STATS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, length: long>>"
)

_ANCHOR_SCHEMA = "chunk long, bucket long, anchors binary"
_WINDOW_SCHEMA = (
    "chunk long, bucket long, high binary, low binary, keys binary, starts binary"
)
_DUPLICATE_SCHEMA = "chunk long, starts binary"

# The low bits of an anchor store chunk-local flags.
_IS_BLOCK, _IS_REPEATED, _FLAG_BITS = 1, 2, 2
_MAX_KEY = 2**63 - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    window: int = 20,
    findings: bool = True,
    key: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES // 2,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the input.

    Occurrences are ordered by key, then by position in the text. Each word is removed with its
    trailing whitespace; everything else is unchanged, and every row is returned. Windows are
    compared by a 96-bit hash.

    Null texts stay null and, like empty texts, have no words. Long texts are searched in full. Null
    keys sort last. Rows with the same key are processed in a deterministic order, so one of a set
    of duplicate rows keeps its text. Other columns pass through regardless of name, and empty input
    produces empty output.

    Args:
        findings: whether to add the ``REMOVAL_STATS_SCHEMA`` columns, replacing any with the same
            name. ``removed`` lists the maximal removed spans, measured in words.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(
        parallelism, estimate_chunk_count(docs, to_utf8_bytes(text), chunk_bytes)
    )
    stats_schema = StructType.fromDDL(REMOVAL_STATS_SCHEMA)
    aliases = {name: f"c{i}" for i, name in enumerate(docs.columns) if name != text}
    input_df = docs.select(
        coalesce(column(key).cast("bigint"), lit(_MAX_KEY)).alias("key"),
        column(text).cast("string").cast("binary").alias("text"),
        *(column(name).alias(alias) for name, alias in aliases.items()),
    )
    schema = StructType([*input_df.schema.toNullable(), *stats_schema])

    def group_by_chunk() -> GroupedData:
        """Build an identical plan on each call so Spark reuses a single shuffle of the texts."""
        df = input_df.toDF(*input_df.columns)
        return df.withColumn("chunk", hash_bucket(n_chunks, "key", "text")).groupBy(
            "chunk"
        )

    anchors_df = group_by_chunk().applyInArrow(
        lambda chunk: _emit_anchors(chunk, window, n_chunks), _ANCHOR_SCHEMA
    )
    hits_df = anchors_df.groupBy("bucket").applyInArrow(
        _find_candidate_anchors, _ANCHOR_SCHEMA
    )
    windows = group_by_chunk().cogroup(hits_df.groupBy("chunk"))
    windows = windows.applyInArrow(
        lambda chunk, hits: _extend(chunk, hits, window, n_chunks), _WINDOW_SCHEMA
    )
    duplicates_df = windows.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, _DUPLICATE_SCHEMA
    )
    deduped = group_by_chunk().cogroup(duplicates_df.groupBy("chunk"))
    deduped = deduped.applyInArrow(
        lambda chunk, duplicates: _remove_duplicate_windows(chunk, duplicates, window),
        schema,
    )

    restored_cols = {name: col(alias) for name, alias in aliases.items()}
    restored_cols[text] = col("text").cast("string")
    stats_cols = stats_schema.names if findings else []
    output_cols = (
        restored_cols[name].alias(name)
        for name in docs.columns
        if name.lower() not in stats_cols
    )
    return deduped.select(*output_cols, *stats_cols)


def _read(chunk: pa.Table) -> tuple[pa.Table, Words]:
    """Sort a chunk so its order is stable across passes and retries, and split it into words."""
    chunk = chunk.sort_by([("key", "ascending"), ("text", "ascending")])
    return chunk, Words.of(chunk["text"].fill_null(b""))


def _words_per_block(window: int) -> int:
    return (window + 1) // 2


def _compute_anchors(
    hashes: np.ndarray, starts: np.ndarray, window: int, n_buckets: int
) -> np.ndarray:
    """Pack the bucket, 30 hash bits and zeroed flags for the block-length n-gram at each start."""
    ngram_hashes = rolling_hashes(hashes, _words_per_block(window))[starts]
    return _bucket(ngram_hashes, n_buckets) << 32 | (
        ngram_hashes & (2**32 - 2**_FLAG_BITS)
    ).view(np.int64)


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _pack_messages(
    dest_col: str, dest_ids: np.ndarray, **payloads: np.ndarray
) -> pa.Table:
    """Pack the payload arrays into one row per run of equal destination ids."""
    offsets = run_offsets(dest_ids)
    packed = {
        name: RaggedArray(values, offsets).to_binary()
        for name, values in payloads.items()
    }
    return pa.table({dest_col: dest_ids[offsets[:-1]], **packed})


def _with_sender_column(
    messages: pa.Table, group: pa.Table, sender_col: str
) -> pa.Table:
    """Append the sending group's ``sender_col`` value to every message."""
    return messages.append_column(
        sender_col, pa.repeat(group[sender_col][0], messages.num_rows)
    )


def _emit_anchors(chunk: pa.Table, window: int, n_buckets: int) -> pa.Table:
    """Emit a chunk's distinct anchors, keyed by bucket."""
    _, words = _read(chunk)
    starts = words.windows(_words_per_block(window))
    doc_positions = starts.values - np.repeat(words.offsets[:-1], starts.lengths)
    anchors = _compute_anchors(words.hashes()[0], starts.values, window, n_buckets)
    anchors = np.sort(
        anchors | (doc_positions % _words_per_block(window) == 0) * _IS_BLOCK
    )
    offsets = run_offsets(anchors >> _FLAG_BITS)
    distinct_anchors = anchors[offsets[1:] - 1] | (np.diff(offsets) > 1) * _IS_REPEATED
    messages = _pack_messages(
        "bucket", distinct_anchors >> 32, anchors=distinct_anchors.astype("<u4")
    )
    return _with_sender_column(messages, chunk, "chunk")


def _find_candidate_anchors(bucket: pa.Table) -> pa.Table:
    """Return each chunk's anchors that match an indexed block and occur more than once overall."""
    anchors = RaggedArray.of_binary(bucket["anchors"], "<u4")
    indexed_anchors = np.sort(
        anchors.values.astype(np.int64) << 31 | np.arange(len(anchors.values))
    )
    offsets = run_offsets(indexed_anchors >> 31 + _FLAG_BITS)
    flags = np.bitwise_or.reduceat(indexed_anchors >> 31, offsets[:-1])
    group_sizes = np.diff(offsets)
    is_hit = (flags & _IS_BLOCK > 0) & ((flags & _IS_REPEATED > 0) | (group_sizes > 1))
    hit_indices = np.sort(indexed_anchors[np.repeat(is_hit, group_sizes)] & (2**31 - 1))
    chunk_ids = bucket["chunk"].to_numpy()[anchors.owners()[hit_indices]]
    return _with_sender_column(
        _pack_messages("chunk", chunk_ids, anchors=anchors.values[hit_indices]),
        bucket,
        "bucket",
    )


def _extend(chunk: pa.Table, hits: pa.Table, window: int, n_buckets: int) -> pa.Table:
    """Expand hits to windows and emit each window's first occurrence in the chunk, keyed by bucket.

    Later occurrences in the chunk are known duplicates, so they are emitted without hashes.
    """
    chunk, words = _read(chunk)
    hashes = words.hashes()
    hits_by_bucket = RaggedArray.of_binary(hits["anchors"], "<u4")
    hit_anchors = (
        np.repeat(hits["bucket"].to_numpy(), hits_by_bucket.lengths) << 32
        | hits_by_bucket.values
    )
    probe_starts = words.windows(_words_per_block(window)).values
    anchors = _compute_anchors(hashes[0], probe_starts, window, n_buckets)
    is_hit = np.zeros(hashes.shape[1], bool)
    is_hit[probe_starts] = pc.is_in(
        anchors >> _FLAG_BITS, pa.array(hit_anchors >> _FLAG_BITS)
    )
    hits_before, starts = lengths_to_offsets(is_hit), words.windows(window).values
    starts = starts[
        hits_before[starts + _words_per_block(window)] > hits_before[starts]
    ]

    high, low = (rolling_hashes(row, window)[starts] for row in hashes)
    order = np.lexsort((low, high))
    is_first = np.zeros(len(starts), bool)
    is_first[order] = run_start_mask(high[order], low[order])
    first_indices = np.flatnonzero(is_first)
    first_indices = first_indices[
        np.argsort(_bucket(low[first_indices], n_buckets), kind="stable")
    ]
    candidates = _pack_messages(
        "bucket",
        _bucket(low[first_indices], n_buckets),
        high=high[first_indices],
        low=low[first_indices].astype("<u4"),
        keys=chunk["key"].to_numpy()[words.owners()[starts[first_indices]]],
        starts=starts[first_indices].astype("<u4"),
    )
    duplicate_starts = starts[~is_first].astype("<u4").tobytes()
    local_duplicates = pa.table(
        [chunk["chunk"][:1], [b""], [b""], [b""], [duplicate_starts]],
        schema=candidates.schema,
    )
    return _with_sender_column(
        pa.concat_tables([candidates, local_duplicates]), chunk, "chunk"
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return, per chunk, the start positions of windows that have an earlier occurrence."""
    is_local_duplicate = pc.equal(bucket["high"], b"")
    candidates = bucket.filter(pc.invert(is_local_duplicate)).sort_by("chunk")
    dtypes = {"high": "<u8", "low": "<u4", "keys": "<i8"}
    high, low, keys = (
        RaggedArray.of_binary(candidates[name], dtype).values
        for name, dtype in dtypes.items()
    )
    order = np.lexsort((keys, low, high))
    duplicate_indices = np.sort(order[~run_start_mask(high[order], low[order])])
    starts = RaggedArray.of_binary(candidates["starts"], "<u4")
    chunk_ids = candidates["chunk"].to_numpy()[starts.owners()[duplicate_indices]]
    duplicates = _pack_messages(
        "chunk", chunk_ids, starts=starts.values[duplicate_indices]
    )
    return pa.concat_tables(
        [duplicates, bucket.filter(is_local_duplicate).select(duplicates.column_names)]
    )


def _remove_duplicate_windows(
    chunk: pa.Table, duplicates: pa.Table, window: int
) -> pa.Table:
    """Merge duplicate windows into maximal spans and remove them from the texts."""
    chunk, words = _read(chunk)
    starts = np.sort(RaggedArray.of_binary(duplicates["starts"], "<u4").values).astype(
        np.int64
    )
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    offsets = run_offsets(doc_indices, np.cumsum(np.diff(starts, prepend=0) > window))
    doc_indices = doc_indices[offsets[:-1]]
    span_starts = starts[offsets[:-1]]
    span_lengths = starts[offsets[1:] - 1] + window - span_starts
    span_starts -= words.offsets[doc_indices]
    doc_offsets = np.searchsorted(doc_indices, np.arange(chunk.num_rows + 1))

    texts = chunk["text"].to_pylist()
    for row in np.unique(doc_indices):
        doc_spans = slice(doc_offsets[row], doc_offsets[row + 1])
        texts[row] = _remove_spans(
            texts[row],
            span_starts[doc_spans],
            span_starts[doc_spans] + span_lengths[doc_spans],
        )
    removed_spans = pa.StructArray.from_arrays(
        [span_starts, span_lengths], names=["start", "length"]
    )
    result_cols = {
        "text": pa.array(texts, pa.binary()),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(span_lengths)[doc_offsets]),
        "removed": pa.ListArray.from_arrays(
            doc_offsets.astype(np.int32), removed_spans
        ),
    }
    return pa.table(
        {name: chunk[name] for name in chunk.column_names if name != "chunk"}
        | result_cols
    )


def _remove_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    is_space = is_whitespace(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_ranges = zip([0, *word_starts[stops]], [*word_starts[starts], len(text)])
    return b"".join(text[start:stop] for start, stop in retained_ranges)
