"""Detect near-duplicates with SimHash (Charikar 2002) and an inverted index of positional bytes.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. Distinct fingerprints are indexed by (position, byte). Within each posting list, pairs with
fewer matching bytes are filtered out, and the remaining candidates are verified by exact distance.

The first matching byte must be in the first ``d + 1`` positions, so only those are indexed. A posting
list that is too large for one task is intersected with the lists for later positions, then split into
tiles if it is still too large. Neither step drops a matching pair. Tasks return spanning edges rather
than all pairs.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lintel.functions.values import column
from lintel.llm.arrays import run_offsets, span_indices
from lintel.llm.components import EDGE_SCHEMA, UnionFind, label_components
from lintel.llm.frames import (
    hash_bucket,
    unique_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from lintel.llm.words import Words
from lintel.workspace import materialize

SEED = 42
MAX_POSTING_LIST_SIZE = 2048

_POSTING_LIST_KEYS = ("positions", "bytes")
_TILE_PAIR_KEYS = (*_POSTING_LIST_KEYS, "low_tile", "high_tile")
_POSTINGS_PER_TASK = 2**16
_STRIP_ROWS = 64


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. The component
    id is the smallest non-null key in the connected component, or null if all its keys are null.
    Null or blank texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated, and a tied majority vote produces a 0 bit. Duplicate rows are preserved, empty input
    produces empty output, and other columns are ignored. ``max_list_size`` controls task size and
    does not affect the result.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must lie from 0 to 7")
    texts = docs.select(
        column(key).cast("bigint").alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    fingerprinted = with_computed_columns(
        texts,
        col("text"),
        lambda batch: [compute_fingerprints(batch, shingle_words)],
        "node long",
    )
    fingerprinted = materialize(fingerprinted.drop("text"))
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    labels = label_components(
        nodes, find_near_duplicate_edges(nodes, max_distance, max_list_size)
    )
    fingerprint = col("node").alias("fingerprint")
    return fingerprinted.join(labels, "node").select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **settings: int
) -> DataFrame:
    """Keep the document with the smallest key in each group from ``find_near_duplicate_groups``.

    Retained rows are unchanged, and rows with the same key and text are deduplicated. Rows with a
    null key cannot be distinguished by key, so all of them are kept.
    """
    groups = find_near_duplicate_groups(docs, key=key, text=text, **settings)
    canonical_col = unique_column_name(docs, "first")
    digest_col = unique_column_name(docs, "digest")
    canonical_ids = groups.select(col("component_id").alias(canonical_col)).distinct()
    canonical_docs = docs.join(
        canonical_ids, column(key) == col(canonical_col), "left_semi"
    )
    deduplicated = canonical_docs.withColumn(
        digest_col, xxhash64(to_utf8_bytes(text))
    ).dropDuplicates([key, digest_col])
    return deduplicated.drop(digest_col).union(docs.filter(column(key).isNull()))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bitwise majority of its lowercased shingles' XXH64 hashes."""
    words = Words.of(texts, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths, words.counts - widths + 1, 0)
    first_word_indices = span_indices(words.offsets[:-1], shingle_counts)
    starts = words.spelled.offsets[first_word_indices]
    stops = (
        words.spelled.offsets[first_word_indices + np.repeat(widths, shingle_counts)]
        - 1
    )
    shingles = map(
        words.spelled.values.tobytes().__getitem__, map(slice, starts.data, stops.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_word_indices)
    )

    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, max_list_size: int = MAX_POSTING_LIST_SIZE
) -> DataFrame:
    """Return spanning edges between distinct fingerprints in the ``node`` column.

    The edges produce the same connected components as all pairs within ``max_distance`` would.
    """
    min_shared = 8 - max_distance
    pending = nodes.selectExpr("node", "0L AS positions", "-1 AS position")
    ready_postings, n_postings = [], 0
    for n_shared in range(min_shared):
        postings = _refine_postings(pending, max_distance + n_shared)
        sizes = postings.groupBy(*_POSTING_LIST_KEYS).count().filter("count > 1")
        sizes = materialize(
            sizes.withColumn("tiles", ceil(col("count") / max_list_size))
        )
        is_ready = (col("tiles") == 1) | lit(n_shared + 1 == min_shared)
        ready_postings.append(
            postings.join(sizes.filter(is_ready), list(_POSTING_LIST_KEYS))
        )
        replicated_count = F.sum(when(is_ready, col("count") * col("tiles")))
        n_added, n_oversized = sizes.agg(replicated_count, count_if(~is_ready)).first()
        n_postings += n_added or 0
        if not n_oversized:
            break
        pending = materialize(
            postings.join(
                sizes.filter(~is_ready), list(_POSTING_LIST_KEYS), "left_semi"
            )
        )

    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, math.ceil(n_postings / _POSTINGS_PER_TASK))
    return (
        reduce(DataFrame.unionByName, ready_postings)
        .withColumn("tile", pmod(xxhash64("node"), "tiles"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumn("low_tile", least("tile", "other"))
        .withColumn("high_tile", greatest("tile", "other"))
        .select(
            "node",
            "tile",
            *_TILE_PAIR_KEYS,
            hash_bucket(n_tasks, *_TILE_PAIR_KEYS).alias("task"),
        )
        .groupBy("task")
        .applyInArrow(
            lambda postings: _link_posting_lists(postings, max_distance), EDGE_SCHEMA
        )
    )


def _refine_postings(postings: DataFrame, last_position: int) -> DataFrame:
    """Index each fingerprint on one more byte position. ``positions`` masks the matching bytes."""
    next_positions = sequence(col("position") + 1, lit(last_position))
    return (
        postings.select("node", "positions", explode(next_positions).alias("position"))
        .withColumn("positions", expr("positions | shiftleft(255L, 8 * position)"))
        .withColumn("bytes", expr("node & positions"))
    )


def _link_posting_lists(postings: pa.Table, max_distance: int) -> pa.Table:
    postings = postings.sort_by(
        [(name, "ascending") for name in (*_TILE_PAIR_KEYS, "tile")]
    )
    fingerprints, tile, *keys = (
        postings[name].to_numpy() for name in ("node", "tile", *_TILE_PAIR_KEYS)
    )
    low_tile, high_tile = keys[-2:]
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    for start, stop in pairwise(run_offsets(*keys).tolist()):
        low_tile_end = start + np.count_nonzero(tile[start:stop] == low_tile[start])
        for left_start in range(start, low_tile_end, _STRIP_ROWS):
            right_start = (
                left_start + 1 if low_tile[start] == high_tile[start] else low_tile_end
            )
            left_block = fingerprints[
                left_start : min(left_start + _STRIP_ROWS, low_tile_end)
            ]
            a, b = _find_close_pairs(
                left_block, fingerprints[right_start:stop], max_distance
            )
            union_find.link(node_indices[left_start + a], node_indices[right_start + b])
    return pa.table(union_find.spanning_links(nodes), names=["a", "b"])


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs within ``max_distance`` bits, prefiltering on matching bytes."""
    differences = (left[:, None] ^ right).ravel().view(np.uint64)
    n_shared = np.bitwise_count((differences.view(np.uint8) == 0).view(np.uint64))
    candidates = np.flatnonzero(n_shared >= 8 - max_distance)
    verified = candidates[np.bitwise_count(differences[candidates]) <= max_distance]
    return np.divmod(verified, max(len(right), 1))
