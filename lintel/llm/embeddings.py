"""Exact near-duplicate search over embeddings using PCA-ordered tiled comparison.

Unit vectors are rotated so that their leading dimensions carry the most energy, and dot products
are accumulated in that order. The remaining dimensions contribute at most the product of their
norms, so a pair is pruned as soon as this upper bound falls below the threshold.

Exact duplicates are grouped first. The distinct vectors are range-partitioned into tiles on the
first principal component, and each task compares two tiles, skipping pairs that are too far apart
on that component. To guarantee full recall, the cost remains quadratic in the number of distinct
vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
)

from lintel.functions.values import column, collection_literal
from lintel.llm.components import UnionFind, label_components
from lintel.llm.frames import hash_bucket, share
from lintel.operators.ordering import RANGE_COL, RangeBoundaries
from lintel.workspace import materialize

_TILE_MATCH_SCHEMA = "node long, neighbours long, root long"
_MIN_TILES = 4
_NUM_STAGES = 4
_STRIP_ROWS = 128
_CELLS_PER_BATCH = 2**20
_DENSITY_THRESHOLD = 0.1

# Bounds are computed in single precision, so relax them by far more than the rounding error.
_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.95,
    tile_rows: int = 8192,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows match
    if their cosine similarity, in double precision, is at least ``threshold``. ``n_links`` counts
    the other rows that match directly, ``component_id`` is the smallest key in the row's connected
    component, and ``kept`` is true if that is the row's own key.

    Vectors that are null, empty, all zero, or contain a null or non-finite element never match,
    nor do vectors of different lengths. Identical valid vectors always match, including in
    duplicate rows. A row with a null key can match but is never kept. Other columns are ignored,
    and empty input gives empty output. ``tile_rows`` controls task size and does not affect results.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies from -1 to 1")
    vector_col = column(vector)
    is_valid = forall(vector_col, lambda x: F.abs(x) < math.inf) & exists(
        vector_col, lambda x: x != 0
    )
    input_df = vectors_df.select(
        column(key).cast("bigint").alias("vec_id"),
        when(is_valid, vector_col).alias("vector"),
    )
    distinct = input_df.filter("vector IS NOT NULL").groupBy("vector")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes_df = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    matches_df = materialize(_compare_tiles(nodes_df, threshold, tile_rows))
    edges_df = (
        matches_df.filter("node != root")
        .selectExpr("node AS a", "root AS b")
        .distinct()
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    components_df = nodes_df.join(label_components(nodes_df, edges_df), "node").join(
        degrees_df, "node", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return input_df.join(components_df, "vector", "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(neighbours, 0)").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _compare_tiles(nodes_df: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return each matched ``node``'s ``neighbours`` count and union-find ``root`` per tile pair."""
    num_nodes, num_dims = nodes_df.agg(count("*"), F.max(size("vector"))).first()
    axes_bc = share(
        nodes_df.sparkSession, _compute_principal_axes(nodes_df, num_dims or 1)
    )

    @arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _l2_normalize(_to_scaled_matrix(vectors, len(axes_bc.value)))
            @ axes_bc.value[:, 0]
        )

    # Add a small jitter so that ties on the first component are spread across tiles, avoiding skew.
    projection = project_onto_first_axis("vector") + hash_bucket(2**20, "node") * (
        _TOLERANCE / 2**21
    )
    projected_df = materialize(
        nodes_df.select("node", "copies", "vector", projection.alias("lead"))
    )
    ranges = RangeBoundaries.of(
        projected_df, "lead", max(_MIN_TILES, math.ceil(num_nodes / tile_rows))
    )
    return (
        ranges.assign(projected_df, "lead")
        .select("node", "copies", "vector", col(RANGE_COL).alias("tile"))
        .withColumn("other", explode(_candidate_tiles(ranges, threshold)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile_pair: _link_tiles(tile_pair, axes_bc.value, threshold),
            _TILE_MATCH_SCHEMA,
        )
    )


def _candidate_tiles(ranges: RangeBoundaries, threshold: float) -> Column:
    """Return the tiles close enough to a row's ``tile`` to contain a matching unit vector."""
    max_distance = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    last = np.searchsorted(
        ranges.cuts, np.append(ranges.cuts, math.inf) + max_distance, side="right"
    )
    first = np.searchsorted(last, np.arange(len(last)))
    bounds = (
        collection_literal(bound.tolist(), "array<int>")[col("tile")]
        for bound in (first, last)
    )
    return sequence(*bounds)


def _compute_principal_axes(nodes_df: DataFrame, num_dims: int) -> np.ndarray:
    """Compute the eigenvectors of the unit vectors' second-moment matrix.

    They are returned as columns, in descending order of eigenvalue.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((num_dims, num_dims))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"], num_dims))
            moments += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": cells, "moment": moments.ravel()[cells]})

    partial_df = nodes_df.select("vector").mapInArrow(
        compute_partial_moments, "cell long, moment double"
    )
    cell_sums = partial_df.groupBy("cell").sum("moment").toArrow()
    moments = np.zeros(num_dims * num_dims)
    moments[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return (
        np.linalg.eigh(moments.reshape(num_dims, num_dims)).eigenvectors[:, ::-1].copy()
    )


def _to_scaled_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two so squares cannot overflow."""
    matrix = np.zeros((len(vectors), num_dims))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class _VectorBatch:
    """The vectors of one task, prepared for staged comparison."""

    def __init__(self, vectors: pa.ChunkedArray, axes: np.ndarray):
        self.lengths = pc.list_value_length(vectors).to_numpy()
        self.exact = _to_scaled_matrix(vectors, len(axes))
        self.norms = np.linalg.norm(self.exact, axis=1)
        rotated = (_l2_normalize(self.exact) @ axes).astype(np.float32)
        boundaries = np.unique(
            np.linspace(0, len(axes), _NUM_STAGES + 1).round().astype(int)
        )
        self.stages = [
            rotated[:, start:stop].copy() for start, stop in pairwise(boundaries)
        ]
        self.rests = [
            np.linalg.norm(rotated[:, stop:], axis=1) for stop in boundaries[1:]
        ]
        # Append the residual norm so that a single matrix product gives the first upper bound.
        self.heads = np.column_stack([self.stages[0], self.rests[0]])

    def links(
        self, left_rows: slice, right_rows: slice, threshold: float
    ) -> Iterator[tuple]:
        """Yield batches of index pairs ``a < b`` from the two slices that meet the threshold."""
        upper_bounds = self.heads[left_rows] @ self.heads[right_rows].T
        candidates = np.flatnonzero(upper_bounds >= threshold - _TOLERANCE)
        # Pruning is ineffective among near-duplicates, where a full matrix product is faster than
        # checking pairs individually.
        is_dense = len(candidates) > _DENSITY_THRESHOLD * upper_bounds.size
        if is_dense:
            dot_products = self.exact[left_rows] @ self.exact[right_rows].T
            cosines = dot_products / np.outer(
                self.norms[left_rows], self.norms[right_rows]
            )
            candidates = np.flatnonzero(cosines >= threshold)
        batch_size = max(1, _CELLS_PER_BATCH // self.exact.shape[1])
        for start in range(0, len(candidates), batch_size):
            a, b = np.divmod(
                candidates[start : start + batch_size], upper_bounds.shape[1]
            )
            a, b = a + left_rows.start, b + right_rows.start
            is_comparable = (a < b) & (self.lengths[a] == self.lengths[b])
            a, b = a[is_comparable], b[is_comparable]
            yield (a, b) if is_dense else self._finish(a, b, threshold)

    def _finish(self, a: np.ndarray, b: np.ndarray, threshold: float) -> tuple:
        dot_products = np.zeros(len(a), np.float32)
        for stage, residual_norms in zip(self.stages[:-1], self.rests):
            dot_products += np.einsum("ij,ij->i", stage[a], stage[b])
            is_candidate = (
                dot_products + residual_norms[a] * residual_norms[b]
                >= threshold - _TOLERANCE
            )
            a = a[is_candidate]
            b = b[is_candidate]
            dot_products = dot_products[is_candidate]
        dot_products = np.einsum("ij,ij->i", self.exact[a], self.exact[b])
        is_match = dot_products / (self.norms[a] * self.norms[b]) >= threshold
        return a[is_match], b[is_match]


def _link_tiles(tile_pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    tile_pair = tile_pair.sort_by("tile")
    node_ids, copies, tile_ids = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    low = tile_pair["low"][0].as_py()
    high = tile_pair["high"][0].as_py()
    vectors = _VectorBatch(tile_pair["vector"], axes)
    num_low_rows = np.count_nonzero(tile_ids == low)
    union_find = UnionFind(len(node_ids))
    degrees = np.zeros(len(node_ids), np.int64)
    for start in range(0, num_low_rows, _STRIP_ROWS):
        left_rows = slice(start, min(start + _STRIP_ROWS, num_low_rows))
        for a, b in vectors.links(
            left_rows, slice(start if low == high else num_low_rows, None), threshold
        ):
            np.add.at(degrees, a, copies[b])
            np.add.at(degrees, b, copies[a])
            union_find.link(a, b)
    matches = pa.table(
        {"node": node_ids, "neighbours": degrees, "root": node_ids[union_find.roots]}
    )
    return matches.filter(degrees > 0)
