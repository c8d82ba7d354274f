"""Exact quantiles of multiple columns without sorting or shuffling the input rows.

Spark's ``percentile`` gathers every distinct value in one task. Instead, an initial scan builds a
histogram with fixed, narrow buckets and finds those containing the target ranks. A bucket with a
single distinct value resolves its ranks immediately; the others are split in another scan. Two
scans are typical and four always suffice. Only bucket counts are shuffled, and only buckets
containing a target rank are collected.

Quantiles are interpolated linearly at the zero-based position ``(n - 1) * p`` of the sorted
values (Hyndman and Fan 1996, type 7). Null and NaN values are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from lintel.functions.statistics import log_bin_id
from lintel.functions.values import (
    any_of,
    column,
    collection_literal,
    is_between,
    as_double,
)
from lintel.operators.moments import unpivot_measures
from lintel.operators.ordering import RangeBoundaries, add_running_totals
from lintel.operators.single_scan import aggregate_sketches
from lintel.operators.skew import HotKeys

QUARTILES = (0.25, 0.5, 0.75)
NUM_SUB_BUCKETS = 2**16


@dataclass(frozen=True)
class Quantiles:
    """A column's non-missing count and its quantiles by probability (``None`` when ``n`` is 0)."""

    n: int
    at: dict[float, float | None]


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of ``n`` values in ``[low, high]``, preceded by ``before`` smaller ones."""

    name: str
    low: float
    high: float
    before: int
    n: int

    def part(self, low: float, high: float, offset: int, n: int) -> _Bucket:
        """Create a sub-bucket whose rank ``offset`` is relative to the start of this bucket."""
        return _Bucket(self.name, low, high, self.before + offset, n)

    def holds(self, rank: int) -> bool:
        return self.before <= rank < self.before + self.n

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bucket, or ``None`` if the bucket needs refining."""
        if self.low == self.high or rank == self.before:
            return self.low
        return self.high if rank == self.before + self.n - 1 else None


def compute_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, Quantiles]:
    """Compute exact quantiles of the named columns, sharing each scan across all columns."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"probabilities must lie between 0 and 1: {probabilities}")
    if not names:
        return {}
    counts, buckets = _compute_initial_buckets(df, names, probabilities)
    target_ranks = {
        name: {
            round_fn((n - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }
        for name, n in counts.items()
    }

    values: dict[tuple[str, int], float | None] = {}
    while buckets:
        unresolved_ranks: dict[_Bucket, list[int]] = {}
        for bucket in buckets:
            for rank in filter(bucket.holds, sorted(target_ranks[bucket.name])):
                values[bucket.name, rank] = bucket.value_at(rank)
                if values[bucket.name, rank] is None:
                    unresolved_ranks.setdefault(bucket, []).append(rank)
        buckets = _refine_buckets(df, unresolved_ranks) if unresolved_ranks else []

    def get_quantile(name: str, p: float) -> float | None:
        if name not in counts:
            return None
        position = (counts[name] - 1) * p
        lower_rank = math.floor(position)
        upper_rank = math.ceil(position)
        return _interpolate(
            values[name, lower_rank], values[name, upper_rank], position - lower_rank
        )

    return {
        name: Quantiles(
            counts.get(name, 0), {p: get_quantile(name, p) for p in probabilities}
        )
        for name in names
    }


def _interpolate(low: float, high: float, fraction: float) -> float:
    if low == high or fraction == 0:
        return low
    return (
        low + (high - low) * fraction
        if fraction < 0.5
        else high - (high - low) * (1 - fraction)
    )


def _compute_histogram(
    df: DataFrame,
    measures: Sequence[str | Column],
    bucket_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute ``low``, ``high``, ``n``, ``before`` and ``total`` per measure (``slot``) and bucket."""
    values_df = unpivot_measures(df, measures)
    buckets_df = values_df.groupBy("slot", bucket_fn(col("slot"), col("value"))).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), count("*").alias("n")
    )
    window_prefix = (
        "PARTITION BY slot ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    before_expr = f"sum(n) OVER ({window_prefix} CURRENT ROW) - n AS before"
    total_expr = f"sum(n) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total"
    return buckets_df.selectExpr("slot", "low", "high", "n", before_expr, total_expr)


def _compute_initial_buckets(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> tuple[dict[str, int], list[_Bucket]]:
    buckets_df = _compute_histogram(df, names, lambda _, value: log_bin_id(value))
    positions = (f"(total - 1) * double('{p}')" for p in probabilities)
    has_target_rank = any_of(
        expr(f"{pos} > before - 1 AND {pos} < before + n") for pos in positions
    )
    bucket_rows = buckets_df.filter(has_target_rank).collect()
    return (
        {names[row.slot]: row.total for row in bucket_rows},
        [
            _Bucket(names[row.slot], row.low, row.high, row.before, row.n)
            for row in bucket_rows
        ],
    )


def _refine_buckets(
    df: DataFrame, unresolved_ranks: dict[_Bucket, list[int]]
) -> list[_Bucket]:
    parents = list(unresolved_ranks)
    lower_bounds = collection_literal(
        [bucket.low for bucket in parents], "array<double>"
    )
    widths = collection_literal(
        [bucket.high - bucket.low for bucket in parents], "array<double>"
    )
    offsets = [
        [rank - bucket.before for rank in ranks]
        for bucket, ranks in unresolved_ranks.items()
    ]

    bucket_values = [
        when(is_between(b.name, b.low, b.high), as_double(b.name)) for b in parents
    ]
    buckets_df = _compute_histogram(
        df,
        bucket_values,
        lambda index, value: floor(
            (value - lower_bounds[index]) / widths[index] * NUM_SUB_BUCKETS
        ),
    )
    candidates_df = buckets_df.withColumn(
        "ranks", collection_literal(offsets, "array<array<bigint>>")[col("slot")]
    )
    bucket_rows = candidates_df.filter(
        "exists(ranks, rank -> rank >= before AND rank < before + n)"
    ).collect()
    return [
        parents[row.slot].part(row.low, row.high, row.before, row.n)
        for row in bucket_rows
    ]


def compute_grouped_quantiles(
    df: DataFrame, by: Sequence[str], name: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute exact quantiles of one column per group, for any number and size of groups.

    ``probabilities`` maps output column names to probabilities. Groups with only missing values
    are omitted.
    """
    keys = [column(key) for key in by]
    values_df = df.select(*keys, as_double(name).alias("_value")).dropna(
        subset=["_value"]
    )
    counts_df = values_df.groupBy(*keys, "_value").agg(count("*").alias("_n"))
    sketch_specs = RangeBoundaries.series(values_df, "_value"), HotKeys.series(
        values_df, by
    )
    (_, value_boundaries), (_, key_boundaries) = aggregate_sketches(
        values_df, sketch_specs
    )
    n = col("_n")
    before = col("_group.before")
    total = col("_group.total")
    ranked_df = add_running_totals(
        counts_df,
        ["_value"],
        {"_group": by},
        before={"before": n},
        overall={"total": n},
        ranges=RangeBoundaries.of_cuts(value_boundaries),
        hot=HotKeys.of_cuts(by, key_boundaries),
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(when((rank >= before) & (rank < before + n), col("_value")))

    def get_quantile(p: float) -> Column:
        position = (total - 1) * float(p)
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        fraction = F.max(position - floor(position))
        return when(low == high, low).otherwise(low + (high - low) * fraction)

    return ranked_df.groupBy(*keys).agg(
        *(get_quantile(p).alias(output_col) for output_col, p in probabilities.items())
    )
