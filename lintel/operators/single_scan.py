"""Aggregation of multiple fixed-size sketches in a single table scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    when,
)

from lintel.functions.values import collection_literal

KLL_MAX_SIZE = 65_535

_MERGE_GROUPS = 512
_KLL_SIZE_PER_PARTITION = 32


class SketchAggregator(NamedTuple):
    """A two-stage sketch aggregation.

    ``build`` creates partial sketches; ``read_off`` merges them and extracts the result.
    """

    build: Callable[[Column], Column]
    read_off: Callable[[Column], Column]


SUM_AGGREGATOR = SketchAggregator(F.sum, F.sum)


def make_quantile_aggregator(
    probabilities: Sequence[float], size: int
) -> SketchAggregator:
    """Create a KLL quantile aggregator for doubles, with a rank standard error near 1.1 / size."""
    ranks = collection_literal(list(probabilities), "array<double>")
    return SketchAggregator(
        lambda value: kll_sketch_agg_double(value, size),
        lambda sketches: kll_sketch_get_quantile_double(
            kll_merge_agg_double(sketches), ranks
        ),
    )


def make_boundary_aggregator(num_ranges: int) -> SketchAggregator:
    """Create an aggregator for boundaries that split doubles into roughly equal-count ranges."""
    size = min(_KLL_SIZE_PER_PARTITION * max(num_ranges, 8), KLL_MAX_SIZE)
    return make_quantile_aggregator(
        [i / num_ranges for i in range(1, num_ranges)], size
    )


def aggregate_sketches(
    df: DataFrame, sketch_specs: Sequence[tuple[Column, SketchAggregator]]
) -> Sequence[Row]:
    """Return the non-null count and sketch result for each ``(column, aggregator)`` spec.

    The result is null when the count is 0. Sketches are merged in two stages because a single task
    could not merge the partial sketches from a very large number of partitions.
    """
    partial_aggs, final_aggs = [], []
    for index, (value, aggregator) in enumerate(sketch_specs):
        partial_aggs += [
            count(value).alias(f"n_{index}"),
            aggregator.build(value).alias(f"sketch_{index}"),
        ]
        n = coalesce(F.sum(f"n_{index}"), lit(0))
        final_aggs.append(
            struct(n, when(n > 0, aggregator.read_off(col(f"sketch_{index}"))))
        )
    return (
        df.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(*partial_aggs)
        .agg(*final_aggs)
        .first()
    )
