"""Single-scan approximate statistics using fixed-size sketches. NaN is treated as missing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from lintel.functions.values import column, as_double, create_small_dataframe
from lintel.operators.columns import nan_to_null
from lintel.operators.profiling import count_distinct_values
from lintel.operators.quantiles import QUARTILES, Quantiles, compute_quantiles
from lintel.operators.single_scan import (
    KLL_MAX_SIZE,
    SketchAggregator,
    make_quantile_aggregator,
    aggregate_sketches,
)

# 2**14 registers give the HyperLogLog (HLL) sketch a standard error of 0.8%.
HLL_BITS = 14

# A KLL sketch of size k has a rank standard error near 1.1 / k, so ``k = 10 / tolerance``
# gives a margin of about nine standard errors.
_KLL_MARGIN = 10

# HLL is nearly exact at low cardinality, so an estimate this high rules out a two-valued column.
_EXACT_COUNT_THRESHOLD = 8


def estimate_quantiles(
    rows: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    tolerance: float = 0.001,
) -> dict[str, Quantiles]:
    """Estimate quantiles with a normalized rank error of at most ``tolerance``.

    The sketches are randomized, so results may vary between runs within that bound. A tolerance of
    zero computes exact quantiles; a nonzero one too small for a sketch raises ``ValueError``.
    """
    if not names or tolerance == 0:
        return compute_quantiles(rows, names, probabilities)
    if tolerance * KLL_MAX_SIZE < _KLL_MARGIN:
        raise ValueError(
            f"use a tolerance of 0, or of {_KLL_MARGIN / KLL_MAX_SIZE:.6f} or more"
        )
    aggregator = make_quantile_aggregator(
        probabilities, math.ceil(_KLL_MARGIN / tolerance)
    )
    results = aggregate_sketches(
        rows, [(as_double(name), aggregator) for name in names]
    )
    return {
        name: Quantiles(
            n, dict(zip(probabilities, estimates or [None] * len(probabilities)))
        )
        for name, (n, estimates) in zip(names, results)
    }


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Estimate ``n_distinct`` per ``column_name``, with exact ``n_values`` and ``two_valued``.

    Low-cardinality columns are rescanned and counted exactly, which shuffles very little data.
    """
    rows = nan_to_null(rows)
    hll_aggregator = SketchAggregator(
        lambda hashed: hll_sketch_agg(hashed, HLL_BITS),
        lambda sketches: hll_sketch_estimate(hll_union_agg(sketches)),
    )
    hashes = (
        when(value.isNotNull(), xxhash64(value)) for value in map(column, rows.columns)
    )
    results = aggregate_sketches(rows, [(hashed, hll_aggregator) for hashed in hashes])
    estimates = {
        name: min(n, estimate or 0)
        for name, (n, estimate) in zip(rows.columns, results)
    }
    low_cardinality_cols = [
        name
        for name, estimate in estimates.items()
        if estimate < _EXACT_COUNT_THRESHOLD
    ]
    exact_counts = count_distinct_values(rows, low_cardinality_cols)
    records = [
        {
            "column_name": name,
            "n_values": n,
            "n_distinct": exact_counts.get(name, estimates[name]),
            "two_valued": exact_counts.get(name) == 2,
        }
        for name, (n, _) in zip(rows.columns, results)
    ]
    schema = (
        "column_name string, n_values bigint, n_distinct bigint, two_valued boolean"
    )
    return create_small_dataframe(rows.sparkSession, records, schema)
