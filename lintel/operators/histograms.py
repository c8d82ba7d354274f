"""Equal-width histograms as tables of bin counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, least, lit, sequence, try_divide

from lintel.functions.values import collection_literal
from lintel.operators.moments import compute_moments, unpivot_measures
from lintel.operators.quantiles import Quantiles, compute_quantiles

_BIN_SPECS_SCHEMA = (
    "array<struct<column_name string, low double, high double, bins int>>"
)


def compute_auto_bin_count(quantiles: Quantiles) -> int:
    """Return the bin count using the smaller of the Freedman-Diaconis and Sturges bin widths."""
    value_range = quantiles.at[1.0] - quantiles.at[0.0]
    if value_range == 0:
        return 1
    bin_width = value_range / (math.log2(quantiles.n) + 1)
    iqr = quantiles.at[0.75] - quantiles.at[0.25]
    if iqr > 0:
        bin_width = min(bin_width, 2 * iqr / quantiles.n ** (1 / 3))
    return math.ceil(value_range / bin_width)


def compute_histograms(
    df: DataFrame, cols: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute a histogram for each column, with one row per bin, including empty bins.

    The output columns are ``column_name``, ``bin_no``, ``bin_low``, ``bin_high`` and ``n_rows``.
    If ``bins`` is omitted, each column's bin count is chosen from its data. The last bin includes
    the maximum. A constant column has one bin, and a column without values has none.
    """
    bin_specs = (
        _compute_auto_bin_specs(df, cols)
        if bins is None
        else _compute_fixed_bin_specs(df, cols, bins)
    )
    bin_spec = collection_literal(bin_specs, _BIN_SPECS_SCHEMA)[col("slot")]
    low, n_bins = bin_spec["low"], bin_spec["bins"]
    value_range = bin_spec["high"] - low

    values_df = unpivot_measures(df, cols)
    # A constant column has a zero range, so ``try_divide`` returns null, which ``least`` skips.
    bin_no = least(
        floor(try_divide((col("value") - low) * n_bins, value_range)), n_bins - 1
    )
    binned_df = values_df.select(
        "slot", bin_no.cast("int").alias("bin_no"), lit(1).alias("n_rows")
    )
    zero_counts_df = (
        df.sparkSession.range(max(spec["bins"] for spec in bin_specs))
        .select(explode(sequence(lit(0), lit(len(cols) - 1))).alias("slot"), "id")
        .filter(col("id") < n_bins)
        .select("slot", col("id").cast("int"), lit(0))
    )

    def get_bin_edge(bin_index: Column) -> Column:
        return low + bin_index * value_range / n_bins

    counts_df = (
        binned_df.union(zero_counts_df)
        .groupBy("slot", "bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return counts_df.select(
        bin_spec["column_name"].alias("column_name"),
        "bin_no",
        get_bin_edge(col("bin_no")).alias("bin_low"),
        get_bin_edge(col("bin_no") + 1).alias("bin_high"),
        "n_rows",
    )


def _make_bin_spec(
    col_name: str, low: float | None, high: float | None, bins: int
) -> dict:
    if low is None:
        bins = 0
    elif low == high:
        bins = 1
    return {"column_name": col_name, "low": low, "high": high, "bins": bins}


def _compute_fixed_bin_specs(
    df: DataFrame, cols: Sequence[str], bins: int
) -> list[dict]:
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    moments = compute_moments(df, cols)
    return [
        _make_bin_spec(name, stats.low, stats.high, bins)
        for name, stats in zip(cols, moments)
    ]


def _compute_auto_bin_specs(df: DataFrame, cols: Sequence[str]) -> list[dict]:
    return [
        _make_bin_spec(
            name,
            quantiles.at[0.0],
            quantiles.at[1.0],
            compute_auto_bin_count(quantiles) if quantiles.n else 0,
        )
        for name, quantiles in compute_quantiles(
            df, cols, (0.0, 0.25, 0.75, 1.0)
        ).items()
    ]
