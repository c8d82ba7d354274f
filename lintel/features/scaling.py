"""Standardize columns using the mean and the population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation and cannot skip missing values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lintel.features.stage import Stage
from lintel.functions.values import collection_literal, as_double
from lintel.operators.moments import Moments, compute_moments
from lintel.operators.splits import FOLD_COL


@dataclass(eq=False)
class Standardizer(Stage, Estimator):
    """Learns the mean and standard deviation of ``columns`` in one scan, ignoring null and NaN."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> StandardizerModel:
        return StandardizerModel.of(
            dict(zip(self.columns, compute_moments(df, self.columns)))
        )


@dataclass(eq=False)
class StandardizerModel(Stage, Model):
    """Replaces each column with ``(value - mean) / stddev``; missing values become null."""

    statistics: dict[str, Sequence[float | None]]

    @classmethod
    def of(cls, moments_by_col: Mapping[str, Moments]) -> StandardizerModel:
        return cls(
            {
                name: _get_mean_and_scale(moments)
                for name, moments in moments_by_col.items()
            }
        )

    def scaled(self, name: str) -> Column:
        mean, stddev = self.statistics[name]
        return (as_double(name) - mean) / stddev

    def unscaled(self, name: str, value: Column) -> Column:
        """Convert a standardized ``value`` back to the original scale of column ``name``."""
        mean, stddev = self.statistics[name]
        return value * stddev + mean

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.statistics})


def standardize_out_of_fold(
    df: DataFrame, columns: Sequence[str], num_folds: int
) -> dict[str, Column]:
    """Return ``<name>_scaled`` expressions that use out-of-fold statistics computed in one scan."""
    out_of_fold_values = [
        when(col(FOLD_COL) != fold, as_double(name))
        for name in columns
        for fold in range(num_folds)
    ]
    stats = [
        _get_mean_and_scale(moments)
        for moments in compute_moments(df, out_of_fold_values)
    ]
    scaled_cols = {}
    for col_index, name in enumerate(columns):
        fold_stats = collection_literal(stats, "array<array<double>>")[
            col_index * num_folds + col(FOLD_COL)
        ]
        scaled_cols[f"{name}_scaled"] = (as_double(name) - fold_stats[0]) / fold_stats[
            1
        ]
    return scaled_cols


def _get_mean_and_scale(moments: Moments) -> tuple[float | None, float]:
    """Return the mean and the scale: the population standard deviation, or 1 if that is zero."""
    return moments.mean, math.sqrt(moments.variance or 1.0)
