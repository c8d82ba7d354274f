"""Count, mean, variance, minimum and maximum of multiple columns in a single scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, isnotnull, posexplode, var_pop

from lintel.functions.values import as_double


@dataclass(frozen=True)
class Moments:
    """Statistics of the ``n`` non-null, non-NaN values. Each is ``None`` when ``n`` is 0."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def sample_deviation(self) -> float | None:
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else None


def unpivot_measures(df: DataFrame, measures: Sequence[str | Column]) -> DataFrame:
    """Unpivot to one row per non-missing value, with ``slot`` (measure index) and double ``value``.

    A measure is a column name or an expression built on ``as_double``. In long format, the
    downstream aggregation generates the same small amount of code for any number of measures,
    whereas a wide aggregation quickly exceeds Spark's codegen limits.
    """
    values = array(
        *(
            as_double(measure) if isinstance(measure, str) else measure
            for measure in measures
        )
    )
    return df.select(posexplode(values).alias("slot", "value")).filter(
        isnotnull("value")
    )


def compute_moments(df: DataFrame, measures: Sequence[str | Column]) -> list[Moments]:
    """Compute the moments of each column or expression, using the population variance."""
    moments = [Moments()] * len(measures)
    if measures:
        aggregates = (agg_fn("value") for agg_fn in (count, avg, var_pop, F.min, F.max))
        stats_df = unpivot_measures(df, measures).groupBy("slot").agg(*aggregates)
        for index, n, mean, variance, low, high in stats_df.collect():
            # Force zero variance for constant columns, or scaling would amplify rounding errors.
            moments[index] = Moments(
                n, *((low, 0.0) if low == high else (mean, variance)), low, high
            )
    return moments
