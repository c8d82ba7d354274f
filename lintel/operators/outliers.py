"""Outlier removal based on the interquartile range (Tukey's fences)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from lintel.functions.values import (
    all_of,
    case_when,
    is_between,
    as_double,
    create_small_dataframe,
)
from lintel.operators.columns import NUMERIC, columns_of_type
from lintel.operators.quantiles import Quantiles, compute_quantiles
from lintel.operators.sketches import estimate_quantiles

IQR_MULTIPLIER = 1.5

_FENCE_SCHEMA = (
    "column_name string, q1 double, q3 double, low_fence double, high_fence double"
)


@dataclass(frozen=True)
class Fence:
    """The quartiles of one column and the inclusive bounds for its non-outlier values."""

    column_name: str
    q1: float
    q3: float
    low_fence: float
    high_fence: float

    @classmethod
    def around(
        cls, name: str, quantiles: Quantiles, multiplier: float = IQR_MULTIPLIER
    ) -> Fence:
        q1, q3 = quantiles.at[0.25], quantiles.at[0.75]
        margin = multiplier * (q3 - q1)
        return cls(name, q1, q3, q1 - margin, q3 + margin)

    def admits(self) -> Column:
        """Return a predicate: true within the fences, false for outliers or NaN, null for null."""
        return is_between(self.column_name, self.low_fence, self.high_fence)

    def lacks_value(self) -> Column:
        return as_double(self.column_name).isNull()


@dataclass(frozen=True)
class Fences:
    """Fences for multiple columns, all fitted on the same data.

    A column with no values has no fence and is skipped, since checking it would drop every row.
    """

    tested: Sequence[Fence]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        names: Sequence[str],
        multiplier: float = IQR_MULTIPLIER,
        tolerance: float = 0.0,
    ) -> Fences:
        """Fit fences from exact quartiles, or approximate ones within a rank ``tolerance``."""
        return cls.around(
            estimate_quantiles(df, names, (0.25, 0.75), tolerance), multiplier
        )

    @classmethod
    def around(
        cls, quantiles: dict[str, Quantiles], multiplier: float = IQR_MULTIPLIER
    ) -> Fences:
        return cls(
            [
                Fence.around(name, stats, multiplier)
                for name, stats in quantiles.items()
                if stats.n
            ]
        )

    @classmethod
    def from_frame(cls, fences_df: DataFrame) -> Fences:
        """Load fences from a DataFrame with one row per column. The inverse of ``to_frame``."""
        return cls([Fence(**row.asDict()) for row in fences_df.collect()])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, map(asdict, self.tested), _FENCE_SCHEMA)

    def admit(self) -> Column:
        """Return a predicate that all checked columns are non-missing and within their fences."""
        return all_of(fence.admits() for fence in self.tested)

    def fault(self) -> Column:
        """Return a struct of ``reason`` and ``failed_column`` for rejected rows, otherwise null.

        ``missing_value`` takes precedence over ``outlier``, and columns are checked in name order.
        """

        def build_failure(reason: str, fence: Fence) -> Column:
            name = lit(fence.column_name)
            return struct(lit(reason).alias("reason"), name.alias("failed_column"))

        sorted_fences = sorted(self.tested, key=lambda fence: fence.column_name)
        missing_cases = [
            (fence.lacks_value(), build_failure("missing_value", fence))
            for fence in sorted_fences
        ]
        outlier_cases = [
            (~fence.admits(), build_failure("outlier", fence))
            for fence in sorted_fences
        ]
        no_failure = lit(None).cast("struct<reason string, failed_column string>")
        return case_when(missing_cases + outlier_cases, no_failure)


def remove_outliers(
    df: DataFrame, untested: Sequence[str] = (), multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep rows within the fences of every numeric column not listed in ``untested``."""
    names = columns_of_type(df, NUMERIC, exclude=untested)
    return df.filter(Fences.fit(df, names, multiplier).admit())


def build_fence_report(
    df: DataFrame, names: Sequence[str], fences: Fences
) -> DataFrame:
    """Report the fences and rejected row counts for each named column in a single scan.

    ``n_null``, ``n_below`` and ``n_above`` count the column's failures, and ``n_only`` counts the
    rows rejected by this column alone.
    """
    fences_by_name = {fence.column_name: fence for fence in fences.tested}
    failure_flags = {
        name: ~coalesce(fence.admits(), lit(False))
        for name, fence in fences_by_name.items()
    }
    failure_count = sum(
        (failed.cast("int") for failed in failure_flags.values()), lit(0)
    )

    def summarize_column(name: str) -> Column:
        bounds = {
            field: lit(getattr(fences_by_name.get(name), field, None)).cast("double")
            for field in ("q1", "q3", "low_fence", "high_fence")
        }
        value = as_double(name)
        return struct(
            lit(name).alias("column_name"),
            *(bound.alias(field) for field, bound in bounds.items()),
            count_if(value.isNull()).alias("n_null"),
            count_if(value < bounds["low_fence"]).alias("n_below"),
            count_if(value > bounds["high_fence"]).alias("n_above"),
            count_if(
                failure_flags.get(name, lit(False)) & (col("_failures") == 1)
            ).alias("n_only"),
        )

    report_df = df.withColumn("_failures", failure_count).agg(
        array(*map(summarize_column, names)).alias("lines")
    )
    return report_df.select(inline("lines"))


def flag_outliers_iteratively(
    df: DataFrame, names: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Refit and apply fences until convergence, adding a one-based ``removed_in_pass`` column.

    The rows remaining after any pass are those within the tightest bounds so far. Each pass
    therefore scans ``df`` with a single range filter, and the query plan does not grow.
    """
    tightest_bounds: dict[str, tuple[float, float]] = {}
    removal_cases = []
    while True:
        remaining_df = df.filter(
            all_of(
                is_between(name, *bounds) for name, bounds in tightest_bounds.items()
            )
        )
        quantiles = compute_quantiles(remaining_df, names, (0.0, 0.25, 0.75, 1.0))
        # A column's first fence may drop nulls; later ones only matter if they exclude its min or max.
        active_fences = [
            fence
            for fence in Fences.around(quantiles, multiplier).tested
            if fence.column_name not in tightest_bounds
            or quantiles[fence.column_name].at[0.0] < fence.low_fence
            or quantiles[fence.column_name].at[1.0] > fence.high_fence
        ]
        if not active_fences:
            return df.withColumn(
                "removed_in_pass", case_when(removal_cases).cast("int")
            )
        for fence in active_fences:
            extremes = quantiles[fence.column_name].at
            low = max(fence.low_fence, extremes[0.0])
            high = min(fence.high_fence, extremes[1.0])
            tightest_bounds[fence.column_name] = low, high
        removal_cases.append(
            (
                ~coalesce(Fences(active_fences).admit(), lit(False)),
                len(removal_cases) + 1,
            )
        )
