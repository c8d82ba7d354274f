"""One-hot encoding with named outputs.

A column's levels are its distinct values in sorted order, with null last if present. A column with
exactly two levels drops the first, so No/Yes becomes a single ``_Yes`` feature; MLlib's encoder
would drop the last. Features are named ``<column>_<level>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when

from lintel.features.categories import (
    CATEGORY,
    COLUMN_INDEX,
    as_category,
    unpivot_categories,
)
from lintel.features.stage import Stage
from lintel.functions.values import column, collection_literal, case_when
from lintel.operators.joins import lookup_join
from lintel.operators.ordering import add_sorted_row_numbers


@dataclass(eq=False)
class IndicatorEncoder(Stage, Estimator):
    """Learns the levels of ``columns``. ``unseen`` levels raise an ``error`` or encode as ``zeros``.

    Each level becomes a column in the query plan, so fitting fails if a column exceeds
    ``max_levels``. ``sparse_indicators`` has no cardinality limit.
    """

    columns: Sequence[str]
    unseen: Literal["error", "zeros"] = "error"
    max_levels: int = 1000

    def _fit(self, df: DataFrame) -> IndicatorModel:
        levels: dict[str, list[str | None]] = {name: [] for name in self.columns}
        if self.columns:
            distinct_df = unpivot_categories(df, self.columns).distinct()
            sorted_df = distinct_df.orderBy(*_level_sort_keys(df, self.columns))
            for col_index, level in sorted_df.take(
                self.max_levels * len(self.columns) + 1
            ):
                levels[self.columns[col_index]].append(level)
        if high_cardinality_cols := [
            name for name, values in levels.items() if len(values) > self.max_levels
        ]:
            raise ValueError(
                f"{high_cardinality_cols} exceed {self.max_levels} levels; use sparse_indicators"
            )
        return IndicatorModel(levels, self.unseen)


@dataclass(eq=False)
class IndicatorModel(Stage, Model):
    """Replaces each column with its 0/1 indicators. Levels are stored as strings."""

    levels: dict[str, list[str | None]]
    unseen: Literal["error", "zeros"] = "error"

    def indicators(self) -> list[tuple[str, Column]]:
        """Return a ``(name, expression)`` pair per feature, in order. Names need not be unique."""
        features = []
        for name, levels in self.levels.items():
            category = as_category(name)
            if self.unseen == "error":
                unseen_error = raise_error(
                    lit(f"{name} has a level that was not seen in training")
                )
                category = when(self._is_known(name), category).otherwise(unseen_error)
            for level in levels[1:] if len(levels) == 2 else levels:
                feature_name = f"{name}_{'null' if level is None else level}"
                features.append(
                    (feature_name, category.eqNullSafe(level).cast("double"))
                )
        return features

    def unseen_column(self) -> Column:
        """The name of the first column whose value was not seen in training, or null."""
        return case_when((~self._is_known(name), name) for name in self.levels).cast(
            "string"
        )

    def _is_known(self, name: str) -> Column:
        levels = self.levels[name]
        is_known_level = as_category(name).isin(
            [level for level in levels if level is not None]
        )
        return when(column(name).isNull(), None in levels).otherwise(is_known_level)

    def _transform(self, df: DataFrame) -> DataFrame:
        passthrough_cols = [
            column(name) for name in df.columns if name not in self.levels
        ]
        return df.select(
            *passthrough_cols, *(expr.alias(name) for name, expr in self.indicators())
        )


def sparse_indicators(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``key``, ``feature_pos`` and ``feature_name`` for each nonzero indicator.

    The levels are never collected to the driver, so there is no cardinality limit.
    """
    distinct_df = unpivot_categories(df, columns).distinct()
    levels_df = add_sorted_row_numbers(
        distinct_df, _level_sort_keys(df, columns), "level_no"
    )
    level_counts = dict(levels_df.groupBy(COLUMN_INDEX).count().collect())
    cardinalities = [
        level_counts.get(col_index, 0) for col_index in range(len(columns))
    ]
    dropped_levels = [
        offset
        for offset, n in zip(accumulate(cardinalities, initial=0), cardinalities)
        if n == 2
    ]
    cumulative_dropped = collection_literal(
        list(accumulate(int(n == 2) for n in cardinalities)), "array<int>"
    )

    source_name = collection_literal(list(columns), "array<string>")[col(COLUMN_INDEX)]
    position = (
        (col("level_no") - cumulative_dropped[col(COLUMN_INDEX)])
        .cast("int")
        .alias("feature_pos")
    )
    features_df = levels_df.filter(~col("level_no").isin(dropped_levels)).select(
        COLUMN_INDEX, CATEGORY, position
    )
    long_df = unpivot_categories(df, columns, column(key))
    return lookup_join(
        long_df,
        features_df,
        [COLUMN_INDEX, CATEGORY],
        spread_by=[key],
        match_nulls=True,
    ).select(
        column(key),
        "feature_pos",
        concat_ws("_", source_name, coalesce(CATEGORY, lit("null"))).alias(
            "feature_name"
        ),
    )


def _level_sort_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return sort keys for unpivoted levels: column index, then value in its original type, nulls last."""
    typed_values = (
        when(
            col(COLUMN_INDEX) == col_index,
            col(CATEGORY).try_cast(df.schema[name].dataType),
        )
        for col_index, name in enumerate(columns)
    )
    return [col(COLUMN_INDEX), *(value.asc_nulls_last() for value in typed_values)]
