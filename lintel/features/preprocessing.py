"""Preprocess groups of columns and assemble them into one feature array."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode

from lintel.features.indicators import IndicatorEncoder, IndicatorModel
from lintel.features.roles import ColumnRoles
from lintel.features.scaling import Standardizer, StandardizerModel
from lintel.features.stage import Stage
from lintel.features.target_encoding import (
    TargetEncoder,
    TargetEncoderModel,
    encoded_column_name,
)
from lintel.functions.values import column, collection_literal, as_double
from lintel.operators.columns import require_columns
from lintel.operators.ordering import RangeBoundaries
from lintel.workspace import run_concurrently

FEATURES = "features"


@dataclass(eq=False)
class Preprocessor(Stage, Estimator):
    """Applies a preprocessing step to each group of columns. Features are ordered by group.

    Attributes:
        label: the column to predict; only target encoding depends on it.
        order: a unique numeric key that orders the training rows.
        passed: columns to pass through unchanged.
        indicated: columns to one-hot encode; see ``IndicatorEncoder`` for ``unseen``.
        encoded: columns to target-encode.
        scaled: columns to standardize.
    """

    label: str
    order: str
    passed: Sequence[str] = ()
    indicated: Sequence[str] = ()
    encoded: Sequence[str] = ()
    scaled: Sequence[str] = ()
    unseen: Literal["error", "zeros"] = "zeros"

    @classmethod
    def for_roles(
        cls, preset: str, roles: ColumnRoles, label_col: str, order_col: str
    ) -> Preprocessor:
        """Build a preprocessor from a named preset. All presets standardize the numeric columns.

        ``scaled`` passes binary columns through and standardizes categorical ones. ``encoded`` drops
        binary columns and ``indicated`` one-hot encodes them; both target-encode categorical ones.
        """
        presets = {
            "scaled": {
                "passed": roles.binary,
                "scaled": roles.categorical + roles.numeric,
            },
            "encoded": {"encoded": roles.categorical, "scaled": roles.numeric},
            "indicated": {
                "indicated": roles.binary,
                "encoded": roles.categorical,
                "scaled": roles.numeric,
            },
        }
        if preset not in presets:
            raise ValueError(
                f"unknown preprocessing {preset!r}; choose from {list(presets)}"
            )
        return cls(label_col, order_col, **presets[preset])

    @property
    def inputs(self) -> list[str]:
        return [*self.passed, *self.indicated, *self.encoded, *self.scaled]

    def _fit(self, df: DataFrame) -> PreprocessorModel:
        if self.label in self.inputs:
            raise ValueError(f"the label {self.label} cannot be a feature")
        require_columns(df, self.inputs)
        encoder = TargetEncoder(self.encoded, self.label, self.order)
        models = run_concurrently(
            df.sparkSession,
            lambda: IndicatorEncoder(self.indicated, self.unseen).fit(df),
            lambda: encoder.fit(df) if self.encoded else None,
            lambda: Standardizer(self.scaled).fit(df),
        )
        return PreprocessorModel(self, *models)


@dataclass(eq=False)
class PreprocessorModel(Stage, Model):
    """Adds ``features``, an array of doubles in ``feature_names`` order. Nulls are preserved.

    Given ``output_cols`` (one name per feature), methods add those scalar columns instead.
    """

    settings: Preprocessor
    indicator: IndicatorModel
    encoder: TargetEncoderModel | None
    scaler: StandardizerModel

    def feature_names(self) -> list[str]:
        return [name for name, _ in self._features()]

    def transform_training(
        self,
        df: DataFrame,
        ranges: RangeBoundaries | None = None,
        output_cols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add features to the training data without leaking a row's own label."""
        encoded_df = self.encoder.transform_training(df, ranges) if self.encoder else df
        return self._assemble(encoded_df, output_cols)

    def transform_new(
        self, df: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Add features to rows not seen in training, as ``transform`` does."""
        require_columns(df, self.settings.inputs)
        return self._assemble(
            self.encoder.transform(df) if self.encoder else df, output_cols
        )

    def to_long(self, transformed_df: DataFrame, key: str) -> DataFrame:
        """Unpivot to one row per ``key`` and feature: ``feature_pos``, ``feature_name``, ``feature_value``."""
        exploded_features = posexplode(FEATURES).alias("feature_pos", "feature_value")
        name = collection_literal(self.feature_names(), "array<string>")[
            col("feature_pos")
        ]
        long_df = transformed_df.select(column(key), exploded_features)
        return long_df.select(
            column(key), "feature_pos", name.alias("feature_name"), "feature_value"
        )

    def to_wide(self, transformed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols`` and one named column per feature."""
        feature_cols = (
            col(FEATURES)[index].alias(name)
            for index, name in enumerate(self.feature_names())
        )
        return transformed_df.select(*map(column, passthrough_cols), *feature_cols)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.transform_new(df)

    def _features(self) -> list[tuple[str, Column]]:
        return [
            *((name, as_double(name)) for name in self.settings.passed),
            *self.indicator.indicators(),
            *(
                (name, column(encoded_column_name(name)))
                for name in self.settings.encoded
            ),
            *((name, self.scaler.scaled(name)) for name in self.settings.scaled),
        ]

    def _assemble(
        self, encoded_df: DataFrame, output_cols: Sequence[str] | None
    ) -> DataFrame:
        feature_exprs = [expr for _, expr in self._features()]
        if output_cols is None:
            new_cols = {FEATURES: array(*feature_exprs).cast("array<double>")}
        else:
            new_cols = dict(zip(output_cols, feature_exprs, strict=True))
        return encoded_df.withColumns(new_cols).drop(
            *map(encoded_column_name, self.settings.encoded)
        )
