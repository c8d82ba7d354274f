"""Target encoding with smoothed label means (Prokhorenkova et al. 2018).

A category with ``C`` rows and label sum ``S`` is encoded as ``(S + m) / (C + 1)``, where the
prior ``m`` is the mean training label.

- Training rows use only earlier rows of the same category, to avoid target leakage.
- New rows use all training rows of their category, or ``m`` if there were fewer than two.

MLlib's ``TargetEncoder`` does neither. The totals are kept in a DataFrame, since a
high-cardinality column may have nearly as many categories as rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    try_divide,
    when,
    zeroifnull,
)

from lintel.features.categories import (
    CATEGORY,
    COLUMN_INDEX,
    as_category,
    unpivot_categories,
)
from lintel.features.stage import Stage
from lintel.functions.values import column, collection_literal, as_double
from lintel.operators.joins import lookup_join
from lintel.operators.ordering import RangeBoundaries, add_running_totals
from lintel.operators.single_scan import SUM_AGGREGATOR, aggregate_sketches
from lintel.operators.skew import HotKeys
from lintel.operators.splits import FOLD_COL
from lintel.workspace import materialize

MIN_CATEGORY_ROWS = 2

# Estimated broadcast size of one totals row, excluding the category string.
_ROW_BYTES = 48


def encoded_column_name(name: str) -> str:
    """Return the name of the target-encoded output column for ``name``."""
    return f"{name}_code"


def smoothed_mean(total: Column, n: Column, prior: Column) -> Column:
    return (total + prior) / (n + 1)


def inference_encoding(prior: Column) -> Column:
    """Return the inference-time encoding for a row of ``compute_category_totals``."""
    category_mean = smoothed_mean(col("total"), col("n"), prior)
    return when(_has_min_category_rows(), category_mean).otherwise(prior)


def global_label_mean() -> Column:
    """Aggregate category totals into the mean label; valid because each column counts every row once."""
    return try_divide(F.sum("total"), F.sum("n"))


def compute_category_totals(
    df: DataFrame, columns: Sequence[str], label_col: str, *group_cols: str
) -> DataFrame:
    """Compute label count ``n`` and sum ``total`` per ``COLUMN_INDEX`` and ``CATEGORY``. Supports streaming."""
    long_df = unpivot_categories(
        df, columns, as_double(label_col).alias("_label"), *map(column, group_cols)
    )
    return long_df.groupBy(COLUMN_INDEX, CATEGORY, *map(column, group_cols)).agg(
        count("_label").alias("n"), F.sum("_label").alias("total")
    )


def add_ordered_encodings(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    order_col: str,
    prior: float | None = None,
    ranges: RangeBoundaries | None = None,
) -> DataFrame:
    """Add ``<name>_code`` from each category's preceding rows, and their count as ``<name>_earlier``.

    Pass the mean label of ``df`` as ``prior`` if it is already known.
    """
    label = as_double(label_col)
    hot_keys = None
    if prior is None or ranges is None or len(columns) == 1:
        sketch_specs = (
            (label, SUM_AGGREGATOR),
            RangeBoundaries.series(df, order_col),
            HotKeys.series(df, columns[:1]),
        )
        (n, total), (n_rows, order_quantiles), (_, key_quantiles) = aggregate_sketches(
            df, sketch_specs
        )
        prior = total / n if prior is None and n else prior
        ranges = ranges or RangeBoundaries.of_cuts(order_quantiles, n_rows)
        hot_keys = (
            HotKeys.of_cuts(columns, key_quantiles) if len(columns) == 1 else None
        )
    groupings = {
        f"_earlier_{col_index}": [name] for col_index, name in enumerate(columns)
    }
    measures = {"total": label, "n": label.isNotNull().cast("int")}
    running_totals_df = add_running_totals(
        df, [order_col], groupings, before=measures, ranges=ranges, hot=hot_keys
    )
    new_cols = {}
    for name, preceding in zip(columns, map(col, groupings)):
        new_cols[f"{name}_earlier"] = preceding["n"]
        new_cols[encoded_column_name(name)] = smoothed_mean(
            preceding["total"], preceding["n"], lit(prior)
        )
    return running_totals_df.withColumns(new_cols).drop(*groupings)


@dataclass(eq=False)
class TargetEncoder(Stage, Estimator):
    """Learns the label totals per category of ``columns``. ``order`` is a unique numeric key."""

    columns: Sequence[str]
    label: str
    order: str

    def _fit(self, df: DataFrame) -> TargetEncoderModel:
        totals_df = materialize(compute_category_totals(df, self.columns, self.label))
        prior, *lookup_sizes = totals_df.agg(
            global_label_mean(), *_estimate_lookup_bytes(len(self.columns))
        ).first()
        lookup_df = totals_df.filter(_has_min_category_rows())
        return TargetEncoderModel(
            list(self.columns), self.label, self.order, prior, lookup_df, lookup_sizes
        )


@dataclass(eq=False)
class TargetEncoderModel(Stage, Model):
    """Adds a ``<name>_code`` per column. Use ``transform_training`` for the training data."""

    columns: list[str]
    label: str
    order: str
    prior: float | None
    totals: DataFrame
    bytes_per_column: list[int]

    def transform_training(
        self, df: DataFrame, ranges: RangeBoundaries | None = None
    ) -> DataFrame:
        """Encode each row from preceding rows only; ``transform`` would leak the row's own label."""
        encoded_df = add_ordered_encodings(
            df, self.columns, self.label, self.order, self.prior, ranges
        )
        return encoded_df.drop(*(f"{name}_earlier" for name in self.columns))

    def _transform(self, df: DataFrame) -> DataFrame:
        prior = lit(self.prior).cast("double")
        lookup_sizes = dict(zip(self.columns, self.bytes_per_column))
        salt_cols = [self.order] if self.order in df.columns else df.columns
        return _join_encodings(
            df, self.totals, lookup_sizes, prior, [CATEGORY], salt_cols
        )


def compute_out_of_fold_totals(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute in-fold (``own_n``, ``own_total``) and out-of-fold (``n``, ``total``) category totals.

    The other folds are summed directly rather than derived by subtraction, so a fold's labels
    cannot leak into its ``n`` and ``total`` even through rounding error.
    """
    category_window = Window.partitionBy(COLUMN_INDEX, CATEGORY).orderBy(FOLD_COL)
    frames = [(Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)]

    def sum_other_folds(name: str) -> Column:
        preceding, following = (
            F.sum(name).over(category_window.rowsBetween(*frame)) for frame in frames
        )
        return (coalesce(preceding, lit(0)) + coalesce(following, lit(0))).alias(name)

    in_fold_cols = [col(name).alias(f"own_{name}") for name in ("n", "total")]
    totals_df = compute_category_totals(df, columns, label_col, FOLD_COL)
    return totals_df.select(
        COLUMN_INDEX,
        CATEGORY,
        FOLD_COL,
        *in_fold_cols,
        sum_other_folds("n"),
        sum_other_folds("total"),
    )


def compute_out_of_fold_prior(df: DataFrame, label_col: str, num_folds: int) -> Column:
    """Return an expression for the mean label over all folds except the row's own."""
    label = as_double(label_col)
    means = df.agg(
        *(avg(when(col(FOLD_COL) != fold, label)) for fold in range(num_folds))
    ).first()
    return collection_literal(list(means), "array<double>")[col(FOLD_COL)]


def add_out_of_fold_encodings(
    df: DataFrame, columns: Sequence[str], label_col: str, prior: Column
) -> DataFrame:
    """Add ``<name>_code`` as an encoder fitted on the other folds would, without refitting.

    ``prior`` comes from ``compute_out_of_fold_prior``.
    """
    totals_df = compute_out_of_fold_totals(df, columns, label_col).drop(
        "own_n", "own_total"
    )
    lookup_df = materialize(totals_df.filter(_has_min_category_rows()))
    lookup_sizes = dict(
        zip(columns, lookup_df.agg(*_estimate_lookup_bytes(len(columns))).first())
    )
    return _join_encodings(
        df, lookup_df, lookup_sizes, prior, [CATEGORY, FOLD_COL], df.columns
    )


def _has_min_category_rows() -> Column:
    return col("n") >= MIN_CATEGORY_ROWS


def _estimate_lookup_bytes(num_columns: int) -> list[Column]:
    """Return aggregates over the totals that estimate each column's lookup table size in bytes."""
    row_bytes = when(
        _has_min_category_rows(), zeroifnull(octet_length(CATEGORY)) + _ROW_BYTES
    )
    return [
        zeroifnull(F.sum(when(col(COLUMN_INDEX) == col_index, row_bytes)))
        for col_index in range(num_columns)
    ]


def _join_encodings(
    df: DataFrame,
    totals_df: DataFrame,
    lookup_sizes: Mapping[str, int],
    prior: Column,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join the encodings for each column in ``lookup_sizes`` separately, so small lookups can be broadcast."""
    encoded_df = df
    for col_index, (name, size_bytes) in enumerate(lookup_sizes.items()):
        encoding = inference_encoding(prior).alias("_code")
        joined_df = lookup_join(
            encoded_df.withColumn(CATEGORY, as_category(name)),
            totals_df.filter(col(COLUMN_INDEX) == col_index).select(
                *join_keys, encoding
            ),
            join_keys,
            spread_by=salt_cols,
            how="left",
            match_nulls=True,
            lookup_bytes=size_bytes,
            find_hot=partial(
                HotKeys.of, df.withColumn(CATEGORY, as_category(name)), join_keys
            ),
        )
        encoded_df = joined_df.withColumn(
            encoded_column_name(name), coalesce("_code", prior)
        )
        encoded_df = encoded_df.drop(CATEGORY, "_code")
    return encoded_df
