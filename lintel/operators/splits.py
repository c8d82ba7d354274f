"""Reproducible folds, holdouts and class weights. Row order is defined by a unique key."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from lintel.functions.values import column, case_when
from lintel.operators.ordering import (
    RangeBoundaries,
    add_row_numbers,
    add_running_totals,
)
from lintel.workspace import run_concurrently

FOLD_COL = "fold"
IN_HOLDOUT_COL = "in_holdout"

# Class sizes become literals in the query plan, so label cardinality is capped by default.
MAX_CLASSES = 1000


def count_rows_by_class(
    df: DataFrame,
    label_col: str,
    order_col: str | None = None,
    max_classes: int = MAX_CLASSES,
) -> dict[Any, int]:
    """Count rows per class, ordered by first appearance in ``order_col``, or by label if unset."""
    counts_df = df.groupBy(column(label_col).alias("label")).agg(
        count("*").alias("size"), F.min(column(order_col or label_col)).alias("first")
    )
    class_rows = counts_df.orderBy("first").take(max_classes + 1)
    if len(class_rows) > max_classes:
        raise ValueError(
            f"{label_col} has more than {max_classes} values and is not a class label"
        )
    return {row.label: row.size for row in class_rows}


def compute_class_weight(label_col: str, class_sizes: Mapping[Any, int]) -> Column:
    """Return each row's class weight: the largest class size divided by its own class size."""
    max_size = max(class_sizes.values(), default=0)
    return _map_by_class(
        label_col, {label: max_size / n for label, n in class_sizes.items()}
    ).cast("double")


def compute_fold_sizes(n: int, num_folds: int, offset: int = 0) -> list[int]:
    """Return fold sizes for ``n`` rows assigned round-robin, continuing after ``offset`` rows."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    return [
        n // num_folds + ((fold - offset) % num_folds < n % num_folds)
        for fold in range(num_folds)
    ]


def assign_contiguous_folds(df: DataFrame, order_col: str, num_folds: int) -> DataFrame:
    """Add zero-based ``row_pos`` and ``fold`` columns for an unshuffled k-fold split.

    Folds are contiguous. If the rows do not divide evenly, the first folds get one extra row.
    """
    numbered = add_row_numbers(df, order_col, "row_pos")
    fold = _get_block_index(
        col("row_pos"), compute_fold_sizes(numbered.count, num_folds)
    )
    return numbered.rows.withColumn(FOLD_COL, fold)


def assign_stratified_folds(
    df: DataFrame,
    order_col: str,
    label_col: str,
    num_folds: int,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Add a ``fold`` column for an unshuffled stratified k-fold split.

    Fold sizes differ by at most one, both per class and overall.
    """
    class_sizes, ranked_df = run_concurrently(
        df.sparkSession,
        lambda: count_rows_by_class(df, label_col, order_col, max_classes),
        lambda: _rank_within_class(df, [order_col], label_col),
    )
    fold_by_class = {
        label: _get_block_index(col("_rank"), compute_fold_sizes(n, num_folds, offset))
        for (label, n), offset in zip(
            class_sizes.items(), accumulate(class_sizes.values(), initial=0)
        )
    }
    return ranked_df.withColumn(
        FOLD_COL, _map_by_class(label_col, fold_by_class).cast("int")
    ).drop("_rank")


def compute_holdout_sizes(
    class_sizes: Mapping[Any, int], fraction: float
) -> dict[Any, int]:
    """Return the holdout size of each class, summing to ``ceil(fraction * total)`` rows.

    Training rows are allocated by the largest remainder method, with ties going to the earlier class.
    """
    if not 0 < fraction < 1:
        raise ValueError(f"the holdout share must lie between 0 and 1, not {fraction}")
    total = sum(class_sizes.values())
    train_total = total - math.ceil(Fraction(str(fraction)) * total)
    train_sizes = {label: train_total * n // total for label, n in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: -(train_total * class_sizes[label] % total)
    )
    for label in by_remainder[: train_total - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return {label: n - train_sizes[label] for label, n in class_sizes.items()}


def assign_stratified_holdout(
    df: DataFrame,
    key_col: str,
    label_col: str,
    fraction: float = 0.25,
    seed: int = 42,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Add ``in_holdout`` and ``class_holdout_size`` for a random split with exact per-class sizes.

    Rows are ranked within their class by a seeded hash of ``key_col``, so the split is
    independent of partitioning and physical row order.
    """
    class_sizes = count_rows_by_class(df, label_col, max_classes=max_classes)
    holdout_size = _map_by_class(
        label_col, compute_holdout_sizes(class_sizes, fraction)
    ).cast("bigint")
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), column(key_col)))
    ranked_df = _rank_within_class(
        hashed_df,
        ["_draw", key_col],
        label_col,
        RangeBoundaries.of_hashes(df.sparkSession),
    )
    split_df = ranked_df.withColumns(
        {
            IN_HOLDOUT_COL: col("_rank") < holdout_size,
            "class_holdout_size": holdout_size,
        }
    )
    return split_df.drop("_draw", "_rank")


def assign_latest_holdout(
    df: DataFrame, order_col: str, fraction: float = 0.2, allow_empty: bool = False
) -> DataFrame:
    """Add an ``in_holdout`` column that is true for the last ``floor(fraction * n)`` rows."""
    numbered = add_row_numbers(df, order_col, "_position")
    train_size = numbered.count - math.floor(Fraction(str(fraction)) * numbered.count)
    if not (allow_empty or 0 < train_size < numbered.count):
        raise ValueError(
            f"a share of {fraction} of {numbered.count} rows leaves one side empty"
        )
    return numbered.rows.withColumn(
        IN_HOLDOUT_COL, col("_position") >= train_size
    ).drop("_position")


def _rank_within_class(
    df: DataFrame,
    order_cols: list[str],
    label_col: str,
    ranges: RangeBoundaries | None = None,
) -> DataFrame:
    ranked_df = add_running_totals(
        df, order_cols, {"_rank": [label_col]}, before={"n": lit(1)}, ranges=ranges
    )
    return ranked_df.withColumn("_rank", col("_rank.n"))


def _map_by_class(label_col: str, mapping: Mapping[Any, Any]) -> Column:
    return case_when(
        (column(label_col).eqNullSafe(label), value) for label, value in mapping.items()
    )


def _get_block_index(position: Column, block_sizes: list[int]) -> Column:
    ends = list(accumulate(block_sizes))[:-1]
    return case_when(
        ((position < end, block) for block, end in enumerate(ends)), len(ends)
    )
