"""Detection and removal of duplicates: rows that are equal in every column except the key.

Comparisons are null-safe and NaN is treated as null. Duplicates are counted with an aggregation
rather than a window, so partial aggregation reduces a row with millions of duplicates to one row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, xxhash64

from lintel.functions.values import column
from lintel.operators.columns import nan_to_null, require_columns
from lintel.operators.joins import lookup_join
from lintel.operators.skew import HotKeys
from lintel.workspace import materialize

COPIES = "copies"
REVISED_KEY = "_revised_key"
REVISED_COPIES = "_revised_copies"


def count_duplicates(
    df: DataFrame, key: str, revised_col: str | None = None
) -> DataFrame:
    """Return one row per duplicate group: its smallest ``key``, values and row count (``copies``).

    The boolean column ``revised_col`` marks the rows of a second version of the table. These are
    aggregated separately into ``REVISED_KEY`` and ``REVISED_COPIES``, and values found in both
    versions share one output row. The count is 0 for a version that lacks those values.
    """
    require_columns(df, filter(None, [key, revised_col]))
    if COPIES in df.columns:
        raise ValueError(
            f"rename the input column {COPIES!r}; the result needs that name"
        )
    if revised_col is None:
        return merge_duplicate_groups(nan_to_null(df).withColumn(COPIES, lit(1)), key)
    data_cols = [name for name in df.columns if name != revised_col]
    is_revised = column(revised_col)
    grouped = nan_to_null(df).groupBy(
        *(column(name) for name in data_cols if name != key)
    )
    counts_df = grouped.agg(
        F.min(when(~is_revised, column(key))).alias(key),
        count_if(~is_revised).alias(COPIES),
        F.min(when(is_revised, column(key))).alias(REVISED_KEY),
        count_if(is_revised).alias(REVISED_COPIES),
    )
    return counts_df.select(
        *map(column, data_cols), COPIES, REVISED_KEY, REVISED_COPIES
    )


def merge_duplicate_groups(groups_df: DataFrame, key: str) -> DataFrame:
    """Merge groups from ``count_duplicates`` that became identical after a column was dropped."""
    value_cols = [
        column(name) for name in groups_df.columns if name not in (key, COPIES)
    ]
    grouped = groups_df.groupBy(*value_cols)
    merged_df = grouped.agg(F.min(column(key)).alias(key), F.sum(COPIES).alias(COPIES))
    return merged_df.select(*map(column, groups_df.columns))


def deduplicate_keep_first(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate, keeping the row with the smallest ``key`` in each group."""
    return count_duplicates(df, key).drop(COPIES)


def deduplicate_keep_none(df: DataFrame, key: str) -> DataFrame:
    """Drop every row that has a duplicate, including the first occurrence."""
    return count_duplicates(df, key).filter(col(COPIES) == 1).drop(COPIES)


def find_duplicate_rows(
    df: DataFrame, key: str, groups_df: DataFrame | None = None
) -> DataFrame:
    """Return ``key``, ``first_key`` and ``copies`` for every row that has a duplicate.

    Pass the result of ``count_duplicates(df, key)`` as ``groups_df`` to avoid recomputing it.
    """
    if groups_df is None:
        groups_df = count_duplicates(df, key)
    # Put the hash first in the join key, so one numeric comparison rules out most non-matches.
    content = struct(*(column(name) for name in df.columns if name != key))
    join_key_exprs = [xxhash64(content).alias("_hash"), content.alias("_content")]
    join_keys = ["_hash", "_content"]

    duplicate_groups_df = materialize(groups_df.filter(col(COPIES) > 1))
    duplicate_groups_df = duplicate_groups_df.select(
        *join_key_exprs, column(key).alias("first_key"), COPIES
    )
    duplicates_df = lookup_join(
        nan_to_null(df).select(column(key), *join_key_exprs),
        duplicate_groups_df,
        join_keys,
        spread_by=[key],
        find_hot=lambda: HotKeys.of_counts(duplicate_groups_df, join_keys, col(COPIES)),
    )
    return duplicates_df.drop(*join_keys)
