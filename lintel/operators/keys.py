"""Primary key validation, upserts and diffs by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, desc, lit, max_by, struct, when

from lintel.functions.values import column, case_when
from lintel.operators.joins import lookup_join


class KeyViolation(ValueError):
    """Raised when a primary key is null or duplicated."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return primary key violations as ``problem``, ``key_value`` (a string) and ``n_rows``.

    ``problem`` is ``missing`` for a null key and ``repeated`` for a duplicate key.
    """
    key_value = col("value")
    counts_df = df.groupBy(column(key).alias("value")).agg(count("*").alias("n_rows"))
    return counts_df.filter(key_value.isNull() | (col("n_rows") > 1)).select(
        when(key_value.isNull(), "missing").otherwise("repeated").alias("problem"),
        key_value.cast("string").alias("key_value"),
        "n_rows",
    )


def require_unique_key(
    df: DataFrame, key: str, existing_df: DataFrame | None = None
) -> None:
    """Raise ``KeyViolation`` with the most frequent violations if ``key`` is null or duplicated.

    Keys in ``existing_df`` are assumed valid and are only checked for conflicts with ``df``.
    """
    keys_df = df.select(column(key))
    if existing_df is not None:
        keys_df = keys_df.union(
            existing_df.select(column(key)).join(keys_df, key, "left_semi")
        )
    top_violations = find_key_violations(keys_df, key).orderBy(desc("n_rows")).take(3)
    if top_violations:
        examples = ", ".join(
            f"{row.key_value} in {row.n_rows} rows" for row in top_violations
        )
        raise KeyViolation(f"{key} is null or repeated: {examples}")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Null versions sort as oldest."""
    values = struct(*(column(name) for name in df.columns if name not in keys))
    latest_values = max_by(values, struct(*map(column, version_cols))).alias("_latest")
    latest_df = df.groupBy(*map(column, keys)).agg(latest_values)
    return latest_df.select(*map(column, keys), "_latest.*").select(
        *map(column, df.columns)
    )


def upsert(existing_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows into ``existing_df`` from ``changes_df``, which must have unique keys."""
    unchanged_df = existing_df.join(changes_df.select(column(key)), key, "left_anti")
    return unchanged_df.unionByName(changes_df).select(
        *map(column, existing_df.columns)
    )


def filter_newer_changes(
    changes_df: DataFrame, existing_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Keep changes that have no existing row or are newer than it by ``version_cols``."""
    version = struct(*map(column, version_cols))
    existing_versions_df = existing_df.filter(
        column(version_cols[0]).isNotNull()
    ).select(column(key).alias("_stored_key"), version.alias("_stored_revision"))
    is_stale = (column(key) == col("_stored_key")) & (
        version <= col("_stored_revision")
    )
    return changes_df.join(existing_versions_df, is_stale, "left_anti")


def classify_inserts(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Add the ``outcome`` of inserting each incoming row under a primary key constraint on ``key``.

    The outcome is the first that applies of ``null_key``, ``exists`` (in ``existing_df``),
    ``repeated`` (within ``incoming_df``) and ``inserted``. ``spread_by`` is a column that
    distinguishes incoming rows with the same key, used to salt the join.
    """
    keys_df = incoming_df.select(column(key), lit(False).alias("taken")).unionByName(
        existing_df.select(column(key), lit(True).alias("taken"))
    )
    key_counts_df = keys_df.groupBy(column(key)).agg(
        bool_or("taken").alias("_taken"), count("*").alias("claims")
    )
    conflicts_df = key_counts_df.filter(col("claims") > 1).drop("claims")
    joined_df = lookup_join(
        incoming_df, conflicts_df, [key], spread_by=[spread_by], how="left"
    )
    key_exists = col("_taken")
    cases = [
        (column(key).isNull(), "null_key"),
        (key_exists, "exists"),
        (~key_exists, "repeated"),
    ]
    return joined_df.withColumn("outcome", case_when(cases, "inserted")).drop("_taken")


def diff_by_key(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that differ, with ``change_kind`` of ``added``, ``removed`` or ``changed``.

    ``old`` and ``new`` hold the non-key columns as structs, or null if that side has no such row.
    """
    values = struct(*(column(name) for name in before_df.columns if name != key))
    old, new = col("old"), col("new")
    joined_df = before_df.select(column(key), values.alias("old")).join(
        after_df.select(column(key), values.alias("new")), key, "full"
    )
    change_kind = case_when(
        [(old.isNull(), "added"), (new.isNull(), "removed")], "changed"
    )
    diff_df = joined_df.filter(~old.eqNullSafe(new))
    return diff_df.select(column(key), change_kind.alias("change_kind"), old, new)
