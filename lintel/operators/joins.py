"""Many-to-one joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from lintel.functions.values import all_of, column
from lintel.operators.skew import HotKeys
from lintel.workspace import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)

_SALT_COL = "_piece"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    lookup_bytes: int | None = None,
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if it fits within the broadcast threshold. Otherwise it is
    shuffled and the hot keys of ``df`` are salted: their rows are spread across salt buckets, and
    the matching lookup row is replicated for each bucket.

    Args:
        on: Join key columns, with the same names on both sides.
        spread_by: Columns of ``df`` that vary within a key. The salt is their hash rather than
            a random number, so a retried task sends every row to the same partition.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        match_nulls: Whether to compare join keys with null-safe equality.
        lookup_bytes: Size of the lookup table, if already measured.
        find_hot: Callable that finds the hot keys more cheaply than sampling ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    join_keys = list(on)
    size_bytes = (
        estimate_size_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    )
    join_hint = _choose_join_hint(df.sparkSession, size_bytes)
    if join_hint != "broadcast":
        hot_keys = find_hot() if find_hot else HotKeys.of(df, on)
        if hot_keys:
            df, lookup_df = _add_salt(df, lookup_df, hot_keys, spread_by)
            join_keys.append(_SALT_COL)

    aliases = {key: f"_lookup_{i}" for i, key in enumerate(join_keys)}
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    condition = all_of(
        column(key).eqNullSafe(col(alias)) if match_nulls else column(key) == col(alias)
        for key, alias in aliases.items()
    )
    joined_df = df.join(
        lookup_df.hint(join_hint) if join_hint else lookup_df, condition, how
    )
    return joined_df.drop(_SALT_COL, *aliases.values())


def _choose_join_hint(spark: SparkSession, size_bytes: int) -> str | None:
    """Choose a join hint from the size of the lookup table.

    Returns ``broadcast`` if the whole table fits within the broadcast threshold, ``shuffle_hash``
    if an average shuffle partition does, and ``None`` otherwise.
    """
    threshold = get_broadcast_threshold(spark)
    if size_bytes <= threshold:
        return "broadcast"
    return (
        "shuffle_hash"
        if size_bytes <= threshold * get_shuffle_partitions(spark)
        else None
    )


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    # Cast the lookup keys, since equal values only hash the same if their types match. Keys that
    # cannot be cast losslessly would never match, so their rows are dropped.
    for key in hot_keys.keys:
        target_type = df.schema[key].dataType
        if lookup_df.schema[key].dataType.simpleString() != target_type.simpleString():
            cast_key = column(key).try_cast(target_type)
            lookup_df = lookup_df.filter(cast_key.eqNullSafe(column(key))).withColumn(
                key, cast_key
            )
    n_salt_buckets = hot_keys.piece_count()
    return (
        df.withColumn(_SALT_COL, pmod(F.hash(*map(column, spread_by)), n_salt_buckets)),
        lookup_df.withColumn(_SALT_COL, explode(sequence(lit(0), n_salt_buckets - 1))),
    )
