"""Detect hot keys that cause data skew."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, map_from_arrays, shiftright, when, xxhash64

from lintel.functions.values import column, collection_literal
from lintel.operators.single_scan import (
    SketchAggregator,
    make_boundary_aggregator,
    aggregate_sketches,
)
from lintel.workspace import get_shuffle_partitions

SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of ``keys``, as a mapping from key hash to salt bucket count."""

    keys: Sequence[str]
    pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate hot keys from a sketch. The estimate affects only partitioning, not results."""
        ((_, boundaries),) = aggregate_sketches(df, [cls.series(df, keys)])
        return cls.of_cuts(keys, boundaries)

    @staticmethod
    def series(df: DataFrame, keys: Sequence[str]) -> tuple[Column, SketchAggregator]:
        """Build the ``aggregate_sketches`` input that yields the boundaries for ``of_cuts``."""
        total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        return _hash(keys).cast("double"), make_boundary_aggregator(total_buckets)

    @classmethod
    def of_cuts(
        cls, keys: Sequence[str], boundaries: Sequence[float] | None
    ) -> HotKeys:
        """Detect hot keys from evenly spaced quantiles of the key hashes.

        A hash that repeats in ``boundaries`` is hot and gets one salt bucket per occurrence.
        """
        return cls(
            keys, {int(key): n for key, n in Counter(boundaries).most_common() if n > 1}
        )

    @classmethod
    def of_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], count: Column
    ) -> HotKeys:
        """Use row counts to find keys that would fill over a quarter of a shuffle partition.

        At most four keys per partition can be that large, which bounds the collect to the driver.
        """
        total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
            counts_df.sparkSession
        )
        totals_df = counts_df.groupBy(_hash(keys).alias("key")).agg(
            F.sum(count).alias("n")
        )
        num_buckets = ceil(
            col("n") / totals_df.agg(F.sum("n")).scalar() * total_buckets
        )
        hot_keys = (
            totals_df.select("key", num_buckets.alias("pieces"))
            .filter(col("pieces") > 1)
            .collect()
        )
        return cls(keys, dict(sorted(hot_keys, key=lambda row: -row.pieces)))

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return _hash(self.keys).isin(list(self.pieces))

    def piece_count(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        bucket_counts = map_from_arrays(
            collection_literal(list(self.pieces), "array<bigint>"),
            collection_literal(list(self.pieces.values()), "array<int>"),
        )
        return when(self.is_hot(), bucket_counts[_hash(self.keys)]).otherwise(1)


def _hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to 53 bits, so the result casts to double without losing precision."""
    return shiftright(xxhash64(*map(column, keys)), 11)
