"""Row numbers and running totals without a window over an entire table or group.

The sort column is split into ranges with roughly equal row counts. A small aggregation computes
each group's totals per range, and the total of the preceding ranges is added to each range as an
extra offset row that sorts first. Windows are then partitioned by range, so the data is shuffled
once and no task holds more than one range, even for the largest group.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from lintel.functions.values import column, collection_literal, as_double
from lintel.operators.single_scan import (
    SketchAggregator,
    make_boundary_aggregator,
    aggregate_sketches,
)
from lintel.operators.skew import HotKeys
from lintel.workspace import materialize, get_shuffle_partitions

RANGE_COL = "_range"
RANGES_PER_TASK = 16
MAX_RANGES = 200_000
ROWS_PER_RANGE = 50_000
# Each grouping re-sorts a task's rows and retains its own copy until the task ends.
SORTED_ROWS_PER_TASK = 600_000

_OFFSET_GROUPING_COL = "_carry_for"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class RangeBoundaries:
    """Range boundaries for a numeric sort column. They affect load balancing, not results.

    ``n_rows`` is the input row count, or 0 if unknown.
    """

    cuts: Sequence[float]
    n_rows: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, order_by: str, wanted: int | None = None
    ) -> RangeBoundaries:
        """Compute boundaries in one scan, using a sketch sized for the number of ranges.

        The boundaries are computed once, up front, so that retried tasks see the same ranges.
        """
        ((n_rows, boundaries),) = aggregate_sketches(
            df, [cls.series(df, order_by, wanted)]
        )
        return cls.of_cuts(boundaries, n_rows)

    @staticmethod
    def series(
        df: DataFrame, order_by: str, wanted: int | None = None
    ) -> tuple[Column, SketchAggregator]:
        """Return the ``aggregate_sketches`` spec that computes the boundaries for ``of_cuts``."""
        return as_double(order_by), make_boundary_aggregator(
            wanted or _get_num_ranges(df.sparkSession)
        )

    @classmethod
    def of_cuts(
        cls, boundaries: Sequence[float] | None, n_rows: int = 0
    ) -> RangeBoundaries:
        return cls(
            sorted(
                {boundary for boundary in boundaries or () if math.isfinite(boundary)}
            )
            or [0.0],
            n_rows,
        )

    @classmethod
    def of_hashes(cls, spark: SparkSession) -> RangeBoundaries:
        """Return boundaries for 64-bit hashes of a unique key, which are uniformly distributed."""
        num_ranges = _get_num_ranges(spark)
        return cls([2.0**64 * (i / num_ranges - 0.5) for i in range(1, num_ranges)])

    def narrowed(self, df: DataFrame, order_by: str) -> RangeBoundaries:
        """Rescan for finer boundaries if the ranges are far too large; otherwise return self."""
        num_ranges = min(math.ceil(self.n_rows / ROWS_PER_RANGE), MAX_RANGES)
        return (
            self.of(df, order_by, num_ranges)
            if num_ranges > 2 * (len(self.cuts) + 1)
            else self
        )

    def assign(self, df: DataFrame, order_by: str) -> DataFrame:
        """Add ``RANGE_COL``, a range ID that is non-decreasing in ``order_by``."""
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket")
        bucketed_df = bucketizer.transform(
            df.withColumn("_order", column(order_by).cast("double"))
        )
        return bucketed_df.withColumn(RANGE_COL, col("_bucket").cast("int")).drop(
            "_order", "_bucket"
        )


def _get_num_ranges(spark: SparkSession) -> int:
    return min(RANGES_PER_TASK * get_shuffle_partitions(spark), MAX_RANGES)


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    groupings: Mapping[str, Sequence[str]],
    *,
    before: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
    ranges: RangeBoundaries | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one struct column of sums per grouping. All groupings share a single shuffle of the data.

    Args:
        order_by: columns that uniquely order a group's rows; the first must be numeric and never
            missing.
        groupings: maps each output struct name to its grouping columns. Null keys form a group.
        before: struct fields that sum an expression over the group's preceding rows.
        overall: struct fields that sum an expression over all rows of the group.
        ranges: boundaries of the first sort column; pass them if ``df`` is expensive to scan and
            they can be computed from a cheaper DataFrame.
        hot: hot keys, supported only with a single grouping. Other groups are then not split and
            need no offset rows, which is faster when there are many small groups.
    """
    overall = overall or {}
    ranges = (ranges or RangeBoundaries.of(df, order_by[0])).narrowed(df, order_by[0])
    ranged_df = ranges.assign(df, order_by[0])
    if hot is not None:
        if [list(by) for by in groupings.values()] != [list(hot.keys)]:
            raise ValueError("hot keys must be those of the only grouping")
        ranged_df = ranged_df.withColumn(RANGE_COL, when(hot.is_hot(), col(RANGE_COL)))

    amounts = {**before, **overall}
    ranged_df = ranged_df.withColumns(
        {_amount_col_name(name): amount for name, amount in amounts.items()}
    )
    offsets_df = _compute_range_offsets(
        ranged_df, list(groupings.values()), before, overall
    )
    combined_df = ranged_df.unionByName(offsets_df, allowMissingColumns=True)
    offset_grouping = col(_OFFSET_GROUPING_COL)

    def build_totals_struct(grouping_id: int, by: Sequence[str]) -> Column:
        window = Window.partitionBy(RANGE_COL, *map(column, by))
        window = window.orderBy(
            offset_grouping.asc_nulls_last(), *map(column, order_by)
        )

        def sum_over_frame(name: str, frame: tuple[int, int]) -> Column:
            amount = when(
                offset_grouping.isNull() | (offset_grouping == grouping_id),
                col(_amount_col_name(name)),
            )
            return coalesce(
                F.sum(amount).over(window.rowsBetween(*frame)), lit(0)
            ).alias(name)

        preceding_sums = [sum_over_frame(name, _PRECEDING_FRAME) for name in before]
        return struct(
            *preceding_sums,
            *(sum_over_frame(name, _UNBOUNDED_FRAME) for name in overall),
        )

    structs = {
        name: build_totals_struct(i, by)
        for i, (name, by) in enumerate(groupings.items())
    }
    repartitioned_df = _repartition_by_range(
        combined_df, ranges.n_rows * len(groupings), hot
    )
    totals_df = repartitioned_df.withColumns(structs).filter(offset_grouping.isNull())
    return totals_df.select(*map(column, [*df.columns, *groupings]))


def _repartition_by_range(
    ranged_df: DataFrame, num_sorted_rows: int, hot: HotKeys | None
) -> DataFrame:
    """Repartition by range ID, sizing the partitions for the downstream sorts.

    Spark would size them by compressed shuffle bytes, which greatly underestimates sort memory.
    """
    partition_cols = [col(RANGE_COL), *map(column, () if hot is None else hot.keys)]
    if num_sorted_rows <= SORTED_ROWS_PER_TASK:
        return ranged_df.repartition(*partition_cols)
    num_cores = ranged_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        num_sorted_rows / (num_cores * SORTED_ROWS_PER_TASK)
    )
    if hot is None:
        # Assign ranges round-robin, since hash partitioning so few keys would cause skew.
        return ranged_df.repartitionById(
            min(num_partitions, MAX_RANGES), col(RANGE_COL)
        )
    return ranged_df.repartition(num_partitions, *partition_cols)


def _amount_col_name(name: str) -> str:
    return f"_amount_{name}"


def _compute_range_offsets(
    ranged_df: DataFrame,
    groupings: list[Sequence[str]],
    before: Collection[str],
    overall: Collection[str],
) -> DataFrame:
    """Compute one offset row per grouping, group and range.

    ``before`` amounts are summed over preceding ranges, ``overall`` amounts over all other ranges.
    """
    keys = list(dict.fromkeys(name for by in groupings for name in by))
    amounts = [_amount_col_name(name) for name in (*before, *overall)]

    def build_group_key(grouping_id: int, by: Sequence[str]) -> Column:
        masked_keys = (when(lit(name in by), column(name)).alias(name) for name in keys)
        return struct(lit(grouping_id).alias(_OFFSET_GROUPING_COL), *masked_keys)

    exploded_keys = inline(
        array(*(build_group_key(*entry) for entry in enumerate(groupings)))
    )
    group_cols = [col(_OFFSET_GROUPING_COL), *map(column, keys)]
    totals_df = (
        ranged_df.filter(isnotnull(RANGE_COL))
        .select(RANGE_COL, exploded_keys, *amounts)
        .groupBy(RANGE_COL, *group_cols)
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
    )
    # This window processes one row per range, regardless of group size.
    window = Window.partitionBy(*group_cols).orderBy(RANGE_COL)
    preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    return totals_df.withColumns(
        {
            amount: F.sum(amount).over(preceding_window)
            for amount in map(_amount_col_name, before)
        }
        | {
            amount: F.sum(amount).over(full_window) - col(amount)
            for amount in map(_amount_col_name, overall)
        }
    )


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with consecutive row numbers, and its row count."""

    rows: DataFrame
    count: int


def add_row_numbers(
    df: DataFrame,
    order_by: str,
    name: str,
    start: int = 0,
    ranges: RangeBoundaries | None = None,
) -> NumberedRows:
    """Add consecutive global row numbers from ``start``, ordered by a unique numeric key."""
    ranges = ranges or RangeBoundaries.of(df, order_by)
    ranged_df = ranges.assign(df, order_by)
    offset, count = _compute_block_offsets(ranged_df, col(RANGE_COL), start)
    local_row_number = row_number().over(
        Window.partitionBy(RANGE_COL).orderBy(column(order_by))
    )
    return NumberedRows(
        ranged_df.withColumn(name, offset + local_row_number - 1).drop(RANGE_COL), count
    )


def add_sorted_row_numbers(
    df: DataFrame, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add zero-based row numbers for any sort key, including strings. Materializes the data once."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    offset, _ = _compute_block_offsets(
        sorted_df, shiftright(column(name), _ROW_BITS).cast("int"), 0
    )
    return sorted_df.withColumn(
        name, offset + column(name).bitwiseAND(2**_ROW_BITS - 1)
    )


def _compute_block_offsets(
    df: DataFrame, block_id: Column, start: int
) -> tuple[Column, int]:
    """Return each row's block offset and the total row count. Collects one count per block."""
    block_sizes = dict(df.groupBy(block_id).count().collect())
    ordered_sizes = (
        block_sizes.get(i, 0) for i in range(max(block_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=start))
    return collection_literal(offsets, "array<bigint>")[block_id], offsets[-1] - start
