"""Merge-on-read rules that reduce a table's change records to one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.values import all_of, column
from lintel.operators.keys import get_latest_per_key

_AGG_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class MergeRule:
    """A merge strategy whose result is independent of how changes are ordered or batched.

    Attributes:
        newest: version columns; the row with the highest version is kept. Rows without a version
            are base rows: they have unique keys and are superseded by any change.
        totals: the aggregation (sum, min or max) for each non-key column, if ``newest`` is empty.
        removed: a boolean column that marks a change as a tombstone (a delete) for its key.
        hidden: columns that are stored only for merging and dropped on read.
    """

    keys: Sequence[str]
    newest: Sequence[str] = ()
    totals: Mapping[str, str] = field(default_factory=dict)
    removed: str | None = None
    hidden: Sequence[str] = ()

    def fold(self, df: DataFrame) -> DataFrame:
        """Merge to one row per key with all columns. Tombstones are kept to supersede late changes."""
        if not self.newest:
            agg_exprs = (
                _AGG_FUNCTIONS[agg_name](column(name)).alias(name)
                for name, agg_name in self.totals.items()
            )
            aggregated_df = df.groupBy(*map(column, self.keys)).agg(*agg_exprs)
            return aggregated_df.select(*map(column, df.columns))
        # Base rows are most of the table, so anti-join them on changed keys rather than deduplicate them.
        is_base_row = all_of(column(name).isNull() for name in self.newest)
        changes_df = df.filter(~is_base_row)
        changed_keys_df = changes_df.select(
            *(column(key).alias(f"_changed_{key}") for key in self.keys)
        )
        join_condition = all_of(
            column(key).eqNullSafe(column(f"_changed_{key}")) for key in self.keys
        )
        unchanged_df = df.filter(is_base_row).join(
            changed_keys_df, join_condition, "left_anti"
        )
        return unchanged_df.unionByName(
            get_latest_per_key(changes_df, self.keys, self.newest)
        )

    def show(self, df: DataFrame) -> DataFrame:
        """Return the merged rows without tombstones or hidden columns."""
        merged_df = self.fold(df)
        if self.removed:
            merged_df = merged_df.filter(~column(self.removed).eqNullSafe(True))
        return merged_df.drop(*self.hidden)
