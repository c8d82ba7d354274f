"""Row filters that need no statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan

from lintel.functions.values import all_of, column


def within_bounds(
    value: Column, above: float | None = None, below: float | None = None
) -> Column:
    """Test that ``value`` is strictly within any given bounds. Null and NaN evaluate to false."""
    conditions = [value.isNotNull(), ~isnan(value)]
    if above is not None:
        conditions.append(value > above)
    if below is not None:
        conditions.append(value < below)
    return all_of(conditions)


def filter_above(df: DataFrame, col_name: str, lower_bound: float) -> DataFrame:
    """Keep rows where ``col_name`` is strictly above ``lower_bound``. Null and NaN are dropped."""
    return df.filter(within_bounds(column(col_name), above=lower_bound))


def filter_below(df: DataFrame, col_name: str, upper_bound: float) -> DataFrame:
    """Keep rows where ``col_name`` is strictly below ``upper_bound``. Null and NaN are dropped."""
    return df.filter(within_bounds(column(col_name), below=upper_bound))


def preview(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_col``. A per-partition top-N avoids a full sort."""
    return df.orderBy(column(order_col)).limit(n)
