"""Summary statistics and distinct counts for entire tables. NaN is always treated as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.types import BooleanType, IntegralType

from lintel.functions.statistics import summary_aggregates
from lintel.functions.values import (
    all_of,
    column,
    collection_literal,
    as_double,
    create_small_dataframe,
)
from lintel.operators.columns import NUMERIC, columns_of_type, nan_to_null
from lintel.operators.moments import compute_moments
from lintel.operators.quantiles import compute_grouped_quantiles, compute_quantiles
from lintel.workspace import run_concurrently

NAMED_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("n", "mean", "std", "min_value", "q1", "median", "q3", "max_value")


def describe(rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Compute ``STATISTICS`` with exact quartiles, one row per ``column_name``.

    Defaults to all numeric columns.
    """
    names = columns_of_type(rows, NUMERIC) if names is None else names
    if not names:
        raise ValueError("there is no numeric column to describe")
    moments, quantiles = run_concurrently(
        rows.sparkSession,
        lambda: compute_moments(rows, names),
        lambda: compute_quantiles(rows, names),
    )
    records = [
        {
            "column_name": name,
            "n": stats.n,
            "mean": stats.mean,
            "std": stats.sample_deviation,
            "min_value": stats.low,
            **{label: quantiles[name].at[p] for label, p in NAMED_QUARTILES.items()},
            "max_value": stats.high,
        }
        for name, stats in zip(names, moments)
    ]
    double_fields = ", ".join(f"{name} double" for name in STATISTICS[1:])
    return create_small_dataframe(
        rows.sparkSession, records, f"column_name string, n bigint, {double_fields}"
    )


def describe_by_group(rows: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Compute ``STATISTICS`` for one column per group, omitting groups with only missing values."""
    keys = [column(key) for key in by]
    summary_df = rows.groupBy(*keys).agg(*summary_aggregates(as_double(name)))
    aliases = {key: f"_group_{position}" for position, key in enumerate(by)}
    quartiles_df = compute_grouped_quantiles(
        rows, by, name, NAMED_QUARTILES
    ).withColumnsRenamed(aliases)
    join_condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return summary_df.join(quartiles_df, join_condition).select(*keys, *STATISTICS)


def profile(rows: DataFrame) -> DataFrame:
    """Return name, position, type, ``n_rows``, ``n_missing`` and exact ``n_distinct`` per column."""
    values_df = _unpivot_values(nan_to_null(rows))
    has_value = ~all_of(col(name).isNull() for name in values_df.columns[1:])
    value_counts_df = values_df.groupBy(*values_df.columns).count()
    frequencies_df = value_counts_df.select(
        "column_pos", "count", has_value.alias("present")
    )
    # Add a placeholder row per column so every column is reported even when the table is empty.
    positions_df = rows.sparkSession.range(len(rows.columns), numPartitions=1)
    placeholders_df = positions_df.select(col("id").cast("int"), lit(0), lit(False))
    name_and_type = collection_literal(rows.dtypes, "array<array<string>>")[
        col("column_pos")
    ]
    return (
        frequencies_df.union(placeholders_df)
        .groupBy("column_pos")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(~col("present"), col("count"))).alias("n_missing"),
            count_if("present").alias("n_distinct"),
        )
        .withColumns({"column_name": name_and_type[0], "data_type": name_and_type[1]})
        .select(
            "column_name",
            "column_pos",
            "data_type",
            "n_rows",
            "n_missing",
            "n_distinct",
        )
    )


def _unpivot_values(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per value, with ``column_pos`` and one value field per data type.

    Only the field matching the value's type is populated. Multiple ``count_distinct`` calls would
    shuffle one field per column instead of one per type.
    """
    column_types = {
        field.name: (
            "bigint"
            if isinstance(field.dataType, (BooleanType, IntegralType))
            else field.dataType.simpleString()
        )
        for field in rows.schema
    }
    field_by_type = {
        dtype: f"value_{i}"
        for i, dtype in enumerate(dict.fromkeys(column_types.values()))
    }
    null_fields = {
        dtype: lit(None).cast(dtype).alias(field)
        for dtype, field in field_by_type.items()
    }

    def build_value_struct(position: int, name: str) -> Column:
        dtype = column_types[name]
        values = {
            **null_fields,
            dtype: column(name).cast(dtype).alias(field_by_type[dtype]),
        }
        return struct(lit(position).alias("column_pos"), *values.values())

    return rows.select(
        inline(
            array(*(build_value_struct(*entry) for entry in enumerate(rows.columns)))
        )
    )


def count_distinct_values(rows: DataFrame, names: Sequence[str]) -> dict[str, int]:
    """Return the exact number of distinct non-null values in each named column."""
    if not names:
        return {}
    counts_df = profile(rows.select(*map(column, names))).select(
        "column_name", "n_distinct"
    )
    return dict(counts_df.collect())
