"""Classify columns as binary, categorical or numeric features."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if

from lintel.functions.values import column, create_small_dataframe
from lintel.operators.columns import columns_of_type, nan_to_null
from lintel.operators.profiling import count_distinct_values


@dataclass(frozen=True)
class ColumnRoles:
    """Column names by role, each list in schema order."""

    binary: list[str]
    categorical: list[str]
    numeric: list[str]
    dropped: list[str]


def infer_column_roles(
    df: DataFrame, candidate_types: Iterable[str], exclude: Collection[str]
) -> ColumnRoles:
    """Infer column roles from data type and cardinality, without shuffling the column values.

    A column whose type family is in ``candidate_types`` is binary if it has exactly two distinct
    non-null values, and categorical otherwise. Floats are numeric; other types are dropped.
    Pass key and label columns in ``exclude``.
    """
    candidate_cols = columns_of_type(df, candidate_types, exclude)
    return _assign_roles(
        df,
        candidate_cols,
        _find_binary_columns(nan_to_null(df), candidate_cols),
        exclude,
    )


def build_role_report(
    df: DataFrame, candidate_types: Iterable[str], exclude: Collection[str]
) -> DataFrame:
    """Return the column roles as a DataFrame, with the exact ``n_distinct`` of each candidate column."""
    candidate_cols = columns_of_type(df, candidate_types, exclude)
    distinct_counts = count_distinct_values(df, candidate_cols)
    roles = _assign_roles(
        df,
        candidate_cols,
        [name for name in candidate_cols if distinct_counts[name] == 2],
        exclude,
    )
    records = [
        {"column_name": name, "role": role, "n_distinct": distinct_counts.get(name)}
        for role, columns in asdict(roles).items()
        for name in columns
    ]
    return create_small_dataframe(
        df.sparkSession, records, "column_name string, role string, n_distinct long"
    )


def _assign_roles(
    df: DataFrame,
    candidate_cols: list[str],
    binary_cols: list[str],
    exclude: Collection[str],
) -> ColumnRoles:
    numeric_cols = columns_of_type(df, ["float"], [*exclude, *candidate_cols])
    return ColumnRoles(
        binary=binary_cols,
        categorical=[name for name in candidate_cols if name not in binary_cols],
        numeric=numeric_cols,
        dropped=[
            name
            for name in df.columns
            if name not in {*exclude, *candidate_cols, *numeric_cols}
        ],
    )


def _find_binary_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Return the columns whose min and max differ and are their only non-null values."""
    if not columns:
        return []
    min_max_row = df.agg(
        *(array(F.min(col), F.max(col)) for col in map(column, columns))
    ).first()
    bounds = {
        name: (low, high)
        for name, (low, high) in zip(columns, min_max_row)
        if low != high
    }
    interior_counts = (
        count_if(~column(name).isin(*min_max)) for name, min_max in bounds.items()
    )
    return [
        name
        for name, n in zip(bounds, df.agg(*interior_counts).first() if bounds else ())
        if not n
    ]
