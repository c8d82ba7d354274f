"""Column selection, renaming and casting. Every operation here is a plain projection."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from lintel.functions.values import column, as_double

TYPE_FAMILIES = {
    "boolean": BooleanType,
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
}
NUMERIC = ("integer", "float")


def require_columns(rows: DataFrame, cols: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``cols`` is missing from ``rows``."""
    available_cols = rows.columns
    missing_cols = [name for name in cols if name not in available_cols]
    if missing_cols:
        raise ValueError(
            f"unknown columns {missing_cols}; the input has {available_cols}"
        )


def project(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns. ``column_mapping`` maps each output name to its input column."""
    require_columns(rows, column_mapping.values())
    return rows.select(
        *(column(source).alias(name) for name, source in column_mapping.items())
    )


def drop_columns(rows: DataFrame, cols: Collection[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown column raises an error."""
    require_columns(rows, cols)
    return rows.drop(*cols)


def columns_of_type(
    rows: DataFrame, type_families: Iterable[str], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns in the given ``TYPE_FAMILIES``, in schema order."""
    data_types = tuple(TYPE_FAMILIES[family] for family in type_families)
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, data_types) and field.name not in exclude
    ]


def select_by_type(rows: DataFrame, type_families: Iterable[str]) -> DataFrame:
    """Select only the columns in the given ``TYPE_FAMILIES``."""
    return rows.select(*map(column, columns_of_type(rows, type_families)))


def booleans_to_integers(rows: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1, preserving nulls."""
    boolean_cols = columns_of_type(rows, ["boolean"])
    return rows.withColumns({name: column(name).cast("int") for name in boolean_cols})


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as a non-null value larger than any number."""
    dtypes = rows.dtypes
    double_exprs = {
        name: as_double(name) for name, dtype in dtypes if dtype == "double"
    }
    float_exprs = {
        name: as_double(name).cast(dtype) for name, dtype in dtypes if dtype == "float"
    }
    return rows.withColumns(double_exprs | float_exprs)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by name and cast them to its types, as an insert does.

    Columns missing from ``rows`` are filled with null; columns not in the schema raise an error.
    """
    input_schema = rows.schema
    extra_cols = [name for name in input_schema.names if name not in schema.names]
    if extra_cols:
        raise ValueError(
            f"columns {extra_cols} are not among the declared {schema.names}"
        )

    def conform_field(field):
        if field.name not in input_schema.names:
            return lit(None).cast(field.dataType).alias(field.name)
        if input_schema[field.name].dataType == field.dataType:
            return column(field.name)
        return column(field.name).cast(field.dataType).alias(field.name)

    return rows.select(*map(conform_field, schema))


def split_label(
    rows: DataFrame, label_col: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split into feature and label DataFrames. Both keep ``key``, since rows are unordered."""
    return drop_columns(rows, [label_col]), rows.select(column(key), column(label_col))


def apply_transforms(
    rows: DataFrame, *transforms: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply DataFrame transformations in order."""
    return reduce(lambda df, transform: transform(df), transforms, rows)
