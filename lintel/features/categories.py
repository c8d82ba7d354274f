"""Unpivot categorical columns of any type to long format so they can share a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, posexplode

from lintel.functions.values import column

COLUMN_INDEX = "_slot"
CATEGORY = "_category"


def as_category(name: str) -> Column:
    """Cast the column to string for exact comparison. Null remains a separate category."""
    return column(name).cast("string")


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot to ``COLUMN_INDEX`` (position in ``columns``), ``CATEGORY`` and ``passthrough_cols``."""
    return df.select(
        posexplode(array(*map(as_category, columns))).alias(COLUMN_INDEX, CATEGORY),
        *passthrough_cols,
    )
