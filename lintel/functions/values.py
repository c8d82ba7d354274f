"""Helpers for column references, literals and simple conversions.

Per-column expressions are built as SQL strings: each ``Column`` operator makes about a dozen
Py4J calls into the JVM, which adds up to seconds in a loop over a wide table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_json,
    inline,
    lit,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def column(name: str) -> Column:
    """Reference the column ``name``, even if the name contains dots or backticks."""
    return expr(_quote_identifier(name))


def as_double(name: str) -> Column:
    """Cast the column ``name`` to double, replacing NaN with null."""
    return expr(f"nanvl(double({_quote_identifier(name)}), NULL)")


def is_between(name: str, low: float, high: float) -> Column:
    """Check whether the column ``name`` is between ``low`` and ``high``, inclusive."""
    quoted_name = _quote_identifier(name)
    return expr(
        f"{quoted_name} >= double('{low}') AND {quoted_name} <= double('{high}')"
    )


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as one JSON string and then constant-folded."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records without starting a Python worker."""
    records_array = collection_literal(list(records), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(records_array))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = when(lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
