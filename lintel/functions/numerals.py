"""Strict parsing of numeric strings.

A number is an optional minus and ASCII digits, optionally followed by a decimal point and digits.
Spark's casts also accept spaces, exponents and words like ``NaN``, which would hide malformed records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DataType, IntegralType

NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"

# Types a string can be parsed as, from narrowest to widest.
WIDENING_TYPES = ("bigint", "double", "string")


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if invalid. ``3.0`` is accepted as the integer 3."""
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(WHOLE_NUMBER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def narrowest_type_index(text: Column) -> Column:
    """Return the index in ``WIDENING_TYPES`` of the narrowest type that can represent ``text``."""
    return (
        when(text.rlike(SHORT_INTEGER_PATTERN), 0)
        .when(text.rlike(NUMBER_PATTERN), 1)
        .otherwise(2)
    )
