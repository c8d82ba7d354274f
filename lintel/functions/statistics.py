"""Aggregate and binning expressions for summary statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, floor, ln, signum, stddev_samp, when

BINS_PER_LOG_UNIT = 4096

# Exceeds -ln of the smallest positive double, so positive and negative values never share a bin.
_LOG_SHIFT = 800.0


def log_bin_id(value: Column) -> Column:
    """Return the id of the log-scale bin, about 0.02% wide, that contains ``value``.

    The bins are fixed and cover all doubles, so a histogram over them needs no preliminary
    scan and has a bounded size. Zero has its own bin, with a null id.
    """
    return floor(signum(value) * (ln(F.abs(value)) + _LOG_SHIFT) * BINS_PER_LOG_UNIT)


def is_constant(value: Column) -> Column:
    """Return an aggregate that checks whether all non-null values are equal.

    Merging partial variances can leave a tiny positive result for a constant column, so
    checking for zero variance is unreliable.
    """
    return F.min(value) == F.max(value)


def summary_aggregates(value: Column) -> list[Column]:
    """Return the aggregates ``n``, ``mean``, ``std`` (sample stddev), ``min_value`` and ``max_value``."""
    stddev = when(is_constant(value), 0.0).otherwise(stddev_samp(value))
    return [
        count(value).alias("n"),
        avg(value).alias("mean"),
        when(count(value) > 1, stddev).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
