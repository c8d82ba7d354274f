"""Helpers for passing columns, models and size-bounded groups of rows to Python workers."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.functions.values import column
from lintel.llm.arrays import iter_batch_slices

CHUNK_BYTES = 8 * 2**20

# Per-row overhead added to the text size, which bounds the row count of a chunk of tiny texts.
_ROW_BYTES = 512
_HASH_BUCKETS = 2**52


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    text = column(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit("")).cast("binary")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def estimate_chunk_count(
    df: DataFrame, text: Column, chunk_bytes: int = CHUNK_BYTES
) -> int:
    """Estimate how many chunks of about ``chunk_bytes`` are needed to hold ``df``."""
    total_bytes = df.agg(F.sum(octet_length(text).cast("bigint") + _ROW_BYTES)).first()[
        0
    ]
    return math.ceil((total_bytes or 1) / chunk_bytes)


def hash_bucket(num_buckets: int, *keys: str | Column) -> Column:
    """Hash the keys into ``[0, num_buckets)``. The result is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("bigint")


def bounded_sample(df: DataFrame, limit: int, *keys: str | Column) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest key hashes, prefiltering before the sort."""
    sample_hash = hash_bucket(_HASH_BUCKETS, lit("sample"), *keys)
    candidates_df = df.where(
        sample_hash < _HASH_BUCKETS * (2 * limit + 100) / max(df.count(), 1)
    )
    return candidates_df.orderBy(sample_hash, *keys).limit(limit)


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], ddl: str
) -> DataFrame:
    """Add the columns declared in ``ddl``, replacing any existing columns of the same name.

    ``compute`` receives batches of about 1 MB of the binary ``source`` column and returns one array
    per output column. The other columns never leave the JVM.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        results = (
            compute(values[batch_slice]) for batch_slice in iter_batch_slices(values)
        )
        batches = [
            pa.record_batch(list(result), schema=arrow_schema) for result in results
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    temp_col = unique_column_name(df, "computed")
    fields = {field: col(temp_col)[field] for field in schema.names}
    return (
        df.withColumn(temp_col, compute_columns(source))
        .withColumns(fields)
        .drop(temp_col)
    )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
