"""Helpers for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lintel.session import stream_settings
from lintel.sources.tables import LoadId
from lintel.workspace import cached, create_scratch_dir

BatchWriter = Callable[[DataFrame, LoadId], None]


def start(
    stream_df: DataFrame,
    target: str,
    write_batch: BatchWriter,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, with a ``LoadId`` that is stable across replays.

    The checkpoint is stored in ``target``, next to the tables that record its batch IDs. ``every``
    is the trigger interval; without it, the query processes all available data and stops.
    """
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, LoadId("stream", batch_id))
        )
        .start()
    )


def start_stateful(
    stream_df: DataFrame,
    target: str,
    write_batch: BatchWriter,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stateful streaming query; see ``start``.

    State is updated only when a batch is computed. Each batch is therefore materialized exactly
    once, up front, whether ``write_batch`` then reads it several times or, on a replay, not at all.
    """

    def materialize_and_write(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            batch_df.count()
            write_batch(batch_df, load_id)

    with stream_settings(stream_df.sparkSession):
        return start(stream_df, target, materialize_and_write, every, mode)


def replay_as_stream(
    spark: SparkSession, location: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Stream the Parquet data at ``location`` in about ``num_batches`` micro-batches, for backfills.

    The file source reads whole files, so a table with too few is first rewritten into more files.
    """
    read_parquet = spark.read.schema(schema).parquet
    if len(read_parquet(location).inputFiles()) < num_batches:
        location = _write_round_robin(read_parquet(location), num_batches)
    files_per_batch = math.ceil(len(read_parquet(location).inputFiles()) / num_batches)
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(location)


def _write_round_robin(df: DataFrame, num_partitions: int) -> str:
    """Write each task's rows round-robin to ``num_partitions`` files; empty input gives one empty file."""
    location = f"{create_scratch_dir(df.sparkSession)}/arrivals"
    if df.isEmpty():
        df.write.parquet(location)
    else:
        partitioned_df = df.withColumn(
            "pile", monotonically_increasing_id() % num_partitions
        )
        partitioned_df.write.partitionBy("pile").parquet(location)
    return location
