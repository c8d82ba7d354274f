"""Compressed token files: documents in key order, range-coded in checksummed blocks.

Each block holds whole documents and can be decoded independently. Its fields are little-endian:

    "LTK1" | document count u32 | bitmap size in bytes u32 | CRC-32 of the ids u32
    bitmap of the ids present; each id is encoded as its rank among them
    key i64, key validity u8 and token count u32: one array each, with one entry per document
    words per lane u16 ... | lane words u32 ... | CRC-32 of all preceding bytes u32

Blocks are stored as rows of uncompressed Parquet files. This lets Spark commit them atomically on
any file system, split large files across tasks, and skip blocks by key range.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from lintel.functions.values import column
from lintel.llm.arrays import RaggedArray, iter_batch_slices
from lintel.llm.frames import share
from lintel.llm.range_coder import decode, encode, lane_count
from lintel.llm.tokens import TOKEN_ID_DTYPE, Encoder, sanitize_text, broadcast_encoder

BLOCK_SCHEMA = "part long, ids_before long, n_ids long, first_key long, last_key long, block binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_MAGIC = b"LTK1"
_HEADER_FORMAT = "<4sIII"
_CHECKSUM_BYTES = 4

# Write one row group per block so readers hold only one block in memory at a time.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled#block": "false",
}


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded token ids fail checksum validation."""


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    block_ids: int = 2**22,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory in key order.

    A null or empty text is written as just ``end_id``, and a very long text enlarges its block.
    Null keys sort last. Rows with duplicate keys are all written, ordered by a hash of their text.
    Other columns are ignored. Empty input produces a directory that reads back as empty.

    Args:
        tokenizer_path: path to a ``tokenizers`` file.
        block_ids: target tokens per block. A block is flushed after the document that reaches it.
    """
    encoder_bc = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for block_docs in _iter_block_tables(
            batches, encoder_bc.value, end_id, block_ids
        ):
            keys = block_docs["key"].combine_chunks()
            ids = RaggedArray.of_binary(block_docs["ids"], TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "ids_before": [token_offset],
                    "n_ids": [len(ids.values)],
                    "first_key": keys[:1],
                    "last_key": keys[-1:],
                    "block": [pack_block(keys, ids)],
                }
            )
            token_offset += len(ids.values)

    texts_df = docs.select(
        column(key).cast("bigint").alias("key"), sanitize_text(text).alias("text")
    )
    sorted_df = texts_df.orderBy(asc_nulls_last("key"), xxhash64("text"))
    sorted_df.mapInArrow(encode_partition, BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``DOCUMENT_SCHEMA`` row per document. Corrupt blocks raise ``CorruptBlockError``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian uint32s.
    Blocks are not shuffled; only one token count per file is collected to the driver.
    """
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    partition_totals = dict(sorted(blocks_df.groupBy("part").sum("n_ids").collect()))
    partition_offsets_bc = share(
        spark,
        dict(zip(partition_totals, accumulate(partition_totals.values(), initial=0))),
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, token_offset, block in zip(*batch.columns):
                keys, ids = unpack_block(block.as_py())
                starts = (
                    partition_offsets_bc.value[partition_id.as_py()]
                    + token_offset.as_py()
                    + ids.offsets[:-1]
                )
                columns = [keys, starts, ids.lengths, ids.to_binary()]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    return blocks_df.select("part", "ids_before", "block").mapInArrow(
        decode_partition, DOCUMENT_SCHEMA
    )


def pack_block(keys: pa.Array, ids: RaggedArray) -> bytes:
    is_present = np.zeros(ids.values.max() + 1, bool)
    is_present[ids.values] = True
    ranks = is_present.cumsum(dtype=np.uint32) - is_present
    encoded = encode(ranks[ids.values], int(is_present.sum()))
    bitmap = np.packbits(is_present)
    sections = (
        bitmap,
        keys.fill_null(0).to_numpy().astype("<i8"),
        keys.is_valid().to_numpy(zero_copy_only=False),
        ids.lengths.astype("<u4"),
        encoded.lengths.astype("<u2"),
        encoded.values,
    )
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(keys), len(bitmap), zlib.crc32(ids.values)
    )
    body = b"".join([header, *sections])
    return body + _checksum(body)


def unpack_block(block: bytes) -> tuple[pa.Array, RaggedArray]:
    body, checksum = block[:-_CHECKSUM_BYTES], block[-_CHECKSUM_BYTES:]
    if not body.startswith(_MAGIC) or checksum != _checksum(body):
        raise CorruptBlockError("a block of tokens is damaged")
    _, n_docs, bitmap_bytes, ids_checksum = struct.unpack_from(_HEADER_FORMAT, body)
    offset = struct.calcsize(_HEADER_FORMAT)

    def read_section(dtype: str, count: int) -> np.ndarray:
        nonlocal offset
        values = np.frombuffer(body, dtype, count, offset)
        offset += values.nbytes
        return values

    distinct_ids = np.flatnonzero(np.unpackbits(read_section("u1", bitmap_bytes)))
    keys, has_key, lengths = (
        read_section(dtype, n_docs) for dtype in ("<i8", "?", "<u4")
    )
    n_ids = int(lengths.sum())
    lane_lengths = read_section("<u2", lane_count(n_ids))
    ranks = decode(
        RaggedArray.of_lengths(read_section("<u4", -1), lane_lengths),
        n_ids,
        len(distinct_ids),
    )
    ids = distinct_ids.astype(TOKEN_ID_DTYPE)[ranks]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError(
            "a block of tokens decodes to other ids than were written"
        )
    return pa.array(keys, mask=~has_key), RaggedArray.of_lengths(ids, lengths)


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _iter_block_tables(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, block_ids: int
) -> Iterator[pa.Table]:
    """Tokenize the documents and yield one table of ``key`` and ``ids`` per block."""
    pending = pa.schema({"key": pa.int64(), "ids": pa.binary()}).empty_table()
    lengths = np.empty(0, np.int64)
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            ids = encoder.encode(batch["text"][row_slice], end_id)
            tokenized = pa.table(
                {"key": batch["key"][row_slice], "ids": ids.to_binary()}
            )
            pending = pa.concat_tables([pending, tokenized])
            lengths = np.append(lengths, ids.lengths)
            while lengths.sum() >= block_ids:
                split_index = np.searchsorted(lengths.cumsum(), block_ids) + 1
                yield pending[:split_index]
                pending = pending[split_index:]
                lengths = lengths[split_index:]
    if len(lengths):
        yield pending
