"""Unigram model with add-one smoothing, used as a baseline for language model scores.

Tokens are a text's lowercased words plus an end-of-text token. The vocabulary stays distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from lintel.llm.arrays import lengths_to_offsets, iter_batch_slices
from lintel.llm.frames import (
    share,
    unique_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from lintel.llm.words import Words
from lintel.workspace import materialize

# Stored words end in a space, so an empty end-of-text token cannot collide with them.
_END_TOKEN = b""
_MAX_PENDING_WORDS = 2**20


@dataclass(frozen=True)
class WordModel:
    """Unigram model with a ``count`` per ``word``, plus ``total`` and ``distinct`` token counts."""

    counts: DataFrame
    total: int
    distinct: int

    def score(
        self, docs: DataFrame, text: str = "text", max_shared: int = 2**21
    ) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

        The score is the sum of ``log10((count + 1) / (total + distinct + 1))`` over the tokens.
        Null is treated as empty text, which has one token. Rows are scored independently, and
        existing columns with those four names are replaced.

        Words with a relative frequency of at least ``1 / max_shared`` are broadcast; there can be
        at most ``max_shared`` of them. The rest are joined, so frequent words are never shuffled.
        """
        is_common = (col("count") >= self.total / max_shared) | (
            col("word") == _END_TOKEN
        )
        common_counts_bc = share(
            docs.sparkSession, self.counts.filter(is_common).toArrow()
        )
        row_id_col, rare_col, stats_col = (
            unique_column_name(docs, name) for name in ("row_no", "rare", "found")
        )
        ddl = (
            f"n_tokens long, n_known long, base_score double, {rare_col} array<binary>"
        )
        partial_df = with_computed_columns(
            docs,
            to_utf8_bytes(text),
            lambda texts: _lookup_common_words(texts, common_counts_bc.value),
            ddl,
        )
        partial_df = materialize(
            partial_df.drop(text).withColumn(row_id_col, monotonically_increasing_id())
        )

        rare_stats = struct(
            count("*").alias("n"), F.sum(log10(col("count") + 1)).alias("log")
        )
        rare_stats_df = (
            partial_df.select(row_id_col, explode(rare_col).alias("word"))
            .join(self.counts.filter(~is_common), "word")
            .groupBy(row_id_col)
            .agg(rare_stats.alias(stats_col))
        )
        n_known_rare, rare_log_sum = (
            coalesce(col(stats_col)[name], lit(0)) for name in ("n", "log")
        )
        log_normalizer = col("n_tokens") * math.log10(self.total + self.distinct + 1)
        output_cols = {
            "n_known": col("n_known") + n_known_rare,
            "train_tokens": lit(self.total).cast("bigint"),
            "base_score": col("base_score") + rare_log_sum - log_normalizer,
        }
        return (
            partial_df.join(rare_stats_df, row_id_col, "left")
            .withColumns(output_cols)
            .drop(row_id_col, rare_col, stats_col)
        )


def fit_word_model(docs: DataFrame, text: str = "text") -> WordModel:
    """Fit a unigram model on the tokens in ``docs``. If ``docs`` is empty, all texts score 0."""
    partial_df = docs.select(to_utf8_bytes(text).alias("text")).mapInArrow(
        _count_partition_words, "word binary, count long"
    )
    counts_df = materialize(
        partial_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size = counts_df.agg(F.sum("count"), count("*")).first()
    return WordModel(counts_df, n_tokens or 0, vocab_size)


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, pre-aggregated in a bounded buffer."""
    pending = []
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            vocab, vocab_indices = Words.of(
                batch["text"][row_slice], lower=True
            ).vocabulary()
            pending.append(
                pa.table({"word": vocab, "count": np.bincount(vocab_indices)})
            )
            pending.append(
                pa.table(
                    {"word": [_END_TOKEN], "count": [row_slice.stop - row_slice.start]}
                )
            )
            if sum(map(len, pending)) > _MAX_PENDING_WORDS:
                yield from _merge_counts(pending)
                pending = []
    if pending:
        yield from _merge_counts(pending)
    pa.default_memory_pool().release_unused()


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by("word", use_threads=False)
    return (
        grouped.aggregate([("count", "sum")])
        .rename_columns(["word", "count"])
        .to_batches()
    )


def _lookup_common_words(texts: pa.Array, common_counts: pa.Table) -> tuple:
    """Return each text's token count, common-token count, summed log counts and unmatched words."""
    words = Words.of(texts, lower=True)
    vocab, vocab_indices = words.vocabulary()
    lookup_keys = pa.concat_arrays([vocab, pa.array([_END_TOKEN])])
    counts = (
        common_counts["count"]
        .take(pc.index_in(lookup_keys, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    log_counts = np.log10(counts + 1)
    is_rare = counts[vocab_indices] == 0
    rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
    return (
        words.counts + 1,
        words.counts - np.diff(rare_offsets) + (counts[-1] > 0),
        np.bincount(words.owners(), log_counts[vocab_indices], len(texts))
        + log_counts[-1],
        pa.ListArray.from_arrays(
            rare_offsets.astype(np.int32), vocab.take(vocab_indices[is_rare])
        ),
    )
