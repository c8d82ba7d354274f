"""Predefined ``query(spark, data_dir)`` functions that run the operators on a corpus directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Large outputs,
such as texts and token ids, are returned as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from lintel.llm import mixing, packing
from lintel.llm.context_mixing import fit_context_mixing
from lintel.llm.embeddings import find_near_duplicate_vectors
from lintel.llm.simhash import find_near_duplicate_groups
from lintel.llm.substrings import remove_duplicate_substrings
from lintel.llm.token_files import read_tokens, write_tokens
from lintel.llm.tokens import resolve_tokenizer_path
from lintel.llm.toxicity import ToxicityModel, fit_toxicity
from lintel.llm.word_counts import fit_word_model
from lintel.sources.inputs import read_table
from lintel.workspace import materialize, run_concurrently, create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=1024, segments=32, loss_tokens=1024)
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=2048, segments=6, loss_tokens=1728)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and word baseline.

    Both models are trained on six of seven folds; ``held_out`` flags the remaining fold.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(7, 2)
    )
    train_docs = docs.filter("NOT held_out")
    mixing_model, word_model = run_concurrently(
        spark,
        lambda: fit_context_mixing(train_docs),
        lambda: fit_word_model(train_docs),
    )
    baseline_columns = "n_tokens", "n_known", "train_tokens", "base_score"
    scored = word_model.score(mixing_model.score(docs))
    return scored.select(
        "doc_id", "held_out", *baseline_columns, "score", "bits", "bits_per_byte"
    )


def packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment after packing into 1,024-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents and return the segments with their token ids and a checksum.

    Documents end with token id 0. Gaps of more than 8 tokens are filled.
    """
    segments = packing.pack_examples(
        docs, resolve_tokenizer_path(), 0, SEQUENCE_LIMITS, max_gap=8
    )
    return segments.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "example_id", "loss_tokens", "ids"),
    )


def packed_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each assistant turn, with the preceding turn as its prompt, within all three limits.

    Only responses contribute to the loss, so the loss-token limit balances the training weight
    across sequences.
    """
    turns = read_table(spark, data_dir, "conversations")
    prompts = turns.groupBy("conv_id", expr("turn + 1 AS turn")).agg(
        F.max("text").alias("prompt")
    )
    examples = turns.filter("role = 'assistant'").join(
        prompts, ["conv_id", "turn"], "left"
    )
    columns = {"key": "conv_id", "part": "turn", "prompt": "prompt"}
    segments = packing.pack_examples(
        materialize(examples),
        resolve_tokenizer_path(),
        0,
        INSTRUCTION_LIMITS,
        **columns,
    )
    renamed = segments.withColumnsRenamed({"doc_id": "conv_id", "part": "turn"})
    return renamed.withColumn("ids_crc32", crc32("ids")).drop("ids")


def duplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's previously seen spans of 20+ words and a digest of the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "removed")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (Hamming distance up to 4)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the ``held_out`` third are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select("doc_id", _is_held_out(3, 1), "score", "predicted")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, holding out one third."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out(3, 1)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus.

    Sources are assigned weights 1, 2 and 3 round-robin, and each is capped at three epochs.
    """
    docs = read_table(spark, data_dir, "documents")
    size = mixing.word_count().alias("size")
    quality = mixing.prose_ratio().alias("quality")
    doc_stats = materialize(docs.select("doc_id", "source", size, quality))
    weights = mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    planned = mixing.plan_mix(
        doc_stats, weights, size=col("size"), quality=col("quality")
    )
    sampled_size = (col("size") * col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset and checksum.

    Documents end with token id 2.
    """
    path = f"{create_scratch_dir(spark)}/tokens"
    write_tokens(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(),
        end_id=2,
    )
    tokens = read_tokens(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate group (cosine similarity of at least 0.95)."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string maps to ``fold``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
