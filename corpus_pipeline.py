"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the document schema and pass extra columns through unchanged, regardless
of their names. Texts are never truncated on read, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lintel.llm.mixing import assign_cyclic_weights, mix_corpus
from lintel.llm.queries import SOURCE_WEIGHTS, pack_documents, train_toxicity_model
from lintel.llm.simhash import drop_near_duplicates
from lintel.llm.substrings import remove_duplicate_substrings
from lintel.sources import files
from lintel.sources.inputs import read_table
from lintel.workspace import create_scratch_dir, scratch_scope, materialize_to


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents scoring below 0.7 on a toxicity model trained on the labels in ``sf_dir``.

    Null and empty texts provide no evidence of toxicity. Duplicate rows are kept or dropped together.
    """
    return train_toxicity_model(docs, sf_dir).keep_ordinary(docs, threshold=0.7)


def deduplicate_simhash(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each SimHash group.

    Null and blank texts form one group. Duplicate rows are kept once, and rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans from each document and recompute ``n_chars``.

    Null texts stay null, and fully removed texts become empty strings. Only one of a set of
    duplicate rows keeps its text, and rows with a null id are ordered last.
    """
    deduplicated_df = remove_duplicate_substrings(docs, window=20, findings=False)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents by source weight, emitting each one zero to three times.

    Null is a separate source, and a null text has zero words. Duplicate rows are sampled together.
    """
    return mix_corpus(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their ids; ``example_id`` distinguishes repeats.

    A null or empty text yields a segment with only the end token. Null ids are passed through.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", deduplicate_simhash),
    ("substring_dedup", deduplicate_substrings),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents in ``sf_dir``.

    Each result is stored as Parquet in shared scratch space until the next stage has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dirs = [create_scratch_dir(spark) for _ in STAGES]
    for stage_index, (_, stage) in enumerate(STAGES):
        with scratch_scope():
            docs = materialize_to(stage(spark, docs, sf_dir), scratch_dirs[stage_index])
        if stage_index:
            files.remove(spark, scratch_dirs[stage_index - 1])
    return docs
