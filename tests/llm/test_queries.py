"""End-to-end tests for the corpus queries and pipeline."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lintel.llm import queries, queries_sql
from lintel.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from lintel.sources.inputs import get_table_location, read_table
from lintel.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.llm.test_deduplication import (
    reference_span_deduplication,
    reference_simhash,
    find_connected_components,
    within_hamming_distance,
)
from tests.support import assert_same_table, get_data_dir

DATA_DIR = get_data_dir("sf0.001")
QUERIES = (
    queries.language_model_scores,
    queries.source_mix,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.duplicate_substrings,
    queries.packed_segments,
    queries.packed_instructions,
    queries.token_file_index,
)


@pytest.fixture(scope="module")
def result(spark):
    """Provide Arrow query results. Queries run concurrently as Spark mostly idles on small data."""
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        q: pool.submit(lambda query_fn: query_fn(spark, DATA_DIR).toArrow(), q)
        for q in QUERIES
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def documents():
    return pd.read_parquet(get_table_location(DATA_DIR, "documents")).sort_values(
        "doc_id"
    )


def to_sorted_pandas(table):
    return table.to_pandas().sort_values(
        table.column_names[0], kind="stable", ignore_index=True
    )


def encode_texts(texts, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
    return [np.array([*encoding.ids, eos_id], TOKEN_ID_DTYPE) for encoding in encodings]


def run_stages(spark, docs):
    """Run the pipeline and return the input and each stage's output as pandas DataFrames."""
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], DATA_DIR)))
    assert all(df.dtypes == docs.dtypes for df in outputs[:-1])
    return [to_sorted_pandas(df.toArrow()) for df in outputs]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.language_model_scores, queries_sql.WORD_BASELINE_SQL),
        (queries.duplicate_substrings, queries_sql.KEPT_WORD_DIGESTS_SQL),
        (queries.source_mix, queries_sql.SOURCE_SIZES_SQL),
    ],
    ids=["baseline", "passages", "sizes"],
)
def test_exact_columns_match_reference_sql(result, documents, query, sql):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        expected = pa.table(connection.sql(sql))
    assert_same_table(result(query).select(expected.column_names), expected)


def test_source_sizes_are_within_tolerance_of_targets(result):
    by_source = to_sorted_pandas(result(queries.source_mix)).groupby("source")
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert by_source.target.max().sum() == pytest.approx(by_source["size"].sum().sum())


def test_simhash_hex_fingerprints_and_components_match_reference(result, documents):
    actual = to_sorted_pandas(result(queries.simhash_groups))
    fingerprints = list(map(reference_simhash, documents.text))
    assert actual.fingerprint.tolist() == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    component_roots = find_connected_components(
        within_hamming_distance(fingerprints, 4)
    )
    assert actual.component_id.tolist() == actual.doc_id[component_roots].tolist()


def test_embedding_neighbor_counts_match_brute_force(result):
    vectors = pd.read_parquet(get_table_location(DATA_DIR, "embeddings")).sort_values(
        "vec_id"
    )
    matrix = np.stack(vectors.embedding, dtype=float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    assert (
        to_sorted_pandas(result(queries.embedding_groups)).n_links.tolist()
        == expected.tolist()
    )


def test_checksums_match_tokenizer_output(result, documents):
    index = to_sorted_pandas(result(queries.token_file_index))
    token_ids = encode_texts(documents.text, 2)
    assert index.ids_crc32.tolist() == list(map(zlib.crc32, token_ids))
    assert (index.start + index.n_tokens).tolist() == np.cumsum(
        list(map(len, token_ids))
    ).tolist()

    segments = to_sorted_pandas(result(queries.packed_segments))
    token_ids = dict(zip(documents.doc_id, encode_texts(documents.text, 0)))
    assert segments.length.sum() == sum(map(len, token_ids.values()))
    assert segments.length.sum() > 0.99 * 1024 * segments.sequence_id.nunique()
    for segment in segments.itertuples():
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )


def test_responses_are_packed_unsplit_within_limits(result):
    turns = pd.read_parquet(get_table_location(DATA_DIR, "conversations")).set_index(
        ["conv_id", "turn"]
    )
    segments = (
        result(queries.packed_instructions).to_pandas().set_index(["conv_id", "turn"])
    )
    assert sorted(segments.index) == sorted(turns.index[turns.role == "assistant"])
    responses = encode_texts(turns.text[segments.index], 0)
    prompts = encode_texts(
        (turns.text[conv_id, turn - 1] for conv_id, turn in segments.index), 0
    )
    assert segments.loss_tokens.tolist() == list(map(len, responses))
    examples = (
        np.append(prompt[:-1], response) for prompt, response in zip(prompts, responses)
    )
    assert segments.ids_crc32.tolist() == list(map(zlib.crc32, examples))
    usage = segments.groupby("sequence_id").agg(
        {"length": ["sum", "size"], "loss_tokens": "sum"}
    )
    utilization = usage.to_numpy() / queries.INSTRUCTION_LIMITS
    assert (
        utilization.max() <= 1
        and len(usage) <= np.ceil(utilization.sum(axis=0).max()) + 1
    )


def test_toxicity_holdout_has_high_recall_and_low_false_positive_rate(spark):
    scored = queries.toxicity_scores(spark, get_data_dir("sf0.1")).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    labels = pd.read_parquet(get_table_location(get_data_dir("sf0.1"), "labels"))
    holdout = scored[scored.held_out].merge(labels)
    rejection_rates = holdout.groupby("toxic").predicted.mean()
    assert rejection_rates[0] < 0.01 and rejection_rates[1] > 0.8


def test_each_stage_processes_previous_stage_output(spark):
    raw, non_toxic, deduplicated, span_deduplicated, mixed, segments = run_stages(
        spark, read_table(spark, DATA_DIR, "documents")
    )
    scored = queries.toxicity_scores(spark, DATA_DIR).toPandas()
    assert (
        set(non_toxic.doc_id)
        == set(scored.doc_id[scored.predicted == 0])
        <= set(raw.doc_id)
    )
    component_roots = find_connected_components(
        within_hamming_distance(list(map(reference_simhash, non_toxic.text)), 4)
    )
    assert (
        deduplicated.doc_id.tolist()
        == non_toxic.doc_id[sorted(set(component_roots))].tolist()
    )
    expected_words = [
        words
        for *_, words in reference_span_deduplication(
            zip(deduplicated.doc_id, deduplicated.text), 20
        )
    ]
    assert list(
        map(split_words, span_deduplicated.text)
    ) == expected_words and span_deduplicated.n_chars.equals(
        span_deduplicated.text.str.len()
    )
    assert (
        len(mixed.merge(span_deduplicated)) == len(mixed)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert segments.example_id.nunique() == len(mixed)
    assert segments.length.sum() == sum(map(len, encode_texts(mixed.text, 0)))


def test_stages_handle_edge_case_rows_and_extra_columns(spark, frame):
    records = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [records[4], (None, "no key", "en", "web", 6)]
    docs = frame(
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        records,
    )
    *_, mixed, segments = run_stages(
        spark, with_conflicting_columns(docs, "score", "size", "n_words")
    )
    assert segments.example_id.nunique() == len(mixed) > 0


def test_pipeline_handles_empty_corpus(spark, folder):
    for table_name in ("documents", "labels"):
        read_table(spark, DATA_DIR, table_name).limit(0).write.parquet(
            get_table_location(folder, table_name)
        )
    assert corpus_pipeline.run(spark, folder).count() == 0
