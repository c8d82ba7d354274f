"""Tests for sequence packing and token files."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lintel.llm import range_coder
from lintel.llm.arrays import RaggedArray
from lintel.llm.packing import (
    SequenceLimits,
    Segment,
    assemble_sequences,
    pack_examples,
    plan_sequences,
)
from lintel.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_tokens,
    unpack_block,
    write_tokens,
)
from lintel.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

RECORDS = [
    *numbered([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(150))]),
    (3, "One"),
    (None, "last"),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, TOKEN_ID_DTYPE).tolist()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(0, 60))),
    st.builds(
        SequenceLimits, st.integers(1, 64), st.integers(1, 6), st.integers(1, 64)
    ),
    st.none() | st.integers(0, 8),
)
def test_every_token_is_packed_exactly_once_within_limits(sizes, limits, max_gap):
    examples = [Segment(example_id, 0, *size) for example_id, size in enumerate(sizes)]
    packed_tokens = []
    for sequence in plan_sequences(examples, limits, max_gap):
        tokens = [
            (seg.example, pos)
            for seg in sequence
            for pos in range(seg.start, seg.start + seg.length)
        ]
        assert 0 < len(tokens) <= limits.tokens and len(sequence) <= limits.segments
        assert (
            sum(pos >= sizes[example_id][1] for example_id, pos in tokens)
            <= limits.loss_tokens
        )
        packed_tokens += tokens
    assert sorted(packed_tokens) == [
        (seg.example, pos) for seg in examples for pos in range(seg.length)
    ]


def test_dot_product_heuristic_pairs_long_prompts_with_long_responses():
    examples = [
        Segment(example_id, 0, 50, 5 if example_id < 4 else 45)
        for example_id in range(8)
    ]
    sequences = list(
        plan_sequences(examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50))
    )
    assert [
        [segment.loss_tokens for segment in sequence] for sequence in sequences
    ] == [[45, 5]] * 4


def test_packing_preserves_documents_with_little_padding(frame, ids_of):
    docs = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, RECORDS), "chunk", "prompt", "ids"
    )
    options = {
        "limits": SequenceLimits(tokens=256),
        "max_gap": 4,
        "chunk_bytes": 60_000,
    }
    segments_df = pack_examples(docs, resolve_tokenizer_path(), 0, **options)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(segments_df, 256, pad_id=7).collect()
    }
    reconstructed = defaultdict(list)
    for segment_row in segments_df.orderBy("start").collect():
        doc_token_ids = reconstructed[
            segment_row.doc_id, segment_row.example_id, segment_row.doc_tokens
        ]
        assert segment_row.start == len(doc_token_ids)
        doc_token_ids += unpack_token_ids(sequences[segment_row.sequence_id].ids)[
            segment_row.offset :
        ][: segment_row.length]
    actual = [
        (doc_id, n_tokens, token_ids)
        for (doc_id, _, n_tokens), token_ids in reconstructed.items()
    ]
    expected = [
        (doc_id, len(ids_of(text)) + 1, [*ids_of(text), 0]) for doc_id, text in RECORDS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    for row in sequences.values():
        *offsets, end = accumulate(
            (segment.length for segment in row.segments), initial=0
        )
        assert [segment.offset for segment in row.segments] == offsets
        assert unpack_token_ids(row.ids)[end:] == [7] * (256 - end)
    assert sum(n_tokens for _, n_tokens, _ in actual) > 0.97 * 256 * len(sequences)
    assert collect_sorted_tuples(
        pack_examples(docs.repartition(3), resolve_tokenizer_path(), 0, **options)
    ) == collect_sorted_tuples(segments_df)


def test_prompt_tokens_are_excluded_from_loss(frame, ids_of):
    # Synthetic chat turns for testing.
    turns = [(1, "Name a tree.", " Oak"), (2, None, "")]
    turns = frame("doc_id int, ask string, text string", turns)
    segments = collect_sorted_tuples(
        pack_examples(turns, resolve_tokenizer_path(), 0, prompt="ask"),
        "doc_id",
        "loss_tokens",
        "ids",
    )
    actual = [
        (doc_id, loss_tokens, unpack_token_ids(buffer))
        for doc_id, loss_tokens, buffer in segments
    ]
    assert actual == [(1, 2, [*ids_of("Name a tree. Oak"), 0]), (2, 1, [0])]


@pytest.mark.parametrize(
    "alphabet", [1, 2, 255, 256, 70_000, range_coder.MAX_ALPHABET_SIZE]
)
@pytest.mark.parametrize("count", [1, 1001, 40_000])
def test_range_coder_round_trip(alphabet, count):
    symbols = np.minimum(np.random.default_rng(count).zipf(1.2, count), alphabet) - 1
    decoded = range_coder.decode(range_coder.encode(symbols, alphabet), count, alphabet)
    np.testing.assert_array_equal(decoded, symbols)


@pytest.mark.parametrize(
    ("follow", "max_bits"),
    [
        (lambda rng, a, b: rng.choice([1, 1, 1, 2]), 1.1),
        (
            lambda rng, a, b: b * 7 % 61 if rng.random() < 0.97 else rng.randint(1, 60),
            1.0,
        ),
        (
            lambda rng, a, b: (
                (a + b) % 60 + 1 if rng.random() < 0.97 else rng.randint(1, 60)
            ),
            1.2,
        ),
    ],
    ids=["order 0", "order 1", "order 2"],
)
def test_range_coder_compresses_at_each_context_order(follow, max_bits):
    rng, symbols = random.Random(0), [1, 2]
    for _ in range(100_000):
        symbols.append(follow(rng, *symbols[-2:]))
    assert 8 * range_coder.encode(np.array(symbols), 61).values.nbytes < max_bits * len(
        symbols
    )


def test_unpack_block_detects_corruption():
    token_ids = RaggedArray.of_lengths(
        np.arange(30, dtype=TOKEN_ID_DTYPE), np.array([10, 20])
    )
    block = pack_block(pa.array([4, None]), token_ids)
    assert unpack_block(block)[0].to_pylist() == [4, None]
    # Simulate corruption with bit flips and truncation.
    bit_flipped_blocks = (
        block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :]
        for pos in range(len(block))
    )
    for corrupt_block in (b"", block[:-1], *bit_flipped_blocks):
        with pytest.raises(CorruptBlockError):
            unpack_block(corrupt_block)


def test_token_files_round_trip_in_key_order(spark, frame, folder, ids_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, RECORDS[::-1], session), "key", "part"
    )
    write_tokens(
        docs, f"{folder}/tokens", resolve_tokenizer_path(), end_id=2, block_ids=2000
    )
    sorted_records = sorted(RECORDS[:-1], key=lambda record: record[0]) + RECORDS[-1:]
    expected_ids = [[*ids_of(text), 2] for _, text in sorted_records]
    offsets = accumulate(map(len, expected_ids), initial=0)
    stored_rows = collect_sorted_tuples(
        read_tokens(spark, f"{folder}/tokens"), "start", "doc_id", "n_tokens", "ids"
    )
    assert [(*row[:3], unpack_token_ids(row[3])) for row in stored_rows] == [
        (offset, doc_id, len(token_ids), token_ids)
        for offset, (doc_id, _), token_ids in zip(offsets, sorted_records, expected_ids)
    ]


def test_empty_input_returns_no_rows(spark, frame, folder):
    docs = frame(DOCUMENT_SCHEMA, [])
    write_tokens(docs, f"{folder}/tokens", resolve_tokenizer_path(), end_id=2)
    assert read_tokens(spark, f"{folder}/tokens").count() == 0
    assert pack_examples(docs, resolve_tokenizer_path(), 0).count() == 0
