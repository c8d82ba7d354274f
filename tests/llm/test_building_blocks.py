import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lintel.llm import word_memo
from lintel.llm.arrays import iter_batch_slices
from lintel.llm.byte_grams import extract_text_ngrams
from lintel.llm.components import EDGE_SCHEMA, label_components
from lintel.llm.frames import bounded_sample
from lintel.llm.tokens import Encoder, resolve_tokenizer_path
from lintel.llm.words import Words, rolling_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　.,'<7Éé×漢",
    "  ",
    " the",
    "Ab",
    "s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


def binary(texts):
    """Encode the texts as a sliced Arrow binary array with a non-zero offset."""
    return pa.array([b"before", *((text or "").encode() for text in texts)])[1:]


def ragged_to_lists(ragged):
    return [part.tolist() for part in np.split(ragged.values, ragged.offsets[1:-1])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    """Return a function that encodes texts with both ``Encoder`` and the reference tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    encoder = Encoder(tokenizer.to_str())
    return lambda texts: (
        ragged_to_lists(encoder.encode(binary(texts), end_id=2)),
        [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ],
    )


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    joined = Words.of(binary(texts), lower=True).joined().to_pylist()
    assert joined == [
        "".join(f"{w} " for w in split_words(text, True)).encode() for text in texts
    ]


@given(TEXTS)
def test_ngrams_do_not_cross_document_boundaries(texts):
    for text, ngrams in zip(
        texts, ragged_to_lists(extract_text_ngrams(binary(texts), 3))
    ):
        padded = (
            b"\xff\xff"
            + "".join(f"{w} " for w in split_words(text, True)).encode()
            + b"\xff"
        )
        assert ngrams == [
            int.from_bytes(padded[i : i + 3]) for i in range(len(padded) - 2)
        ]


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 21))
def test_rolling_hashes_are_equal_iff_windows_are_equal(letters, width):
    hashes = rolling_hashes(
        Words.of(binary([" ".join(letters)])).hashes()[0], width
    ).tolist()
    windows = [tuple(letters[i : i + width]) for i in range(len(letters) - width + 1)]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_batch_slices_are_bounded_and_cover_every_row():
    texts = binary(["a" * 9, "", "b" * 50, "", "", "", "c"])
    bounds = [
        (batch.start, batch.stop)
        for batch in iter_batch_slices(texts, max_bytes=10, max_rows=5)
    ]
    assert bounds == [(0, 3), (3, 5), (5, 7)] and not list(iter_batch_slices(texts[:0]))


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_cached_word_encoding_matches_reference_tokenizer(encoders, texts):
    actual, expected = encoders(texts)
    assert actual == expected


def test_edge_case_encoding_matches_reference_tokenizer(encoders):
    actual, expected = encoders(EDGE_CASE_TEXTS)
    assert actual == expected


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(word_memo, "_SLOT_BITS", 4)
    monkeypatch.setattr(word_memo, "_MAX_IDS", 300)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    encoder = Encoder(tokenizer.to_str())
    for text in (f"{generate_text(seed)} {'y' * 23}{seed}" for seed in range(20)):
        assert ragged_to_lists(encoder.encode(binary([text]))) == [
            tokenizer.encode(text).ids
        ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 5000, 1, n), 20, "id") for n in (1, 7)
    )
    assert len(
        collect_sorted_tuples(single_partition_df)
    ) == 20 and collect_sorted_tuples(single_partition_df) == collect_sorted_tuples(
        multi_partition_df
    )


@pytest.mark.parametrize("links_per_task", [25, 1000])
def test_labels_connected_components_of_chain_and_star_graphs(frame, links_per_task):
    chain = [(n, n + 1) for n in range(59)]
    star = [(n, 80) for n in range(60, 100)]
    nodes_df = frame("node long, first_id long", [(n, 1000 - n) for n in range(101)])
    labels_df = label_components(
        nodes_df, frame(EDGE_SCHEMA, chain + star + chain[:5]), links_per_task
    )
    assert collect_sorted_tuples(labels_df) == [
        (n, 941 if n < 60 else 901 if n < 100 else 900) for n in range(101)
    ]
