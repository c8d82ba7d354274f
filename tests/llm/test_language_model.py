import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lintel.llm.byte_grams import extract_text_ngrams
from lintel.llm.context_mixing import Mixer, fit_context_mixing
from lintel.llm.word_counts import fit_word_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples, values

TRAINING_RECORDS = numbered(
    [*(generate_text(seed, 200) for seed in range(100)), *EDGE_CASE_TEXTS[:7]]
)


@pytest.fixture(scope="module")
def model(frame):
    return fit_context_mixing(frame(DOCUMENT_SCHEMA, TRAINING_RECORDS), table_bits=18)


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b" kalo", b"\xff" * 5, b"?????"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([n])) for n in range(256)], np.uint64
        )
        assert (2 ** -model.mixer.cost(ngrams)).sum() == pytest.approx(1)


def test_learned_weights_outperform_uniform_weights_and_single_contexts(model):
    ngrams = extract_text_ngrams(
        pa.array([generate_text("held out", 2000).encode()]), 6
    ).values
    logits, _ = model.mixer.predictors.consult(ngrams)
    signs = 1 - 2.0 * np.unpackbits(ngrams.astype(np.uint8))
    single_context_losses = np.logaddexp(0, signs * logits).sum(axis=1) / math.log(2)
    uniform_loss = Mixer(model.mixer.predictors).cost(ngrams).sum()
    assert model.mixer.cost(ngrams).sum() < min(uniform_loss, *single_context_losses)


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(frame, model):
    text = generate_text("held out")
    scored_df = model.score(frame(DOCUMENT_SCHEMA, numbered([text, text[::-1]])))
    original_bpb, reversed_bpb = values(scored_df, "bits_per_byte", "doc_id")
    assert original_bpb < 1.6 and reversed_bpb > 4


def test_scores_edge_case_and_duplicate_texts_without_truncation(frame, model):
    docs_df = frame(DOCUMENT_SCHEMA, numbered(EDGE_CASE_TEXTS * 2))
    scored_df = model.score(with_conflicting_columns(docs_df, "score", "computed"))
    ngrams_per_text = (
        extract_text_ngrams(pa.array([(text or "").encode()]), 6).values
        for text in EDGE_CASE_TEXTS
    )
    expected = [
        -model.mixer.cost(ngrams).sum() * math.log10(2) for ngrams in ngrams_per_text
    ]
    assert values(scored_df, "score", "doc_id") == pytest.approx(expected * 2)
    assert set(collect_sorted_tuples(scored_df, "computed")) == {("extra",)}


def test_model_is_independent_of_partitioning(frame, model):
    refitted_model = fit_context_mixing(
        frame(DOCUMENT_SCHEMA, TRAINING_RECORDS[::-1]).repartition(3), table_bits=18
    )
    np.testing.assert_array_equal(
        refitted_model.mixer.parameters, model.mixer.parameters
    )


def test_models_fitted_on_empty_input_return_uninformative_scores(frame):
    empty_df = frame(DOCUMENT_SCHEMA, [])
    docs_df = frame(DOCUMENT_SCHEMA, [(None, "a b")])
    mixing_model = fit_context_mixing(empty_df, table_bits=10)
    word_model = fit_word_model(empty_df)
    scored_df = word_model.score(mixing_model.score(docs_df))
    columns = "bits_per_byte", "n_tokens", "n_known", "train_tokens", "base_score"
    assert collect_sorted_tuples(scored_df, *columns) == [
        pytest.approx((8, 3, 0, 0, 0))
    ]
    assert word_model.score(mixing_model.score(empty_df)).count() == 0


@pytest.mark.parametrize("max_shared", [1, 500])
def test_baseline_matches_reference_unigram_model(frame, max_shared):
    counts = Counter(
        token
        for _, text in TRAINING_RECORDS
        for token in [*split_words(text, True), None]
    )
    records = [
        *numbered([*EDGE_CASE_TEXTS, generate_text("new")]),
        (3, "One"),
        (3, "KA ka"),
        (None, "lo"),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, records), "word", "count", "rare", "n_tokens"
    )
    scored_df = fit_word_model(frame(DOCUMENT_SCHEMA, TRAINING_RECORDS)).score(
        docs_df, max_shared=max_shared
    )

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*split_words(text, True), None]]
        score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(c > 0 for c in token_counts),
            counts.total(),
            pytest.approx(score),
        )

    actual = collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert len(actual) == len(records) and all(
        build_expected_row(*record) in actual for record in records
    )
