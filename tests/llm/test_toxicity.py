import random

import numpy as np
import pytest

from lintel.llm.kneser_ney import DISCOUNT, LanguageModel, ClassCounts
from lintel.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples, values

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults for testing.
INSULTS = ["grobnik", "grobnax", "Zzyxel", "pfuiwurm"]


def make_document(key, insults=INSULTS):
    """Generate a (key, text) record, with three insults if the key is a multiple of five."""
    rng = random.Random(key)
    words = generate_text(key, 150).split()
    for pos in rng.sample(range(150), 3 * (key % 5 == 0)):
        words[pos] = rng.choice(insults)
    return key, " ".join(words)


@pytest.fixture(scope="module")
def model(frame):
    docs = [
        *map(make_document, range(400)),
        make_document(5),
        (400, None),
        (None, "grobnik"),
    ]
    labels = [
        *((key, int(key % 5 == 0)) for key in range(400)),
        (5, 1),
        (7, None),
        (None, 1),
    ]
    labels = with_conflicting_columns(
        frame(LABEL_SCHEMA, [*labels, (400, 0), (999, 1), (8, 7)]), "text"
    )
    return fit_toxicity(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, docs), "toxic", "key"), labels
    )


def test_classifies_holdout_documents(frame, model):
    scored_df = model.score(
        frame(DOCUMENT_SCHEMA, list(map(make_document, range(1000, 1200))))
    )
    assert values(scored_df, "predicted", "doc_id") == [1, 0, 0, 0, 0] * 40


def test_detects_unseen_variant_of_known_insult(frame, model):
    docs = [make_document(2000, ["GROBNUTZ!"]), make_document(2005, ["harmless"])]
    assert values(model.score(frame(DOCUMENT_SCHEMA, docs)), "predicted", "doc_id") == [
        1,
        0,
    ]


def test_filter_preserves_non_toxic_edge_case_rows(frame, model):
    non_toxic_records = [*numbered(EDGE_CASE_TEXTS), (None, "ka lo"), (3, "One")]
    docs = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, [*non_toxic_records, make_document(3000)]),
        "score",
        "row",
    )
    filtered_df = model.keep_ordinary(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == collect_sorted_tuples(frame(DOCUMENT_SCHEMA, non_toxic_records))
    scores = values(model.score(docs.filter("doc_id < 3")), "score", "doc_id")
    assert len(set(scores)) == 1 and 0 <= scores[0] < 0.7


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(frame, labels, score):
    docs = frame(DOCUMENT_SCHEMA, [make_document(key) for key in range(3)])
    fitted_model = fit_toxicity(docs, frame(LABEL_SCHEMA, labels))
    assert values(fitted_model.score(docs), "score", "doc_id") == pytest.approx(
        [score] * 3
    )
    assert fitted_model.score(frame(DOCUMENT_SCHEMA, [])).count() == 0


def test_probabilities_match_kneser_ney_formula():
    def build_class_counts(counts):
        keys = np.array([int.from_bytes(key) for key in counts], np.uint64)
        counts_by_class = np.array(list(counts.values()))
        return ClassCounts.of(keys, counts_by_class, counts_by_class)

    ngram_counts = build_class_counts(
        {b"_ab": (10, 90), b"_ac": (1, 0), b"xab": (9, 90), b"_az": (20, 0)}
    )
    models = LanguageModel.pair(
        build_class_counts({b"w": (1, 9)}), ngram_counts, length=3
    )
    continuations = np.arange(256, dtype=np.uint64) + int.from_bytes(b"_a\0")
    toxic_probs, non_toxic_probs = (
        model.byte_chances(continuations) for model in models
    )
    unigram_prob = (1 - DISCOUNT) / 3 + DISCOUNT / 256
    bigram_prob = (2 - DISCOUNT) / 4 + DISCOUNT * 3 / 4 * unigram_prob
    discounted_prob = (100 - DISCOUNT) / (101 - 2 * DISCOUNT)
    backoff_weight = 3 * DISCOUNT / 121
    assert non_toxic_probs[ord("b")] == pytest.approx(
        discounted_prob * (1 - backoff_weight) + backoff_weight * bigram_prob
    )
    assert toxic_probs[ord("?")] == non_toxic_probs[ord("?")]
    assert (toxic_probs.sum(), non_toxic_probs.sum()) == pytest.approx((1, 1))
    assert (
        toxic_probs[ord("z")] > 100 * non_toxic_probs[ord("z")]
        and toxic_probs[ord("c")] < non_toxic_probs[ord("c")]
    )
