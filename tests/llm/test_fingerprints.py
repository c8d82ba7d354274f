import pyarrow as pa
import pytest

from lintel.llm.fingerprints import MinHasher
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def jaccard(a, b):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (a.split(), b.split())
    )
    return len(a & b) / len(a | b)


def estimates(hasher, pairs):
    sketches = (
        hasher.sketch(pa.array([text.encode() for text in texts]))
        for texts in zip(*pairs)
    )
    return hasher.compare(*sketches).to_numpy()


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("length", [12, 100, 2000])
def test_jaccard_estimate_is_unbiased_for_sparse_and_dense_bins(length, bits):
    base_texts = [generate_text(seed, length) for seed in range(200)]
    pairs = [
        (f"{text} {generate_text(text, length // 3)}", f"ka ka {text}")
        for text in base_texts
    ]
    errors = estimates(MinHasher(bits=bits), pairs) - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.06


def test_unrelated_texts_have_near_zero_similarity():
    pairs = [
        (generate_text(seed, seed % 40 + 3), generate_text(seed + 300, 9))
        for seed in range(1, 300)
    ]
    assert estimates(MinHasher(), pairs).max() < 0.08


def test_edge_case_rows_get_fixed_size_fingerprints(frame):
    hasher = MinHasher(bins=64, bits=2)
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, numbered(EDGE_CASE_TEXTS * 2)), "fingerprint"
    )
    fingerprints = list(
        map(bytes, values(hasher.add_fingerprints(docs_df), "fingerprint", "doc_id"))
    )
    assert fingerprints == fingerprints[: len(EDGE_CASE_TEXTS)] * 2 and set(
        map(len, fingerprints)
    ) == {16}
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert hasher.add_fingerprints(frame(DOCUMENT_SCHEMA, [])).count() == 0


def test_similarity_is_one_for_equal_and_null_for_missing_fingerprints(frame):
    hasher = MinHasher(bins=8, bits=8)
    pairs_df = frame(
        "id int, a binary, b binary", [(1, bytes(8), bytes(8)), (2, None, bytes(8))]
    )
    assert values(pairs_df.withColumn("near", hasher.likeness("a", "b")), "near") == [
        1,
        None,
    ]
    with pytest.raises(ValueError, match="other settings"):
        hasher.compare(pa.array([b"short"]), pa.array([b"short"]))
