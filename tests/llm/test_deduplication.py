import random

import numpy as np
import pytest
import xxhash

from lintel.llm.components import UnionFind
from lintel.llm.embeddings import find_near_duplicate_vectors
from lintel.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lintel.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def find_connected_components(adjacency):
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def within_hamming_distance(fingerprints, distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance


def reference_span_deduplication(records, window):
    """Yield ``doc_id``, word count, removed positions and kept words by tracking every window."""
    seen = set()
    for doc_id, text in sorted(records):
        words, removed = split_words(text), set()
        for i in range(len(words) - window + 1):
            if tuple(words[i : i + window]) in seen:
                removed.update(range(i, i + window))
            seen.add(tuple(words[i : i + window]))
        yield doc_id, len(words), removed, [
            w for i, w in enumerate(words) if i not in removed
        ]


def test_simhash_groups_match_brute_force(frame):
    near_duplicates = [
        f"{generate_text(seed % 6, 300)} {generate_text(seed, seed % 9)}"
        for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        near_duplicates[0].upper().replace("É", "é"),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, numbered(texts)), "node", "fingerprint"
    )
    fingerprints = list(map(reference_simhash, texts))
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in collect_sorted_tuples(
            find_near_duplicate_groups(docs_df)
        )
    ]
    assert actual == list(
        zip(
            range(len(texts)),
            fingerprints,
            find_connected_components(within_hamming_distance(fingerprints, 4)),
        )
    )


@pytest.mark.parametrize(("distance", "max_list"), [(4, 16), (7, 64), (1, 1000)])
def test_bucket_splitting_and_tiling_preserve_components(frame, distance, max_list):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [
        rng.getrandbits(24) for _ in range(150)
    ]
    for _ in range(400):
        byte_indices = rng.sample(range(8), min(distance + rng.randint(0, 1), 8))
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_indices)
        )
    nodes = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    edges_df = find_near_duplicate_edges(
        frame("node long", [(n,) for n in nodes.tolist()]), distance, max_list
    )
    union_find = UnionFind(len(nodes))
    union_find.link(
        *np.searchsorted(nodes, np.array(collect_sorted_tuples(edges_df)).T)
    )
    assert union_find.roots.tolist() == find_connected_components(
        within_hamming_distance(nodes.view(np.uint64), distance)
    )


def test_drop_near_duplicates_keeps_one_document_per_group(frame):
    a = generate_text("a", 400)
    b = generate_text("b", 400)
    records = [
        (5, a),
        (2, a + " ka"),
        (2, a + " ka"),
        (7, b),
        (8, None),
        (9, ""),
        (None, a),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, records), "first", "digest", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_tuples(
        deduplicated_df, "doc_id"
    ) == [(None,), (2,), (7,), (8,)]


@pytest.mark.parametrize("window", [20, 5, 1])
def test_substring_deduplication_matches_brute_force(frame, window):
    rng = random.Random(window)
    passage = generate_text("passage", 90).split()

    def make_text_with_excerpt(seed):
        start = rng.randrange(60)
        excerpt = passage[
            start : start + rng.choice([window - 1, window, window + 1, 45])
        ]
        return f"{generate_text(seed, seed % 23)}\n{' '.join(excerpt)}\t{generate_text(seed + 200, seed % 7)}"

    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_text_with_excerpt, range(1, 120)),
        generate_text(1) + " " + generate_text(1),
        generate_text(1).upper(),
    ]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduplicated_df = remove_duplicate_substrings(
        frame(DOCUMENT_SCHEMA, records), window=window, chunk_bytes=8000
    )
    expected = reference_span_deduplication(records, window)
    for row, (doc_id, n_words, removed, kept_words) in zip(
        sorted(deduplicated_df.collect()), expected, strict=True
    ):
        assert (row.doc_id, row.n_words, row.n_removed) == (
            doc_id,
            n_words,
            len(removed),
        )
        assert split_words(row.text) == kept_words
        assert [start for start, _ in row.removed] == sorted(
            removed - {i + 1 for i in removed}
        )
    assert (
        get_physical_plan(deduplicated_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        == 2
    )


def test_substring_deduplication_preserves_whitespace_and_other_columns(frame):
    passage = generate_text("passage", 20)
    records = [
        (1, f" {passage}\n"),
        (1, f" {passage}\n"),
        (2, f"A\tb {passage}\n\nc "),
        (3, None),
    ]
    docs_df = frame(DOCUMENT_SCHEMA, [*records, (None, passage)])
    docs_df = with_conflicting_columns(docs_df, "chunk", "key", "c0", "n_words")
    deduplicated_df = remove_duplicate_substrings(docs_df, findings=False)
    expected = [(None, ""), (1, " "), records[0], (2, "A\tb c "), (3, None)]
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df) == [
        (*record, *["extra"] * 4) for record in expected
    ]


@pytest.mark.parametrize(("width", "threshold"), [(24, 0.95), (2, 0.9999)])
def test_near_duplicate_vectors_match_brute_force(frame, width, threshold):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(40, width))[rng.integers(40, size=400)]
    vectors = (centres + 0.2 * rng.normal(size=centres.shape)) * rng.uniform(
        0.1, 9, (400, 1)
    )
    vectors[300:] = vectors[7]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    embeddings_df = with_conflicting_columns(
        frame(EMBEDDING_SCHEMA, numbered(vectors.tolist())), "vector", "node"
    )
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(embeddings_df, threshold=threshold, tile_rows=40)
    )
    expected = zip(adjacency.sum(axis=1) - 1, find_connected_components(adjacency))
    assert actual == [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (degree, component_id) in enumerate(expected)
    ]


def test_invalid_vectors_have_no_near_duplicates(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    valid_records = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, -0.0]),
        (None, [3.0, 0.1]),
    ]
    result_df = find_near_duplicate_vectors(
        frame(
            EMBEDDING_SCHEMA,
            [*numbered([*invalid_vectors, [1.0, 0.0, 0.0]]), *valid_records],
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(13)]
    group = [(vec_id, 3, 20, vec_id == 20) for vec_id in (None, 20, 21, 21)]
    assert collect_sorted_tuples(result_df) == [group[0], *singletons, *group[1:]]


def test_empty_input_returns_empty_output(frame):
    docs_df = frame(DOCUMENT_SCHEMA, [])
    assert (
        drop_near_duplicates(docs_df).count()
        == remove_duplicate_substrings(docs_df).count()
        == 0
    )
    assert find_near_duplicate_vectors(frame(EMBEDDING_SCHEMA, [])).count() == 0
