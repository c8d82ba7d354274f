"""Extract the main text of web pages with a tree-structured model trained on labelled pages.

Each node is classified as a wrapper around the article, content within it, or boilerplate
(``CLUTTER``). A node's state depends on its parent's, so a short paragraph inside an article is
kept while a long comment inside a comments section is dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lintel.llm.arrays import RaggedArray
from lintel.llm.dom import TEXT, Node, get_node_signature, features, parse_html
from lintel.llm.frames import (
    bounded_sample,
    hash_bucket,
    share,
    to_utf8_bytes,
    with_computed_columns,
)
from lintel.llm.tree_model import TreeBatch, fit_weights
from lintel.workspace import materialized

WRAPPER, CONTENT, CLUTTER = STATES = range(3)
FEATURE_SLOTS = 2**14

_PAGES_PER_BATCH = 32
_BEAM_WIDTH = 16
_MIN_PROBABILITY = 0.05
_TRAINING_ARRAYS = ("parents", "depths", "kinds", "features", "offsets", "states")


@dataclass(frozen=True)
class Extractor:
    """A fitted extraction model with one table of log-potentials per hashed feature."""

    weights: np.ndarray

    def extract(self, pages_df: DataFrame, html: str = "html") -> DataFrame:
        """Add each page's main ``text``, its ``n_chars``, and the model's ``confidence``.

        Nearly every page has an article, so the threshold is relative: a block is kept if its
        content probability exceeds both half the page's maximum and ``_MIN_PROBABILITY``. Kept
        blocks are joined in document order, with character references decoded and whitespace
        collapsed. Confidence is the mean probability that a block was classified correctly.

        A page that is null or has no visible text yields an empty string and confidence 1. Rows are
        neither truncated nor deduplicated. Existing columns with those three names are replaced.
        """
        weights_bc = share(pages_df.sparkSession, self.weights)
        ddl = "text string, n_chars long, confidence double"
        return with_computed_columns(
            pages_df,
            to_utf8_bytes(html),
            lambda batch: _extract_main_text(batch, weights_bc.value),
            ddl,
        )

    def marginals(self, pages_df: DataFrame, html: str = "html") -> DataFrame:
        """Add a ``blocks`` column listing each text block with its ``content`` probability."""
        weights_bc = share(pages_df.sparkSession, self.weights)
        ddl = "blocks array<struct<text: string, content: double>>"
        return with_computed_columns(
            pages_df,
            to_utf8_bytes(html),
            lambda batch: [_predict_marginals(batch, weights_bc.value)],
            ddl,
        )


def fit_extractor(
    labelled: DataFrame,
    *,
    max_pages: int = 2000,
    html: str = "html",
    main_text: str = "main_text",
) -> Extractor:
    """Train an extractor on pages labelled with their main text (null or empty if there is none).

    At most ``max_pages`` pages are sampled by hash. They are parsed on the executors, and the
    weights are fitted on the collected feature arrays. Pages whose main text does not align with
    whole text blocks are skipped. A model trained on no pages keeps every block.
    """
    pages_df = labelled.select(
        to_utf8_bytes(html).alias("html"), to_utf8_bytes(main_text).alias("main_text")
    )
    with materialized(
        bounded_sample(pages_df, max_pages, "html", "main_text")
    ) as sample_df:
        batch_id = hash_bucket(sample_df.count() // _PAGES_PER_BATCH + 1, "html")
        ddl = ", ".join(
            ["step long", *(f"{name} array<int>" for name in _TRAINING_ARRAYS)]
        )
        batches_df = (
            sample_df.withColumn("step", batch_id)
            .groupBy("step")
            .applyInArrow(_build_training_batch, ddl)
        )
        training_table = batches_df.toArrow().sort_by("step").select(_TRAINING_ARRAYS)
    batches = []
    for row in zip(*training_table.columns):
        *node_arrays, feature_ids, offsets, states = (
            cell.values.to_numpy() for cell in row
        )
        batches.append(
            (TreeBatch(*node_arrays, RaggedArray(feature_ids, offsets)), states)
        )
    return Extractor(fit_weights(batches, FEATURE_SLOTS, len(STATES)))


def infer_node_states(nodes: list[Node], main_text: str) -> list[int] | None:
    """Derive each node's state from ``main_text``, or return None if it cannot be aligned."""
    blocks = _find_main_text_blocks(nodes, " ".join(main_text.split()))
    if blocks is None:
        return None
    block_counts = [0] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        block_counts[idx] += idx in blocks
        block_counts[nodes[idx].parent] += block_counts[idx]
    # The article is the lowest common ancestor of the main text blocks.
    common_ancestors = [
        idx
        for idx, n in enumerate(block_counts)
        if n == len(blocks) and idx not in blocks
    ]
    wrappers = set(common_ancestors[:-1])
    return [
        CLUTTER if not n else WRAPPER if idx in wrappers else CONTENT
        for idx, n in enumerate(block_counts)
    ]


def _find_main_text_blocks(nodes: list[Node], main_text: str) -> set[int] | None:
    """Use beam search to find the fewest text blocks that form ``main_text`` in document order."""
    target = main_text + " " * bool(main_text)
    # Maps matched prefix length to (block count, last block index, previous entry).
    beam: dict[int, tuple] = {0: (0, None, None)}
    for idx, node in enumerate(nodes):
        for offset in sorted(beam, reverse=True) if node.tag == TEXT else ():
            end = offset + len(node.text) + 1
            count = beam[offset][0] + 1
            if (
                target.startswith(f"{node.text} ", offset)
                and count <= beam.get(end, (count,))[0]
            ):
                beam[end] = count, idx, beam[offset]
        for offset in sorted(beam)[1:-_BEAM_WIDTH]:
            del beam[offset]
    if len(target) not in beam:
        return None
    blocks, (count, idx, previous) = set(), beam[len(target)]
    while count:
        blocks.add(idx)
        count, idx, previous = previous
    return blocks


def _text_node_indices(nodes: list[Node]) -> list[int]:
    """Return the indices of the nodes to classify: non-root nodes with text in their subtree."""
    return [idx for idx in range(1, len(nodes)) if nodes[idx].chars]


def _build_trees(pages: Iterable[list[Node]]) -> TreeBatch:
    parents, depths, signature_ids, signature_to_id = [], [], [], {}
    for nodes in pages:
        batch_indices = {0: -1}
        for idx in _text_node_indices(nodes):
            node, batch_indices[idx] = nodes[idx], len(parents)
            parents.append(batch_indices[node.parent])
            depths.append(node.depth)
            signature = get_node_signature(node, nodes[node.parent], nodes[0])
            signature_ids.append(
                signature_to_id.setdefault(signature, len(signature_to_id))
            )
    feature_names = list(map(features, signature_to_id))
    feature_ids = [
        zlib.crc32(name.encode()) % FEATURE_SLOTS
        for names in feature_names
        for name in names
    ]
    parents, depths, signature_ids, feature_ids, lengths = (
        np.fromiter(values, np.int64)
        for values in (
            parents,
            depths,
            signature_ids,
            feature_ids,
            map(len, feature_names),
        )
    )
    return TreeBatch(
        parents, depths, signature_ids, RaggedArray.of_lengths(feature_ids, lengths)
    )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.decode(errors="replace") for text in texts.to_pylist())


def _predict_marginals(
    html_batch: pa.Array, weights: np.ndarray
) -> list[list[tuple[str, float]]]:
    pages = list(map(parse_html, _decode_texts(html_batch)))
    probs = iter(
        _build_trees(pages).edge_marginals(weights)[:, :, CONTENT].sum(axis=1).tolist()
    )
    return [
        [
            (nodes[idx].text, prob)
            for idx, prob in zip(_text_node_indices(nodes), probs)
            if nodes[idx].text
        ]
        for nodes in pages
    ]


def _extract_main_text(
    html_batch: pa.Array, weights: np.ndarray
) -> tuple[list, list, list]:
    texts, confidences = [], []
    for blocks in _predict_marginals(html_batch, weights):
        threshold = max([_MIN_PROBABILITY, *(prob / 2 for _, prob in blocks)])
        texts.append(" ".join(text for text, prob in blocks if prob > threshold))
        block_confidences = [
            prob if prob > threshold else 1 - prob for _, prob in blocks
        ]
        confidences.append(
            sum(block_confidences) / len(block_confidences)
            if block_confidences
            else 1.0
        )
    return texts, list(map(len, texts)), confidences


def _build_training_batch(labelled: pa.Table) -> pa.Table:
    labelled = labelled.sort_by([("html", "ascending"), ("main_text", "ascending")])
    pages, states = [], []
    for page, main_text in zip(
        _decode_texts(labelled["html"]), _decode_texts(labelled["main_text"])
    ):
        nodes = parse_html(page)
        if (page_states := infer_node_states(nodes, main_text)) is not None:
            pages.append(nodes)
            states += [page_states[idx] for idx in _text_node_indices(nodes)]
    trees = _build_trees(pages)
    arrays = (
        trees.parents,
        trees.depths,
        trees.kinds,
        trees.features.values,
        trees.features.offsets,
    )
    columns = ([np.array(values, np.int32)] for values in (*arrays, states))
    return pa.table(
        {"step": labelled["step"][:1], **dict(zip(_TRAINING_ARRAYS, columns))}
    )
