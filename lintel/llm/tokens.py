"""Tokenization with a ``tokenizers`` file, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lintel.functions.values import column
from lintel.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    iter_batch_slices,
    span_indices,
)
from lintel.llm.frames import share, to_utf8_bytes
from lintel.llm.word_memo import WordTokenCache
from lintel.llm.words import SPACE, is_whitespace

# Storage dtype for token ids in binary columns.
TOKEN_ID_DTYPE = "<u4"

_WORDS_PER_CALL = 64

# A space followed by Latin letters, which a byte-level tokenizer treats as a single pre-token.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an ``Encoder`` for one job's tasks. Executors do not need access to ``path``."""
    return share(spark, Encoder(Path(path).read_text(encoding="utf-8")))


def sanitize_text(text: str) -> Column:
    """Prepare a text column for ``Encoder``: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return to_utf8_bytes(make_valid_utf8(column(text).cast("string")))


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word and its leading whitespace with the preceding text,
    or a letter with a period or comma. Texts are therefore split at those boundaries, and per-word
    token ids are kept in a bounded cache. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = WordTokenCache()

        config = json.loads(definition)
        self.by_word = _preserves_word_boundaries(config)
        self.for_plain_words = _build_plain_word_tokenizer(
            self.tokenizer, config["model"]
        )
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.token_bytes[list(added_tokens)] = list(map(len, added_tokens.values()))
        self.doubtful = np.uint8(
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *{content[0] for content in added_tokens.values()},
            ]
        )
        self.marks = np.uint8(
            [punct for punct in b".," if punct not in b"".join(added_tokens.values())]
        )

    def __reduce__(self):
        return type(self), (self.definition,)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Return the token ids of each text in a binary column, appending ``end_id`` if given."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = [np.empty(0, np.int64)]
        for row_slice in iter_batch_slices(texts):
            if self.by_word:
                encoded = self._by_word(texts[row_slice])
            else:
                encoded = _encode_full_texts(
                    self.tokenizer, texts[row_slice].to_pylist()
                )
            has_end_id = end_id is not None
            ids.append(
                np.insert(encoded.values, encoded.offsets[1:], end_id)
                if has_end_id
                else encoded.values
            )
            lengths.append(encoded.lengths + has_end_id)
        return RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))

    def _by_word(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_binary(texts)
        is_boundary = self._word_starts(text_bytes.values)
        is_boundary[text_bytes.offsets - 1] = False
        is_boundary[text_bytes.offsets] = True
        before_punct = np.flatnonzero(
            np.isin(text_bytes.values[1:], self.marks, kind="sort")
        )
        is_boundary[before_punct + 1] |= (text_bytes.values[before_punct] | 0x20) - ord(
            "a"
        ) < 26
        words = RaggedArray(text_bytes.values, np.flatnonzero(is_boundary))

        starts, lengths = self.memo.find(words)
        if len(cache_misses := np.flatnonzero(lengths == 0)):
            new_words = words.to_binary().take(cache_misses).dictionary_encode()
            starts[cache_misses], lengths[cache_misses] = self._learn(
                new_words.dictionary
            )[:, new_words.indices]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(words.offsets, text_bytes.offsets)
        ]
        return RaggedArray(self.memo.ids.take(span_indices(starts, lengths)), offsets)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache distinct words, returning their cache offsets and token counts."""
        is_plain = np.array(
            pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD_PATTERN)
        )
        spans = np.empty((2, len(words)), np.int64)
        for mask, tokenizer in (
            (is_plain, self.for_plain_words),
            (~is_plain, self.tokenizer),
        ):
            if mask.any():
                selected_words = RaggedArray.of_binary(words.filter(mask))
                ids = self._together(selected_words, tokenizer)
                spans[:, mask] = self.memo.add(selected_words, ids), ids.lengths
        return spans

    def _word_starts(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of whitespace bytes directly before a word, plus one entry for the end."""
        is_start = np.zeros(len(text_bytes) + 1, bool)
        is_start[: max(len(text_bytes) - 1, 0)] = is_whitespace(text_bytes[:-1]) & (
            text_bytes[1:] > SPACE
        )
        is_start[
            np.flatnonzero(np.isin(text_bytes[1:], self.doubtful, kind="sort"))
        ] = False
        return is_start

    def _together(self, words: RaggedArray, tokenizer: Tokenizer) -> RaggedArray:
        """Encode words in concatenated batches, then split the ids using token byte lengths."""
        starts = words.offsets[:-1]
        is_batch_start = ~self._word_starts(words.values)[starts] | (words.lengths < 2)
        is_batch_start[::_WORDS_PER_CALL] = True
        word_bytes = words.values.tobytes()
        bounds = [*starts[is_batch_start].tolist(), len(word_bytes)]
        ids = _encode_full_texts(
            tokenizer, [word_bytes[start:stop] for start, stop in pairwise(bounds)]
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), words.offsets),
        )


def _encode_full_texts(tokenizer: Tokenizer, texts: list[bytes]) -> RaggedArray:
    decoded = [text.decode() for text in texts]
    encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
    return RaggedArray.of_lengths(np.concatenate(ids), np.array(list(map(len, ids))))


def _build_plain_word_tokenizer(tokenizer: Tokenizer, model_config: dict) -> Tokenizer:
    """Return a tokenizer that skips the costly regex split if no token can span two plain words."""
    if model_config.get("type") != "BPE" or model_config.get("ignore_merges"):
        return tokenizer
    # In a byte-level vocabulary, Ġ encodes a space and Â starts characters never found in plain words.
    if any(map(re.compile(".Ġ(?!Â)").search, model_config["vocab"])):
        return tokenizer
    plain_tokenizer = Tokenizer(tokenizer.model)
    plain_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return plain_tokenizer


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_config = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model_config.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(r"\s|^\w+$", token["content"])
            for token in config["added_tokens"]
        )
    )
