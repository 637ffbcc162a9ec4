"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnspan.llm.corpus import cast_id_to_long, text_or_empty
from churnspan.llm.words import (
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_slices,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_IDS = 8_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file and the end-of-document token id.

    Set ``by_word`` only if the tokenizer is case-insensitive, drops whitespace and splits letters from punctuation. A
    text's token ids are then the concatenation of its words' ids, so a worker encodes each distinct word only once.
    """

    path: str
    end_id: int
    by_word: bool = False


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens, plus any remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (packed little-endian uint32).
    Null or empty text yields one piece containing only the end token. Duplicate rows yield duplicate pieces.
    The tokenizer is loaded on the driver and broadcast, so executors do not need access to its file.
    """
    if capacity < 1:
        raise ValueError("A piece must hold at least one token")
    # Each worker deserializes a broadcast once, so storing the encoder in it preserves the word cache across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(vocabulary.path)}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = broadcast_state.value.setdefault(
                "encoder", _Encoder(broadcast_state.value["tokenizer"])
            )
            for chunk in iter_chunk_slices(batch["text"]):
                token_ids, offsets = (
                    encoder.by_word if vocabulary.by_word else encoder.whole
                )(batch["text"][chunk])
                terminated_ids = np.insert(token_ids, offsets[1:], vocabulary.end_id)
                yield _build_pieces_batch(
                    batch["doc_id"][chunk],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    return docs.select(cast_id_to_long(), text_or_empty().alias("text")).mapInArrow(
        tokenize, PIECES_SCHEMA
    )


class _Encoder:
    """Encodes texts as a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(list(map(self._encode, texts.to_numpy(False))))

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        # "Word", "word," and "word." share a cache entry. Case is preserved where a combining accent could still apply.
        parts = Words.split(
            pc.replace_substring_regex(
                words.vocabulary, "([a-zß-öø-ÿ])([,.])$", r"\1 \2"
            )
        )
        normalized_vocab = pc.if_else(
            pc.utf8_is_alpha(parts.vocabulary),
            pc.ascii_lower(parts.vocabulary),
            parts.vocabulary,
        )
        cached_parts = replace(
            parts, codes=self._remember(normalized_vocab.to_numpy(False))[parts.codes]
        )
        return words.expand(*cached_parts.expand(self._ids, self._bounds))

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Words of lowercase ASCII letters need no normalization or pre-tokenization, so skip both."""
        if word.isascii() and word.isalpha():
            return [token.id for token in self._model.tokenize(word)]
        return self._encode(word)

    def _remember(self, words: np.ndarray) -> np.ndarray:
        """Encode and cache any uncached words, then return each word's cache index."""
        if len(self._numbers) > _REMEMBERED_WORDS or len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        uncached_words = list(set(words).difference(self._numbers))
        token_ids, offsets = _flatten_token_ids(
            list(map(self._encode_word, uncached_words))
        )
        next_index = len(self._bounds) - 1
        self._ids, self._bounds = np.append(self._ids, token_ids), np.append(
            self._bounds, len(self._ids) + offsets[1:]
        )
        self._numbers.update(zip(uncached_words, count(next_index)))
        return np.fromiter(map(self._numbers.__getitem__, words), np.int32, len(words))

    def _forget(self) -> None:
        self._numbers, self._ids, self._bounds = (
            {},
            np.empty(0, _TOKEN_ID_DTYPE),
            np.zeros(1, np.int64),
        )


def _flatten_token_ids(token_ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(
        chain.from_iterable(token_ids), _TOKEN_ID_DTYPE
    ), sizes_to_offsets(np.fromiter(map(len, token_ids), np.int64))


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    byte_offsets = (sizes_to_offsets(piece_lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
            ),
        }
    )
