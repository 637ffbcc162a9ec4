"""Dictionary-encoded tokenisation of text batches, so tasks process each distinct word once, not per occurrence."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 4 << 20
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—、。"


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into chunks of a few megabytes to bound the size of a task's arrays."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // _CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes 64-bit values uniformly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than the hash-based ``np.unique`` when most are distinct."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = pc.dictionary_encode(tokens.values)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            sizes_to_offsets(is_word)[tokens.offsets],
        )

    def plain_vocabulary(self) -> pa.Array:
        """Lowercase the vocabulary and strip surrounding punctuation, leaving punctuation-only entries intact."""
        trimmed = pc.utf8_trim(self.vocabulary, _PUNCTUATION)
        return pc.utf8_lower(
            pc.if_else(pc.equal(trimmed, ""), self.vocabulary, trimmed)
        )

    def expand(
        self, items: np.ndarray, item_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each occurrence of vocabulary entry ``j`` with ``items[item_offsets[j]:item_offsets[j + 1]]``.

        Return the flattened items of all texts and each text's offsets into them.
        """
        expanded = pa.LargeListArray.from_arrays(item_offsets, items).take(self.codes)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[self.bounds]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
