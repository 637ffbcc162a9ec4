"""Near-duplicate detection with Order MinHash (Marçais et al. 2019) and banded alignment.

Each text is represented as a sequence of five-word shingles, with words lowercased and stripped of surrounding
punctuation. Each shingle is labelled with its occurrence index. Each hash function selects the shingles with the
smallest hashes and combines them, *in text order*, into an LSH bucket key. Texts collide only if they share those
shingles in the same order, so collisions track edit similarity, whereas standard MinHash ignores reordering.

Candidate pairs are verified by aligning their shingles. Similarity is the fraction of alignment columns with matching
shingles. Without reordering, this equals the Jaccard similarity of the shingle multisets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, explode

from churnspan.llm.alignment import aligned_items, label_occurrences
from churnspan.llm.corpus import (
    ROW_KEY,
    nest_documents,
    broadcast_if_small,
    null_safe_join,
    row_key_columns,
    stored,
    text_or_empty,
    unnest_documents,
    deduplicate_by_row_key,
)
from churnspan.llm.linking import BLOCK_ITEMS, SimilarityConfig, cluster_by_similarity
from churnspan.llm.words import Words, hash_strings, iter_chunk_slices, mix64

_SKETCHES_SCHEMA = (
    "doc_id long, content_hash long, digest binary, n_items long, sketch array<long>"
)
_MAX_CHUNK_CELLS = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OrderMinHash:
    """LSH sketch with ``n_hashes`` buckets per text, each keyed by ``n_picks`` shingles of ``shingle_words`` words.

    Texts with similarity s share a bucket with probability about ``1 - (1 - s**n_picks)**n_hashes``. With the defaults,
    the false negative rate at 0.8 is about 3 per million pairs, or up to 5 per thousand for texts under 15 words.
    """

    shingle_words: int = 5
    n_picks: int = 4
    n_hashes: int = 24
    seed: int = 0

    def shingles(self, packed_hashes: bytes) -> np.ndarray:
        """Compute shingle hashes from packed word hashes. A text shorter than the shingle size yields one shingle."""
        word_hashes = np.frombuffer(packed_hashes, np.uint32)
        n_shingles = max(1, len(word_hashes) - self.shingle_words + 1)
        shingles = np.ones(n_shingles, np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            shingles = (
                shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
            )
        return mix64(shingles)

    def buckets(self, shingle_arrays: list[np.ndarray]) -> np.ndarray:
        """Return one row of ``n_hashes`` bucket keys for each text's shingles."""
        multipliers = (
            mix64(
                np.arange(self.n_hashes, dtype=np.uint64)
                + np.uint64(self.seed << 32 | 1)
            )
            | 1
        )
        selected_by_text = np.zeros(
            (len(shingle_arrays), self.n_hashes, self.n_picks), np.uint64
        )
        for selected, shingles in zip(selected_by_text, shingle_arrays):
            labelled = label_occurrences(shingles)
            n_picks = min(self.n_picks, len(labelled))
            chunk_size = max(1, _MAX_CHUNK_CELLS // len(labelled))
            for start in range(0, self.n_hashes, chunk_size):
                hashes = multipliers[start : start + chunk_size, None] * labelled
                positions = np.sort(hashes.argpartition(n_picks - 1)[:, :n_picks])
                selected[start : start + chunk_size, :n_picks] = labelled[positions]
        bucket_keys = np.tile(multipliers, (len(shingle_arrays), 1))
        for i in range(self.n_picks):
            bucket_keys = mix64(bucket_keys + selected_by_text[:, :, i])
        return bucket_keys.view(np.int64)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketch: OrderMinHash = OrderMinHash(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster near-duplicates and return each document's row key, ``class_id``, ``class_size`` and ``kept`` flag.

    Clusters are the connected components of pairs with similarity of at least ``threshold``. A cluster's id is its
    smallest ``doc_id``, nulls last. Null, empty and blank texts form one cluster. Texts under five words match only
    texts with the same words. Duplicate rows are counted separately, and at most one copy is kept.
    """
    texts = docs.select(*row_key_columns(), text_or_empty().alias("text"))

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                packed_hashes = pack_word_hashes(batch["text"][chunk])
                shingles = [sketch.shingles(packed) for packed in packed_hashes]
                offsets = np.arange(len(packed_hashes) + 1) * sketch.n_hashes
                sketch_columns = {
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, packed_hashes), pa.binary()
                    ),
                    "n_items": pa.array(map(len, shingles), pa.int64()),
                    "sketch": pa.ListArray.from_arrays(
                        offsets, sketch.buckets(shingles).ravel()
                    ),
                }
                yield pa.record_batch(
                    {name: batch[name][chunk] for name in ROW_KEY} | sketch_columns
                )

    @arrow_udf("binary")
    def pack(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                packed
                for chunk in iter_chunk_slices(batch)
                for packed in pack_word_hashes(batch[chunk])
            ],
            pa.binary(),
        )

    def build_postings(distinct_texts: DataFrame) -> DataFrame:
        return distinct_texts.select(
            "node", "n_items", explode("sketch").alias("bucket")
        )

    def load_payloads(candidates: DataFrame) -> DataFrame:
        candidate_keys = broadcast_if_small(stored(candidates.select(*ROW_KEY, "node")))
        payloads = null_safe_join(texts, candidate_keys, ROW_KEY).select(
            "node", pack("text").alias("payload")
        )
        return payloads.distinct()

    similarity_config = SimilarityConfig(
        threshold, sketch.shingles, aligned_items, block_items
    )
    return cluster_by_similarity(
        texts.mapInArrow(compute_sketches, _SKETCHES_SCHEMA),
        build_postings,
        load_payloads,
        similarity_config,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per cluster found by :func:`cluster_near_duplicates`, preserving all columns."""
    clusters = cluster_near_duplicates(docs, threshold, sketch).filter("class_size > 1")
    keep_flags = stored(
        clusters.groupBy(*ROW_KEY).agg(
            F.max("kept").alias("kept"), count("*").alias("n_rows")
        )
    )
    dropped_keys = broadcast_if_small(keep_flags.filter("NOT kept").select(*ROW_KEY))
    duplicate_keys = keep_flags.filter("kept AND n_rows > 1").select(*ROW_KEY)
    return unnest_documents(
        deduplicate_by_row_key(
            null_safe_join(nest_documents(docs), dropped_keys, ROW_KEY, "left_anti"),
            duplicate_keys,
        )
    )


def pack_word_hashes(texts: pa.Array) -> list[bytes]:
    """Encode each text as the packed 32-bit hashes of its words."""
    words = Words.split(texts)
    hashes = hash_strings(words.plain_vocabulary()).astype(np.uint32)[words.codes]
    return [
        hashes[start:end].tobytes() for start, end in pairwise(words.bounds.tolist())
    ]
