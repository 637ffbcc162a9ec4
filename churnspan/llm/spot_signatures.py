"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke 2008).

Stopwords are frequent in prose and rare in boilerplate such as menus and ads. Each stopword *anchors* a signature
made up of that word and the chain of content words after it. A fingerprint is a text's set of signatures, encoded as
sorted big-endian 32-bit hashes. Fingerprints are compared by Jaccard similarity. Words are lowercased and stripped of
surrounding punctuation.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    length,
    lit,
    log,
    md5,
    row_number,
    sequence,
    substr,
    transform,
    unhex,
    xxhash64,
)

from churnspan.llm.corpus import ROW_KEY, null_safe_join, row_key_columns, text_or_empty
from churnspan.llm.linking import BLOCK_ITEMS, SimilarityConfig, cluster_by_similarity
from churnspan.llm.words import (
    Words,
    sizes_to_offsets,
    hash_strings,
    offsets_to_segment_ids,
    iter_chunk_slices,
    mix64,
    sorted_distinct,
)

# Stopwords: articles, auxiliaries, conjunctions and prepositions in English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be been by can for from had has have in is it of on or that the this to was were will with
    als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war wird zu
    au aux avec dans de des du en est et la le les par pas pour que qui sont sur un une
    al con de del el en es la las lo los no para por que se son su un una y
    """.split())
_SIGNATURE_DTYPE = np.dtype(">u4")
_HALF_WIDTH_BITS = np.uint64(32)


@dataclass(frozen=True)
class SpotSignatures:
    """Builds signatures from an anchor and ``chain_length`` following content words, at a stride of ``distance``."""

    anchors: frozenset[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1

    def fingerprint(self, text: Column) -> Column:
        """Compute a deterministic binary fingerprint of the full text. Null or blank text yields an empty fingerprint.

        The first word is always an anchor. If a text has no stopwords, every word is an anchor. Chains are truncated
        at the end of the text.
        """

        @arrow_udf("binary")
        def spot_signatures(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._fingerprints(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )

        return spot_signatures(text)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        normalized_vocab = words.plain_vocabulary()
        hashes = hash_strings(normalized_vocab)[words.codes]
        text_indices = offsets_to_segment_ids(words.bounds)
        is_stopword = pc.is_in(
            normalized_vocab, pa.array(sorted(self.anchors), pa.string())
        ).to_numpy(False)[words.codes]
        is_anchor = (
            is_stopword
            | (np.diff(sizes_to_offsets(is_stopword)[words.bounds]) == 0)[text_indices]
        )
        is_anchor[words.bounds[:-1][np.diff(words.bounds) > 0]] = True

        anchor_indices = np.flatnonzero(is_anchor)
        content_hashes = np.append(hashes[~is_stopword], np.uint64(0))
        content_offsets = sizes_to_offsets(~is_stopword)
        chain_starts = content_offsets[anchor_indices + 1]
        text_ends = content_offsets[words.bounds[1:]][text_indices[anchor_indices]]
        signatures = hashes[anchor_indices]
        for step in range(1, self.chain_length + 1):
            positions = chain_starts + step * self.distance - 1
            signatures = mix64(
                mix64(signatures)
                + content_hashes[np.where(positions < text_ends, positions, -1)]
            )

        signature_keys = sorted_distinct(
            text_indices[anchor_indices].astype(np.uint64) << _HALF_WIDTH_BITS
            | signatures >> _HALF_WIDTH_BITS
        )
        set_sizes = np.bincount(
            (signature_keys >> _HALF_WIDTH_BITS).view(np.int64), minlength=len(texts)
        )
        buffers = (
            sizes_to_offsets(set_sizes * _SIGNATURE_DTYPE.itemsize).astype(np.int32),
            signature_keys.astype(_SIGNATURE_DTYPE).tobytes(),
        )
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
        )


def fingerprint_similarity(
    left: Column, right: Column, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    Two empty or null fingerprints have similarity 1. Pairs whose set sizes rule out reaching the threshold are pruned
    without being compared.
    """

    @arrow_udf("double")
    def pruned_jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            *(
                map(_decode_signatures, batch.fill_null(b"").to_numpy(False))
                for batch in (left_batch, right_batch)
            )
        )
        return pa.array([_jaccard(*pair, threshold) for pair in pairs], pa.float64())

    return pruned_jaccard(left, right)


def cluster_by_fingerprint(
    docs: DataFrame,
    threshold: float = 0.8,
    fingerprinter: SpotSignatures = SpotSignatures(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster documents into connected components of pairs with fingerprint similarity of at least ``threshold``.

    The search is exact. Signature sets are partitioned by size, so similar sets fall in the same or adjacent
    partitions. Within these, prefix filtering indexes each set by only its rarest signatures, using enough of them to
    guarantee that two similar sets share an indexed signature.

    Returns one row per document: its row key, ``class_id`` (the smallest id, nulls last), ``class_size`` and ``kept``.
    Null and blank texts form one cluster. Duplicate rows are counted separately, and at most one copy is kept.
    """
    similarity_config = SimilarityConfig(
        threshold,
        _decode_signatures,
        lambda left, right, _: _intersection_size(left, right),
        block_items,
    )
    signature_bytes = _SIGNATURE_DTYPE.itemsize

    def build_postings(fingerprints: DataFrame) -> DataFrame:
        starts = sequence(lit(1), length("sketch"), lit(signature_bytes))
        signature = explode(
            transform(
                starts, lambda start: substr("sketch", start, lit(signature_bytes))
            )
        )
        node_signatures = fingerprints.filter("n_items > 0").select(
            "node", "n_items", signature.alias("signature")
        )
        frequency_rank = row_number().over(
            Window.partitionBy("node").orderBy("count", "signature")
        )
        size_partition = floor(log("n_items") / (1e-6 - math.log(threshold)))
        return (
            null_safe_join(
                node_signatures,
                node_signatures.groupBy("signature").count(),
                ["signature"],
            )
            .withColumn("rarity", frequency_rank)
            .filter(
                (col("count") > 1)
                & (col("rarity") - 1 <= col("n_items") * (1 - threshold + 1e-9))
            )
            .withColumn("partition", explode(array(size_partition, size_partition + 1)))
            .select(
                "node", "n_items", xxhash64("partition", "signature").alias("bucket")
            )
        )

    sketches = docs.select(
        *row_key_columns(), fingerprinter.fingerprint(text_or_empty()).alias("sketch")
    ).select(
        *ROW_KEY,
        "sketch",
        unhex(md5("sketch")).alias("digest"),
        expr(f"length(sketch) div {signature_bytes} AS n_items"),
    )
    return cluster_by_similarity(
        sketches,
        build_postings,
        lambda candidates: candidates.selectExpr("node", "sketch AS payload"),
        similarity_config,
    )


def _decode_signatures(fingerprint: bytes) -> np.ndarray:
    return np.frombuffer(fingerprint, _SIGNATURE_DTYPE).astype(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _jaccard(left: np.ndarray, right: np.ndarray, threshold: float) -> float:
    min_size, max_size = sorted((len(left), len(right)))
    if not max_size:
        return 1.0
    if min_size / max_size < threshold:
        return 0.0
    overlap = _intersection_size(left, right)
    similarity = overlap / (min_size + max_size - overlap)
    return similarity if similarity >= threshold else 0.0
