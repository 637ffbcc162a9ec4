"""Cluster similar texts from candidate buckets without materializing every pair in a bucket.

Two texts are *linked* if they share a bucket and meet the similarity threshold. Clusters are the connected components
of these links, and bucket size is not capped. Each task compares a bounded *tile* (a block or pair of blocks). It skips
pairs that are already connected or pruned by a bitmap filter, and emits at most one link per text.

* First, each bucket is split into blocks and each block is processed as a tile. This resolves all but large buckets.
* In large buckets, members of the largest cluster so far need not be compared with each other. Only the other members
  are tiled against the whole bucket, so the cost of a large cluster of near-duplicates is linear in its size.
* If many members remain outside the largest cluster, e.g. because they share a long passage, those with too many
  items found in no other member are pruned first. They cannot meet the threshold with any other member.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from churnspan.llm.alignment import label_occurrences
from churnspan.llm.components import connected_components, with_root
from churnspan.llm.corpus import ROW_KEY, broadcast_if_small, null_safe_join, stored
from churnspan.llm.words import iter_chunk_slices
from churnspan.sources.storage import materialize_and_clean_up

BLOCK_ITEMS = 250_000

# Fixed overhead that each member adds to a tile, measured in items.
_MEMBER_LOAD = 1000
_MANY_OUTSIDER_BLOCKS = 4
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: texts match if ``shared / (size + other size - shared)`` is at least ``threshold``.

    ``items`` decodes a text's payload. ``shared`` counts the items common to two texts, given the maximum number of
    unmatched items allowed; it must not exceed their multiset intersection. A block holds about ``block_items`` items.
    """

    threshold: float
    items: Callable[[bytes], np.ndarray]
    shared: Callable[[np.ndarray, np.ndarray, int], int]
    block_items: int = BLOCK_ITEMS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )


def cluster_by_similarity(
    sketches: DataFrame,
    postings: Callable[[DataFrame], DataFrame],
    payloads: Callable[[DataFrame], DataFrame],
    comparison: SimilarityConfig,
) -> DataFrame:
    """Cluster documents and return a materialized table of their ``class_id``, ``class_size`` and ``kept`` flag.

    ``sketches`` has one row per document: its row key, ``n_items``, a ``sketch``, and a ``digest`` that is equal for
    texts with the same items. Rows are deduplicated by digest and identified by a numeric ``node``. ``postings`` maps
    these rows to (node, n_items, bucket), and ``payloads`` maps those with candidate matches to (node, payload).

    A cluster's id is its smallest ``doc_id`` (nulls last), and exactly one row with that id is marked as kept.
    """

    def assign_clusters() -> DataFrame:
        rows = stored(sketches.withColumn("node", monotonically_increasing_id()))
        sort_key = struct(isnull("doc_id"), *ROW_KEY, "node")
        sketch_aggs = (first(name).alias(name) for name in ("n_items", "sketch"))
        by_digest = rows.groupBy("digest").agg(
            F.min(sort_key).alias("best"), count("*").alias("n_rows"), *sketch_aggs
        )
        unique_texts = stored(
            by_digest.withColumns(
                {name: col("best")[name] for name in (*ROW_KEY, "node")}
            )
        )

        members = stored(_find_candidate_buckets(postings(unique_texts), comparison))
        candidates = broadcast_if_small(stored(members.select("node").distinct()))
        candidate_payloads = stored(
            payloads(unique_texts.join(candidates, "node", "left_semi"))
        )
        assignments = unique_texts.select(
            "digest", "best", "n_rows", col("node").alias("root")
        )
        for components in _link_candidates(members, candidate_payloads, comparison):
            assignments = with_root(assignments, broadcast_if_small(components), "root")

        clusters = assignments.groupBy("root").agg(
            F.min("best").alias("best"), F.sum("n_rows").alias("class_size")
        )
        digest_clusters = null_safe_join(
            assignments.select("digest", "root"),
            clusters.filter("class_size > 1"),
            ["root"],
        )
        representative = coalesce("best", sort_key)
        return null_safe_join(rows, digest_clusters, ["digest"], "left").select(
            *ROW_KEY,
            representative.doc_id.alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            (representative.node == col("node")).alias("kept"),
        )

    return materialize_and_clean_up(assign_clusters)


def _find_candidate_buckets(
    postings: DataFrame, comparison: SimilarityConfig
) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with identical membership."""
    postings = postings.select(
        "bucket", "node", (col("n_items") + _MEMBER_LOAD).alias("load")
    )
    fingerprint_aggs = [
        count("*").alias("n_members"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("all"),
    ]
    buckets = (
        postings.groupBy("bucket")
        .agg(*fingerprint_aggs, _n_blocks(F.sum("load"), comparison).alias("n_blocks"))
        .filter("n_members > 1")
        .groupBy("n_members", "first", "all", "n_blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    return postings.join(
        broadcast_if_small(stored(buckets.select("bucket", "n_blocks"))), "bucket"
    )


def _link_candidates(
    members: DataFrame, payloads: DataFrame, comparison: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield the components of within-block links, then those of their roots if any bucket has multiple blocks."""
    block = pmod(xxhash64("node"), "n_blocks")
    blocks = members.withColumns(
        {"root": col("node"), "block": block, "low": block, "high": block}
    )
    components = connected_components(_tile_links(blocks, payloads, comparison))
    yield components

    large_buckets = members.filter("n_blocks > 1").drop("n_blocks")
    if large_buckets.isEmpty():
        return
    large_buckets = stored(
        _find_unresolved_members(
            with_root(large_buckets, broadcast_if_small(components)), comparison
        )
    )
    hot_buckets = large_buckets.filter(col("n_outer") > _MANY_OUTSIDER_BLOCKS)
    if not hot_buckets.isEmpty():
        unmatchable = _find_unmatchable_nodes(
            payloads.join(hot_buckets, "node", "left_semi"), comparison
        )
        remaining = large_buckets.filter(
            col("n_outer") <= _MANY_OUTSIDER_BLOCKS
        ).unionByName(hot_buckets.join(unmatchable, "node", "anti"))
        large_buckets = _find_unresolved_members(
            stored(remaining.select("bucket", "node", "load", "root")), comparison
        )

    # Outer blocks (outside the largest cluster) come first and pair with all blocks; inner blocks pair only with them.
    is_outer = col("root") != col("largest")
    node_hash = xxhash64("node")
    block = when(is_outer, pmod(node_hash, "n_outer")).otherwise(
        col("n_outer") + pmod(node_hash, "n_inner")
    )
    n_paired_blocks = col("n_outer") + when(is_outer, col("n_inner")).otherwise(0)
    tiles = (
        large_buckets.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    yield connected_components(_tile_links(tiles, payloads, comparison))


def _n_blocks(load: Column, comparison: SimilarityConfig) -> Column:
    return ceil(load / comparison.block_items)


def _find_unresolved_members(
    members: DataFrame, comparison: SimilarityConfig
) -> DataFrame:
    """Return members of multi-cluster buckets, with the largest cluster and the block counts inside and outside it."""
    clusters = members.groupBy("bucket", "root").agg(F.sum("load").alias("load"))
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("load", "root")).root.alias("largest"),
        _n_blocks(F.max("load"), comparison).alias("n_inner"),
        _n_blocks(F.sum("load") - F.max("load"), comparison).alias("n_outer"),
    )
    return null_safe_join(members, buckets.filter("n_outer > 0"), ["bucket"])


def _find_unmatchable_nodes(
    payloads: DataFrame, comparison: SimilarityConfig
) -> DataFrame:
    """Return the nodes with too many unshared items to meet the similarity threshold with any other node."""

    def explode_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["payload"]):
                items = [
                    label_occurrences(comparison.items(payload))
                    for payload in batch["payload"][chunk].to_pylist()
                ]
                sizes = np.fromiter(map(len, items), np.int64)
                nodes = np.repeat(batch["node"][chunk], sizes)
                yield pa.record_batch(
                    [
                        np.concatenate(items).view(np.int64),
                        nodes,
                        np.repeat(sizes, sizes),
                    ],
                    columns,
                )

    columns = ["item", "node", "n_items"]
    occurrences = payloads.mapInArrow(
        explode_items, ", ".join(f"{name} long" for name in columns)
    )
    item_counts = occurrences.groupBy("item").agg(
        count("*").alias("n_holders"), *(F.min(c).alias(c) for c in columns[1:])
    )
    unshared_counts = (
        item_counts.filter("n_holders = 1").groupBy("node", "n_items").count()
    )
    return unshared_counts.filter(
        col("count") > (1 - comparison.threshold + _ROUNDING) * col("n_items")
    ).select("node")


def _tile_links(
    tiles: DataFrame, payloads: DataFrame, comparison: SimilarityConfig
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        order = np.argsort(blocks := tile["block"].to_numpy())
        items = [
            comparison.items(payload) for payload in tile["payload"].to_numpy()[order]
        ]
        old_roots = tile["root"].to_numpy()[order]
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        new_roots = merge_similar_clusters(
            items,
            old_roots,
            None if low == high else int((blocks == low).sum()),
            comparison,
        )
        return pa.table(
            {
                "node": old_roots[old_roots != new_roots],
                "other": new_roots[old_roots != new_roots],
            }
        )

    tile_payloads = tiles.join(payloads, "node").select(
        "bucket", "low", "high", "block", "root", "payload"
    )
    return tile_payloads.groupBy("bucket", "low", "high").applyInArrow(
        find_links, "node long, other long"
    )


def merge_similar_clusters(
    items: list[np.ndarray],
    roots: np.ndarray,
    split: int | None,
    comparison: SimilarityConfig,
) -> np.ndarray:
    """Merge the clusters of similar texts. If ``split`` is given, only compare texts on opposite sides of that index.

    Each item flips one bit of its text's bitmap. The Hamming distance between two bitmaps is then a lower bound on the
    number of unshared items (Sandes et al. 2020), so the filter has no false negatives.
    """
    sizes = np.fromiter(map(len, items), np.int64)
    n_bits = 64 << int(sizes.mean() // 16).bit_length()
    bit_indices = (
        (label_occurrences(text_items) % np.uint64(n_bits)).view(np.int64)
        for text_items in items
    )
    bitmaps = np.stack(
        [
            np.packbits(np.bincount(bits, minlength=n_bits) & 1 == 1)
            for bits in bit_indices
        ]
    ).view(np.uint64)
    max_diff_ratio = (1 - comparison.threshold) / (1 + comparison.threshold)

    roots = roots.copy()
    for i in range(len(items) - 1 if split is None else split):
        start = i + 1 if split is None else split
        candidates = start + np.flatnonzero(roots[start:] != roots[i])
        max_diffs = (
            (sizes[i] + sizes[candidates]) * max_diff_ratio + _ROUNDING
        ).astype(np.int64)
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        passes_filter = (
            np.maximum(hamming_distances, abs(sizes[candidates] - sizes[i]))
            <= max_diffs
        )
        for j, max_diff in zip(
            candidates[passes_filter].tolist(), max_diffs[passes_filter].tolist()
        ):
            if roots[i] == roots[j]:
                continue
            if (
                sizes[i]
                + sizes[j]
                - 2 * comparison.shared(items[i], items[j], max_diff)
                <= max_diff
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots[roots == max_root] = min_root
    return roots
