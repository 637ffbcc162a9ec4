"""Incremental exact deduplication, using binary fuse filters to prefilter each batch.

Two texts are duplicates if they are identical after removing ASCII whitespace. Each batch is written as an immutable
snapshot, with one static filter per shard over the SHA-256 digests of the texts first seen in that batch. A new
batch's digests are probed against these filters. Only the hits are joined to the snapshot's exact buckets, one per
digest, and then compared byte by byte. Duplicates within the batch are grouped separately, also by their bytes.
Text is reread only for rows that share their digest with another row.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from churnspan.llm.corpus import (
    ROW_KEY,
    WHITE_SPACE,
    broadcast_if_small,
    null_safe_join,
    row_key_columns,
    get_shuffle_partitions,
    stored,
    text_or_empty,
)
from churnspan.llm.fuse_filter import FuseFilter
from churnspan.operators.skew import slice_rows
from churnspan.sources.storage import new_temp_path, read_json, work_scope, write_note

_MEMBERS_SCHEMA = (
    "doc_id long, content_hash long, n_chars long, digest binary, row_no long, "
    "anchor struct<doc_id: long, content_hash: long>, is_new boolean"
)
_FILTERS_SCHEMA = "shard long, seed long, segment_length long, cells binary"


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class Snapshot:
    """An ingested batch. ``documents`` must never change, as later batches read it for byte comparisons.

    ``members`` has one row per document. Its ``anchor`` is the row key of the first document with the same normalised
    text, in this snapshot or an earlier one. ``filters`` has one row per shard.
    """

    documents: DataFrame
    members: DataFrame
    filters: DataFrame
    n_shards: int

    @classmethod
    def open(cls, documents: DataFrame, folder: str) -> "Snapshot":
        """Load the snapshot that :func:`ingest_batch` wrote to ``folder`` for these documents."""
        spark = documents.sparkSession
        n_shards = read_json(spark, f"{folder}/snapshot.json")["n_shards"]
        members = spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{folder}/members")
        return cls(
            documents,
            members,
            spark.read.schema(_FILTERS_SCHEMA).parquet(f"{folder}/filters"),
            n_shards,
        )

    def screen(self, digests: DataFrame, n_digests: int) -> DataFrame:
        """Filter at most ``n_digests`` distinct digests to those this snapshot may contain, with no false negatives.

        The filters grow with the corpus, so they are cogrouped with the digests rather than broadcast. If a shard gets
        too many digests for one task, the digests are salted and the filter is replicated for each salt.
        """

        def probe_filter(incoming: pa.Table, shard: pa.Table) -> pa.Table:
            if not shard.num_rows:
                return incoming.select(["digest"]).slice(0, 0)
            (row,) = shard.to_pylist()
            fuse = FuseFilter(
                row["seed"],
                row["segment_length"],
                np.frombuffer(row["cells"], np.uint8),
            )
            return incoming.select(["digest"]).filter(
                fuse.may_contain(incoming["key"].to_numpy().view(np.uint64))
            )

        n_salts = max(
            1, math.ceil(n_digests / self.n_shards / slice_rows(digests.sparkSession))
        )
        incoming = _with_shard(digests, self.n_shards).withColumn(
            "lane", pmod(F.hash("key"), lit(n_salts))
        )
        filters = self.filters.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        cogrouped = incoming.groupBy("shard", "lane").cogroup(
            filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(probe_filter, "digest binary")

    def buckets(self, digests: DataFrame) -> DataFrame:
        """Return, for each given digest, the row keys of the distinct texts first seen in this snapshot."""
        return (
            self.members.filter("is_new")
            .join(digests, "digest", "left_semi")
            .select(*ROW_KEY, "digest")
            .distinct()
        )


def ingest_batch(
    batch: DataFrame,
    prior_snapshots: Sequence[Snapshot] = (),
    folder: str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> Snapshot:
    """Find duplicates within a batch and against prior snapshots, and write its snapshot to a new ``folder``.

    All snapshots of a corpus must use the same ``digest``. A weak digest causes more byte comparisons, but does not
    affect the result.
    """
    spark = batch.sparkSession
    folder = folder or new_temp_path(spark, "snapshot")
    with work_scope():
        metadata = batch.select(
            *row_key_columns(),
            length(text_or_empty()).cast("long").alias("n_chars"),
            digest(_normalised_content()).alias("digest"),
            monotonically_increasing_id().alias("row_no"),
        )
        df = stored(metadata)
        n_rows = df.count()
        digests = df.groupBy("digest").count()
        buckets = [
            stored(prior.buckets(prior.screen(digests.select("digest"), n_rows)))
            for prior in prior_snapshots
        ]
        shared_digests = reduce(
            DataFrame.union,
            [part.select("digest") for part in (digests.filter("count > 1"), *buckets)],
        )
        candidates = stored(
            null_safe_join(df, shared_digests, ["digest"], "left_semi")
            .select(*ROW_KEY, "digest")
            .distinct()
        )
        prior_contents = [
            _contents(prior.documents, bucket)
            for prior, bucket in zip(prior_snapshots, buckets)
        ]

        row_key = struct(*ROW_KEY)
        members = null_safe_join(
            df,
            _find_anchors(_contents(batch, candidates), prior_contents),
            ROW_KEY,
            "left",
        ).select(
            *df.columns,
            coalesce("first.anchor", row_key).alias("anchor"),
            (
                isnull("first")
                | (col("first.is_own") & (col("first.anchor") == row_key))
            ).alias("is_new"),
        )
        members.write.parquet(f"{folder}/members")

    n_shards = max(get_shuffle_partitions(spark), math.ceil(n_rows / slice_rows(spark)))
    new_digests = (
        spark.read.schema(_MEMBERS_SCHEMA)
        .parquet(f"{folder}/members")
        .filter("is_new")
        .select("digest")
        .distinct()
    )
    keys = _with_shard(new_digests, n_shards).select("shard", "key")
    keys.groupBy("shard").applyInArrow(_build_filter, _FILTERS_SCHEMA).write.parquet(
        f"{folder}/filters"
    )
    write_note(spark, f"{folder}/snapshot.json", {"n_shards": n_shards})
    return Snapshot.open(batch, folder)


def resolve_duplicates(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every document in the snapshots.

    Each duplicate group keeps the row with the most code points, breaking ties by smallest id, nulls last. Null,
    empty and blank texts form one group. Identical rows are counted individually, and at most one of them is kept.
    """
    parts = (
        snapshot.members.withColumn("snapshot", lit(index))
        for index, snapshot in enumerate(snapshots)
    )
    members = reduce(DataFrame.union, parts)
    sort_key = struct(-col("n_chars"), isnull("doc_id"), *ROW_KEY, "snapshot", "row_no")
    groups = (
        members.groupBy("anchor")
        .agg(F.min(sort_key).alias("best"), count("*").alias("size"))
        .filter("size > 1")
    )
    is_unique = isnull("best")
    return null_safe_join(members, groups, ["anchor"], "left").select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("best.doc_id")).alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (is_unique | (sort_key == col("best"))).alias("kept"),
        "digest",
    )


def find_exact_duplicates(batches: Sequence[DataFrame]) -> DataFrame:
    """Ingest the batches in order and return the result of :func:`resolve_duplicates`."""
    snapshots: list[Snapshot] = []
    for batch in batches:
        snapshots.append(ingest_batch(batch, snapshots))
    return resolve_duplicates(snapshots)


def _normalised_content() -> Column:
    """Return the text as bytes without ASCII whitespace. Six literal replacements are much faster than one regex."""
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    ).cast("binary")


def _contents(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Join the normalised document content onto the materialised table ``row_keys``."""
    texts = null_safe_join(
        documents.select(*row_key_columns(), "text"),
        broadcast_if_small(row_keys),
        ROW_KEY,
    )
    return texts.select(*row_keys.columns, _normalised_content().alias("content"))


def _find_anchors(
    candidates: DataFrame, prior_contents: Sequence[DataFrame]
) -> DataFrame:
    """Find the ``first`` document with the same content as each candidate, preferring those in prior snapshots."""
    candidates = stored(candidates)
    prior_dfs = (bucket.withColumn("is_own", lit(False)) for bucket in prior_contents)
    occurrences = reduce(
        DataFrame.union, prior_dfs, candidates.withColumn("is_own", lit(True))
    )
    first_occurrence = F.min(struct("is_own", struct(*ROW_KEY).alias("anchor"))).alias(
        "first"
    )
    anchors = occurrences.groupBy("digest", "content").agg(first_occurrence)
    return (
        null_safe_join(candidates, anchors, ["digest", "content"])
        .select(*ROW_KEY, "first")
        .distinct()
    )


def _with_shard(digests: DataFrame, n_shards: int) -> DataFrame:
    keyed = digests.withColumn("key", xxhash64("digest"))
    return keyed.withColumn("shard", pmod("key", lit(n_shards)))


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse = FuseFilter.build(shard["key"].to_numpy().view(np.uint64))
    filter_columns = {
        "seed": [fuse.seed],
        "segment_length": [fuse.segment_length],
        "cells": [fuse.cells.tobytes()],
    }
    return pa.table({"shard": shard["shard"][:1], **filter_columns})
