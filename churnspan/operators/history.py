"""Tables that are appended to in batches and optimized for lookups of a few customers or sessions.

Recent batches are compacted into *runs*: Parquet directories partitioned by hash bucket of the lookup key, with
enough buckets to keep each one small. Lookups read only the matching partitions, so their cost scales with the number
of keys rather than the table size. Compaction is size-tiered: a new run merges earlier runs of similar size, which
keeps both the run count and write amplification low.

A large batch has keys in every bucket. During consecutive large batches, as in a backfill, compaction is therefore
deferred until a small batch arrives or ``COMPACT_EVERY`` batches have accumulated.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from churnspan.operators.skew import MAX_BUCKETS, KeySet, hash_bucket, slice_rows
from churnspan.schemas import BOOLEAN, INT, schema
from churnspan.sources.versioned import BatchFolder

COMPACT_EVERY = 16


class HistoryTable:
    """An append-only table that supports lookups by the ``key`` column."""

    def __init__(self, spark: SparkSession, path: str, columns: StructType, key: str):
        self._key = key
        self.changes = BatchFolder(spark, f"{path}/changes", columns)
        self._runs = BatchFolder(spark, f"{path}/runs", schema(columns, bucket=INT))

    def start_with(self, df: DataFrame) -> None:
        """Write the initial load as batch 0. It never counts as the start of a backfill, regardless of size."""
        self.append(0, df, {"is_start": True})

    def append(self, batch: int, df: DataFrame, metadata: dict | None = None) -> None:
        """Append a batch, unless it or a later batch has already been written.

        Data needed to read the table as it was before this batch is retained. Older versions are released.
        """
        if next(self.changes.batches(after=batch), None) is not None:
            return
        self.changes.write(batch, df, metadata)
        if retained_runs := [run_id for run_id, _ in self._live_runs(before=batch)]:
            self._runs.release(before=batch, keep=retained_runs)
            self.changes.release(before=retained_runs[0])
        if next(self._runs.batches(), -1) < batch:
            self._compact_if_due(batch)

    def read(
        self, before: int | None = None, among: Sequence[KeySet] = ()
    ) -> DataFrame:
        """Read the rows matching every key set in ``among``, optionally as they were prior to batch ``before``."""
        return reduce(DataFrame.union, self._parts(before, among)).drop("batch")

    def _fold(self, parts: list[DataFrame], is_whole: bool) -> DataFrame:
        """Merge ``parts`` into the contents of one run. ``is_whole`` indicates that no older part exists."""
        return reduce(DataFrame.union, parts)

    def _live_runs(self, before: int | None) -> Iterator[tuple[int, dict]]:
        """Yield the runs not superseded by compaction, newest first. A run's ID is that of its last batch."""
        run_id = next(self._runs.batches(before=before), -1)
        while run_id >= 0:
            yield run_id, (metadata := self._runs.note(run_id))
            run_id = metadata["after"]

    def _parts(
        self, before: int | None, among: Sequence[KeySet] = ()
    ) -> list[DataFrame]:
        """Read the live runs followed by the uncompacted batches, oldest first."""
        runs = list(self._live_runs(before))
        pending_batches = list(self.changes.batches(runs[0][0] if runs else -1, before))
        lookup_keys = next((keys for keys in among if keys.key == self._key), None)
        parts = [
            (
                self._runs.read_partitions(
                    run_id, "bucket", lookup_keys.buckets(metadata["buckets"])
                )
                if lookup_keys and metadata["buckets"] > 1
                else self._runs.read([run_id])
            )
            for run_id, metadata in reversed(runs)
        ]
        if not parts:
            parts, pending_batches = [
                self.changes.read(pending_batches[-1:])
            ], pending_batches[:-1]
        if pending_batches:
            parts.append(self.changes.read(pending_batches))
        return [
            reduce(lambda df, keys: keys.inside(df), among, part).drop("bucket")
            for part in parts
        ]

    def _compact_if_due(self, batch: int) -> None:
        runs = list(self._live_runs(batch + 1))
        rows_per_bucket = slice_rows(self.changes.spark)
        pending_batches = list(
            self.changes.batches(runs[0][0] if runs else -1, batch + 1)
        )
        n_rows = sum(
            self.changes.note(batch_id)["rows"] for batch_id in pending_batches
        )
        recent_metadata = self.changes.note(batch), self.changes.note_before(batch)
        is_backfill = all(
            metadata.get("rows", 0) > 2 * rows_per_bucket
            and not metadata.get("is_start")
            for metadata in recent_metadata
        )
        if len(pending_batches) < COMPACT_EVERY and (
            is_backfill or n_rows <= 2 * rows_per_bucket
        ):
            return
        parts = [
            self.changes.read([batch_id]) for batch_id in reversed(pending_batches)
        ]
        while runs and runs[0][1]["rows"] <= 2 * n_rows:
            run_id, metadata = runs.pop(0)
            n_rows += metadata["rows"]
            parts.insert(0, self._runs.read([run_id]).drop("bucket"))
        n_buckets = min(1 << (n_rows // rows_per_bucket).bit_length(), MAX_BUCKETS)
        bucketed = self._fold(parts, not runs).withColumn(
            "bucket", hash_bucket(self._key, n_buckets)
        )
        metadata = {"after": runs[0][0] if runs else -1, "buckets": n_buckets}
        self._runs.write(
            batch, bucketed.hint("rebalance", "bucket"), metadata, ["bucket"]
        )


class KeyedTable(HistoryTable):
    """A merge-on-read table with one current row per key. Each batch stores only its upserts and deletes.

    The first column in ``keys`` is the lookup key.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema(columns, withdrawn=BOOLEAN), keys[0])
        self.columns = columns.names
        self.keys = list(keys)
        self._values = [name for name in self.columns if name not in keys]

    def read(
        self, before: int | None = None, among: Sequence[KeySet] = ()
    ) -> DataFrame:
        return self._fold(self._parts(before, among), is_whole=True).select(
            *self.columns
        )

    def upsert(self, batch: int, df: DataFrame, metadata: dict | None = None) -> None:
        """Insert or replace rows by key, without reading the table."""
        self.append(batch, df.withColumn("withdrawn", lit(False)), metadata)

    def reconcile(
        self,
        batch: int,
        df: DataFrame,
        among: Sequence[KeySet] = (),
        metadata: dict | None = None,
    ) -> None:
        """Insert, update and delete so that the rows selected by the key sets in ``among`` match ``df``."""
        if next(self.changes.batches(before=batch), None) is None or self.changes.has(
            batch
        ):
            self.upsert(batch, df, metadata)
            return
        source_df = df.select(*self.keys, struct(*self._values).alias("fresh"))
        target_df = self.read(batch, among).select(
            *self.keys, struct(*self._values).alias("stored")
        )
        changes_df = source_df.join(target_df, self.keys, "full").filter(
            "fresh IS DISTINCT FROM stored"
        )
        self.append(
            batch,
            changes_df.selectExpr(*self.keys, "fresh.*", "fresh IS NULL AS withdrawn"),
            metadata,
        )

    def _fold(self, parts: list[DataFrame], is_whole: bool) -> DataFrame:
        """Merge the newer parts into the oldest by key. The oldest is not shuffled as long as the others are small."""
        df, *deltas = parts
        if deltas:
            changes_df = reduce(DataFrame.unionByName, deltas)
            latest_values = (
                max_by(name, "batch").alias(name)
                for name in changes_df.columns
                if name not in self.keys
            )
            df = df.join(changes_df, self.keys, "left_anti").unionByName(
                changes_df.groupBy(*self.keys).agg(*latest_values)
            )
        return df.filter("NOT withdrawn") if is_whole else df
