"""Distributed array aggregation for iterative models that make many passes over the same customers.

Rows are packed once into blocks of NumPy arrays. Each pass maps the blocks to partial sums whose size is independent
of the row count, and Spark combines them with a tree aggregation. Blocks are stored in an RDD because a fit can take
a thousand passes, none of which benefits from query planning.
"""

import gc
import itertools
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession

from churnspan.operators.skew import slice_rows

BLOCK_ROWS = 65_536

# Maximum count and bytes of partial sums sent to one task or the driver. Two are allowed even above the byte limit.
_FAN_IN = 48
_RECEIVED_BYTES = 128 << 20
# Partial sums up to this total size are collected directly, as an extra aggregation stage is not worth the cost.
_FETCHED_BYTES = 2 << 20

# Shard sizes, as multiples of slice_rows.
_SMALLEST_SHARD = 0.08
_AMPLE_SHARD = 0.16
_LARGEST_SHARD = 50

# The Python object count at which worker garbage collection gets slow, and the limit on frozen objects.
_MANY_OBJECTS, _MOST_FROZEN = 20_000, 500_000

Sums = dict[Hashable, np.ndarray]
Finalisers = Mapping[int, Callable[[list[np.ndarray]], Any]]


def alias_by_position(columns: Iterable[Column]) -> list[Column]:
    """Alias columns with the positional names that ``table_to_matrix`` expects."""
    return [column.alias(f"_x{position}") for position, column in enumerate(columns)]


def table_to_matrix(table: pa.Table, n_columns: int) -> np.ndarray:
    """Convert the columns named by ``alias_by_position`` to a matrix with one row per column. Nulls become NaN."""
    columns = [table[f"_x{position}"].to_numpy() for position in range(n_columns)]
    return np.array(columns, dtype=float).reshape(n_columns, table.num_rows)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables large enough to amortise NumPy's per-call overhead."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def choose_shard_count(spark: SparkSession, n_rows: int, n_models: int = 1) -> int:
    """Choose the number of shards to split the rows into.

    Each shard of each model produces its own partial sums, so very small inputs are parallelised across models first.
    Larger inputs are sharded across all cores, and beyond that only to limit the size of a cached shard.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_slices = n_rows / slice_rows(spark)
    idle_core_shards = min(n_cores // n_models, math.ceil(n_slices / _SMALLEST_SHARD))
    return max(
        1,
        idle_core_shards,
        min(n_cores, math.ceil(n_slices / _AMPLE_SHARD)),
        math.ceil(n_slices / _LARGEST_SHARD),
    )


def pack_partitions(
    df: DataFrame, to_blocks: Callable[[pa.Table], Iterable[Any]]
) -> RDD:
    """Pack each partition's rows into blocks."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in itertools.chain.from_iterable(
            map(to_blocks, coalesce_batches(batches))
        ):
            yield pa.record_batch(
                {"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]}
            )

    return df.mapInArrow(pack_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def sum_blocks(
    blocks: RDD, aggregate_block: Callable[[Any], Sums], n_bytes: int
) -> Sums:
    """Sum ``aggregate_block(block)`` by key. ``n_bytes``, the size of one partition's sums, sets the tree depth.

    Unless the sums are small, the final merge also runs in a task, so the driver always collects a single total.
    """
    partials = _partition_sums(blocks, aggregate_block)
    n_partitions = blocks.getNumPartitions()
    n_shuffles = tree_depth(n_partitions, n_bytes)
    if n_partitions == 1 or n_partitions * n_bytes <= _FETCHED_BYTES:
        n_shuffles -= 1
    for _ in range(n_shuffles):
        partials = _merge_partition_sums(partials, _fan_in(n_bytes))
    return partials.reduce(_add_sums)


class IterativeAggregator:
    """A multi-pass aggregator that keeps totals on the executors and collects only the finalised results.

    Sums are shuffled by their integer keys to ``n_tasks`` tasks. Each pass rereads the shuffle output of the
    earlier passes, until the aggregator is closed.
    """

    def __init__(self, n_tasks: int):
        self._n_tasks, self._n_passes = n_tasks, 0
        self._shuffled: RDD | None = None

    def run(
        self,
        blocks: RDD,
        aggregate_block: Callable[[Any], Sums],
        finalisers: Finalisers,
    ) -> dict[int, Any]:
        """Run one more pass, then apply each function in ``finalisers`` to its key's per-pass totals, in pass order."""
        current_pass = self._n_passes

        def finalise_partition(
            records: Iterable[tuple[int, tuple[int, np.ndarray]]],
        ) -> Iterator[tuple[int, Any]]:
            totals: dict[int, Sums] = {}
            for key, (pass_no, sums) in records:
                if key in finalisers:
                    totals[key] = _add_sums(totals.get(key, {}), {pass_no: sums})
            return (
                (
                    key,
                    finalisers[key]([by_pass[pass_no] for pass_no in sorted(by_pass)]),
                )
                for key, by_pass in totals.items()
            )

        partials = _partition_sums(blocks, aggregate_block)
        while (n_partitions := partials.getNumPartitions()) > _FAN_IN:
            grouped = partials.mapPartitionsWithIndex(
                lambda index, records: ((index // _FAN_IN, sums) for sums in records)
            )
            partials = grouped.reduceByKey(
                _add_sums, math.ceil(n_partitions / _FAN_IN), int
            ).values()
        keyed = partials.flatMap(
            lambda partial: (
                (key, (current_pass, sums)) for key, sums in partial.items()
            )
        )
        shuffled = keyed.partitionBy(self._n_tasks, int)
        # A union of co-partitioned RDDs preserves the partitioning, so each key stays in one partition.
        self._shuffled = (
            shuffled if self._shuffled is None else self._shuffled.union(shuffled)
        )
        self._n_passes += 1
        return self._shuffled.mapPartitions(finalise_partition).collectAsMap()

    def close(self) -> None:
        if self._shuffled is not None:
            self._shuffled.cleanShuffleDependencies()


def aggregate_within_partitions(
    blocks: RDD, aggregate_block: Callable[[Any], Sums], finalisers: Finalisers
) -> dict[int, Any]:
    """Aggregate like the first ``IterativeAggregator`` pass, without a shuffle. Each key must be in one partition."""
    totals = _partition_sums(blocks, aggregate_block)
    return totals.flatMap(
        lambda by_key: ((key, finalisers[key]([sums])) for key, sums in by_key.items())
    ).collectAsMap()


def tree_depth(n_partitions: int, n_bytes: int) -> int:
    return next(
        depth
        for depth in itertools.count(1)
        if _fan_in(n_bytes) ** depth >= n_partitions
    )


def _fan_in(n_bytes: int) -> int:
    return min(max(_RECEIVED_BYTES // max(n_bytes, 1), 2), _FAN_IN)


def _merge_partition_sums(parts: RDD, fan_in: int) -> RDD:
    """Merge the sums of every ``fan_in`` adjacent partitions in order, so floating-point rounding is deterministic."""

    def merge_in_order(records: Iterable[tuple[int, Sums]]) -> Iterator[Sums]:
        by_partition = dict(records)
        yield reduce(_add_sums, map(by_partition.pop, sorted(by_partition)), {})

    keyed = parts.mapPartitionsWithIndex(
        lambda index, records: ((index, sums) for sums in records)
    )
    n_output_partitions = math.ceil(parts.getNumPartitions() / fan_in)
    return keyed.partitionBy(
        n_output_partitions, lambda index: index // fan_in
    ).mapPartitions(merge_in_order)


def _partition_sums(blocks: RDD, aggregate_block: Callable[[Any], Sums]) -> RDD:
    def sum_partition(partition: Iterable[Any]) -> Iterator[Sums]:
        _freeze_modules()
        yield reduce(_add_sums, map(aggregate_block, partition), {})

    return blocks.mapPartitions(sum_partition)


def _freeze_modules() -> None:
    """Exclude a worker's loaded modules from post-task garbage collection, which can take longer than a pass."""
    if len(gc.get_objects()) > _MANY_OBJECTS and gc.get_freeze_count() < _MOST_FROZEN:
        gc.collect()
        gc.freeze()


def _add_sums(totals: Sums, more: Sums) -> Sums:
    return totals | {
        key: totals[key] + sums if key in totals else sums for key, sums in more.items()
    }
