"""Skew-aware joins and windows that stay parallel when one key holds a large share of the rows.

A shared account or a bot session can dominate a table. One small sample identifies the hot keys and their
range boundaries. The sample only affects partitioning: every row is processed, and the results are the same
for any sample. Without hot keys, the operations fall back to standard joins and windows.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from churnspan.functions.numeric import with_searchsorted_index
from churnspan.sources.storage import materialize
from churnspan.sources.tables import collect_bounded

SLICE_ROWS_SETTING = "spark.churnspan.sliceRows"
DEFAULT_SLICE_ROWS = 200_000
MAX_SLICES = 8192
MAX_BUCKETS = 1 << 17
_SAMPLED_PER_SLICE = 32
_SLICE = "_slice"
# Target number of rows sorted per task after the rows are exploded.
_SORTED_ROWS = 1_000_000


def slice_rows(spark: SparkSession) -> int:
    """Return the per-key row count above which a key is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SlicedWindow:
    """``PARTITION BY keys ORDER BY order``, with hot keys range-partitioned into contiguous slices.

    Each slice is sorted independently. Values from other slices come from a summary with one row per hot-key
    slice, which is small enough to broadcast because the number of boundaries is capped. The window and the
    summary read the same materialized input, so the upstream plan is computed once.
    ``within`` names additional low-cardinality partition columns.

    Rows with equal keys and ordering values cannot be split. ``is_heavy_tie`` matches large groups of such rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_cuts: int = 0
    cuts: Column | None = None
    is_heavy: Column | None = None
    is_heavy_tie: Column | None = None

    @property
    def is_sliced(self) -> bool:
        return self.n_cuts > 0

    def lead(
        self, df: DataFrame, columns: Mapping[str, str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Add the next row's values. ``columns`` maps each output column to its source column."""
        return self._neighbour(df, columns, within, F.lead, min_by)

    def lag(
        self, df: DataFrame, columns: Mapping[str, str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Add the previous row's values. ``columns`` maps each output column to its source column."""
        return self._neighbour(df, columns, within, F.lag, max_by)

    def sums_before(self, df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Add each expression's running sum, excluding the current row. A group's first row gets 0."""

        def prefix_sum(expr: Column | str, window: WindowSpec) -> Column:
            return coalesce(
                F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, -1)),
                lit(0),
            )

        df = self.stored(df)
        local_sums = df.withColumns(
            {name: prefix_sum(expr, self._inside()) for name, expr in exprs.items()}
        )
        if not self.is_sliced:
            return local_sums
        slice_totals = self._per_slice(df).agg(
            *(F.sum(expr).alias(name) for name, expr in exprs.items())
        )
        offsets = struct(
            *(prefix_sum(name, self._across()).alias(name) for name in exprs)
        )
        return (
            self._attach(local_sums, slice_totals, offsets)
            .withColumns(
                {
                    name: F.expr(f"{name} + coalesce(_carried.{name}, 0)")
                    for name in exprs
                }
            )
            .drop(_SLICE, "_carried")
        )

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based bigint row number within each group."""
        return self.sums_before(df, {name: lit(1)}).withColumn(name, col(name) + 1)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index as ``_slice`` if the window is sliced."""
        if not self.is_sliced or _SLICE in df.columns:
            return df
        sort_key = when(self.is_heavy, struct(*self.keys, *self.order))
        return with_searchsorted_index(df, _SLICE, self.cuts, self.n_cuts, sort_key)

    def stored(self, df: DataFrame) -> DataFrame:
        """Assign slices and materialize the result for reuse. No-op if unsliced or already assigned."""
        return (
            materialize(self.assign(df))
            if self.is_sliced and _SLICE not in df.columns
            else df
        )

    def distribute(self, df: DataFrame, n_exploded_rows: int) -> DataFrame:
        """Repartition by key and slice up front, so the window needs no further shuffle after an explode.

        Spark would size the tasks by shuffle bytes. Size them for up to ``n_exploded_rows`` rows in total instead.
        """
        n_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_exploded_rows / _SORTED_ROWS),
        )
        return self.stored(df).repartition(n_partitions, *self._partition_columns())

    def _neighbour(
        self,
        df: DataFrame,
        columns: Mapping[str, str],
        within: Sequence[str],
        shift_fn: Callable,
        edge_agg: Callable,
    ) -> DataFrame:
        slice_window = self._inside(within)
        if not self.is_sliced:
            return df.withColumns(
                {
                    name: shift_fn(source).over(slice_window)
                    for name, source in columns.items()
                }
            )
        values = struct(*(col(source).alias(name) for name, source in columns.items()))
        df = self.stored(df)
        shifted = df.withColumn("_near", shift_fn(values).over(slice_window))
        slice_edges = self._per_slice(df, within).agg(
            edge_agg(values, struct(*self.order)).alias("_edge")
        )
        return (
            self._attach(
                shifted,
                slice_edges,
                shift_fn("_edge").over(self._across(within)),
                within,
            )
            .withColumns(
                {name: coalesce("_near", "_carried")[name] for name in columns}
            )
            .drop(_SLICE, "_near", "_carried")
        )

    def _partition_columns(self, within: Sequence[str] = ()) -> list[str]:
        return [*self.keys, *within, *([_SLICE] if self.is_sliced else [])]

    def _inside(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self._partition_columns(within)).orderBy(*self.order)

    def _across(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self.keys, *within).orderBy(_SLICE)

    def _per_slice(self, df: DataFrame, within: Sequence[str] = ()) -> GroupedData:
        return df.filter(self.is_heavy).groupBy(*self._partition_columns(within))

    def _attach(
        self,
        df: DataFrame,
        summary: DataFrame,
        carry_expr: Column,
        within: Sequence[str] = (),
    ) -> DataFrame:
        # Joining on a struct makes the join null-safe.
        join_key = struct(*self._partition_columns(within)).alias("_place")
        summary = summary.select(join_key, carry_expr.alias("_carried"))
        return (
            df.select("*", join_key)
            .join(broadcast(summary), "_place", "left")
            .drop("_place")
        )


@dataclass(frozen=True)
class SkewProfile:
    """A bounded sample of a table with ``n_rows`` rows, in which ``step`` sampled rows represent one slice.

    Small tables are not sampled. A profile can be reused for DataFrames filtered or aggregated from its table,
    as long as the columns keep their names and types.
    """

    sample: DataFrame | None = None
    step: int = _SAMPLED_PER_SLICE
    n_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "SkewProfile":
        n_rows = df.count()
        slice_size = max(slice_rows(df.sparkSession), n_rows // MAX_SLICES)
        if n_rows <= 2 * slice_size:
            return cls(n_rows=n_rows)
        step = min(slice_size, _SAMPLED_PER_SLICE)
        return cls(
            materialize(
                df.select(*columns).sample(step / slice_size, seed=0).hint("rebalance")
            ),
            step,
            n_rows,
        )

    def renamed(self, old: str, new: str) -> "SkewProfile":
        return (
            self
            if self.sample is None
            else replace(self, sample=self.sample.withColumnRenamed(old, new))
        )

    def window(self, keys: Sequence[str], order: Sequence[str]) -> SlicedWindow:
        """Build an ascending window that splits hot keys at every ``step``-th sampled row."""
        base_window = SlicedWindow(tuple(keys), tuple(order))
        if self.sample is None:
            return base_window
        sort_cols = [*keys, *order]
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        boundary_rows = self.sample.withColumn("_place", row_number).filter(
            f"_place % {self.step} = 0"
        )
        bounds_df = boundary_rows.select(
            F.expr(_key_hash_sql(keys)),
            F.expr(_key_hash_sql(sort_cols)),
            struct(*sort_cols),
        )
        hot_key_hashes, bound_hashes, bounds = collect_bounded(
            bounds_df, 2 * MAX_SLICES, "cuts through heavy keys"
        ).columns
        if not len(bounds):
            return base_window
        # A scalar subquery keeps the boundaries out of the plan text; a literal would be repeated per search step.
        bounds_table = pa.table(
            {
                "cuts": pa.ListArray.from_arrays(
                    [0, len(bounds)], bounds.combine_chunks()
                )
            }
        )
        tie_hashes = [
            bound_hash
            for bound_hash, count in Counter(bound_hashes.to_pylist()).items()
            if count > 1
        ]
        return replace(
            base_window,
            n_cuts=len(bounds),
            cuts=self.sample.sparkSession.createDataFrame(bounds_table)
            .select(sort_array("cuts"))
            .scalar(),
            is_heavy=_key_hash_in(keys, hot_key_hashes.to_pylist()),
            is_heavy_tie=_key_hash_in(sort_cols, tie_hashes) if tie_hashes else None,
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup table with one row per key, salting hot keys and replicating their lookup rows."""
        if self.sample is None:
            return facts.join(lookup, key, how)
        counts = (
            self.sample.dropna(subset=key)
            .groupBy(key)
            .count()
            .filter(f"count >= {self.step}")
        )
        hot_keys = collect_bounded(
            counts.selectExpr(f"{_key_hash_sql([key])} AS digest", "count"),
            2 * MAX_SLICES,
            "heavy keys",
        )
        if not hot_keys.num_rows:
            return facts.join(lookup, key, how)
        max_salts = max(hot_keys["count"].to_pylist()) // self.step + 1
        n_salts = when(
            _key_hash_in([key], hot_keys["digest"].to_pylist()), max_salts
        ).otherwise(1)
        # Salting by input partition also spreads exact duplicates, which a row hash cannot do.
        salted = facts.withColumn("_salt", spark_partition_id() % n_salts)
        replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [key, "_salt"], how).drop("_salt")


class KeySet:
    """The distinct values of a key column, used to filter large tables with a semi join.

    Small sets are broadcast to avoid shuffling the table. Large sets use a join that salts hot keys.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self._values = materialize(df.select(key).distinct())
        self._is_small = self._values.count() <= slice_rows(df.sparkSession)

    @classmethod
    def of(cls, key: str, *dfs: DataFrame) -> "KeySet":
        return cls(reduce(DataFrame.union, (df.select(key) for df in dfs)), key)

    def buckets(self, n_buckets: int) -> set[int]:
        """Return the keys' hash buckets. ``n_buckets`` must be a power of two up to ``MAX_BUCKETS``."""
        return {bucket % n_buckets for bucket in self._finest_buckets}

    @cached_property
    def _finest_buckets(self) -> list[int]:
        return (
            self._values.select(hash_bucket(self.key, MAX_BUCKETS))
            .distinct()
            .toArrow()[0]
            .to_pylist()
        )

    def inside(self, df: DataFrame) -> DataFrame:
        if self._is_small:
            return df.join(broadcast(self._values), self.key, "left_semi").select(
                *df.columns
            )
        return (
            SkewProfile.of(df, self.key)
            .join(df, self._values, self.key, "left_semi")
            .select(*df.columns)
        )


def hash_bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def with_row_number(
    df: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per group in ascending ``order``, using a skew-aware window."""
    return SkewProfile.of(df, *keys, *order).window(keys, order).row_number(df, name)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Large repeat counts are first split into chunks and distributed across tasks.
    """
    spark = df.sparkSession
    chunk_size = slice_rows(spark)
    return (
        df.withColumn(
            "_first", F.expr(f"explode(sequence(1L, {count_col}, {chunk_size}))")
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "_first", *df.columns
        )
        .withColumn(
            index_col,
            F.expr(
                f"explode(sequence(_first, least(_first + {chunk_size - 1}, {count_col})))"
            ),
        )
        .drop("_first")
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` shuffles all of a key's duplicates to one task. Run this first to remove most of them.
    """

    def deduplicate(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate, df.schema)


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes a key of any type, including null. A collision only treats a normal key as hot."""
    return f"xxhash64({', '.join([*keys, '0'])})"


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return F.expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in sorted(set(hashes)))})"
    )
