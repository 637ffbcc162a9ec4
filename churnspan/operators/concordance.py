"""Harrell's concordance index (C-index), computed exactly without materializing pairs.

Two customers are comparable if one churned and the other either had a longer tenure or was censored at the
same tenure. The pair is concordant if the churner had the higher risk.

Customers are pre-aggregated into (risk, tenure, outcome) cells to avoid skew from frequent risk scores.
The cells are then range-partitioned and sorted by risk. Each task counts the pairs within its partition and
keeps only a tally of customers per tenure, which is enough to derive the cross-partition pair counts.
"""

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    lit,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DecimalType

from churnspan.functions.resampling import draw_poisson
from churnspan.operators.skew import KeySet
from churnspan.schemas import BIGINT, CHURNED, TENURE, schema
from churnspan.sources.storage import materialize
from churnspan.sources.tables import create_small_df

_RANGES_PER_MERGE = 128
_COUNTS = ("n_rows", "concordant", "tied", "unresolved", "comparable")

# Pair counts can overflow a bigint beyond about four billion customers.
_COUNT = DecimalType(30, 0)
_AS_BIGINT = "coalesce(try_cast({0} AS bigint), raise_error('Too many {0} pairs for a bigint')) AS {0}"
_SETTLED = "double(concordant) + double(tied) / 2"


def concordance(
    customers: DataFrame,
    risk: str,
    by: Sequence[str] = (),
    always: Sequence[tuple] = (),
) -> DataFrame:
    """Compute ``n_rows``, the ``concordant``, ``tied`` and ``comparable`` pair counts, and ``c_index`` per group.

    Groups listed in ``always`` get a row even if empty. ``c_index`` supports any number of customers.
    A pair count that overflows a bigint raises an error only if the caller selects that column.
    """
    counts = _pair_counts(_cells(customers, risk, by), by, always)
    bigint_casts = (_AS_BIGINT.format(name) for name in _COUNTS if name != "unresolved")
    return counts.selectExpr(
        *by, *bigint_casts, f"try_divide({_SETTLED}, comparable) AS c_index"
    )


def concordance_bounds(
    customers: DataFrame,
    risk: str,
    by: Sequence[str] = (),
    always: Sequence[tuple] = (),
    max_width: float = 0.01,
) -> DataFrame:
    """Compute ``comparable`` and guaranteed C-index bounds at most ``max_width`` apart, per group.

    Risks are binned into a few hundred quantile buckets, so the sort does not grow with the customer count.
    Only pairs in the same bucket are unresolved. Groups with too many of those fall back to an exact count.
    """
    n_bins = math.ceil(4 / max_width)
    # Add zero to normalize -0.0 to 0.0; otherwise they would fall into different buckets.
    customers = customers.withColumn(risk, col(risk) + 0.0)
    quantiles = np.unique(
        customers.approxQuantile(
            risk, [k / n_bins for k in range(n_bins + 1)], 0.1 / n_bins
        )
    )
    # Each quantile gets its own single-value bucket, where pairs are known to be ties.
    edges = np.unique(
        [-np.inf, 0.0, *quantiles, *np.nextafter(quantiles, np.inf), np.inf]
    )
    exact_buckets = ", ".join(
        str(bucket) for bucket in [-1, *np.searchsorted(edges, quantiles)]
    )
    bucketed = Bucketizer(
        splits=edges.tolist(), inputCol=risk, outputCol="bucket"
    ).transform(customers)
    approx_counts = materialize(
        _pair_counts(
            _cells(bucketed, "bucket", by, f"bucket IN ({exact_buckets})"), by, always
        )
    )
    too_wide = col("unresolved") > 0.999 * max_width * col("comparable")
    counts = approx_counts.filter(~too_wide)
    if not approx_counts.filter(too_wide).isEmpty():
        group_key = to_json(struct(*by))
        fallback_keys = KeySet(
            approx_counts.filter(too_wide).withColumn("group", group_key), "group"
        )
        fallback_customers = (
            fallback_keys.inside(customers.withColumn("group", group_key))
            if by
            else customers
        )
        counts = counts.unionByName(
            _pair_counts(_cells(fallback_customers, risk, by), by)
        )
    return counts.selectExpr(
        *by,
        _AS_BIGINT.format("comparable"),
        f"try_divide({_SETTLED} + double(unresolved) / 2, comparable) AS c_index",
        f"try_divide({_SETTLED}, comparable) AS c_lower",
        f"try_divide({_SETTLED} + unresolved, comparable) AS c_upper",
    )


def bootstrap_concordance(
    customers: DataFrame,
    risk: str,
    replicates: int = 200,
    seed: int = 42,
    alpha: float = 0.05,
) -> DataFrame:
    """Return exactly one row with the C-index, its bootstrap standard error and its percentile interval.

    Uses a Poisson bootstrap: each customer is sampled Poisson(1) times per replicate. Resampling only
    changes the cell weights, so all replicates share one sort.
    """

    def sample_weights(cells: pa.RecordBatch) -> np.ndarray:
        sizes = cells["n"].to_numpy()
        return np.column_stack(
            [sizes, draw_poisson(sizes, cells["draw"].to_numpy(), replicates)]
        )

    cells = _cells(customers, risk, ()).withColumn(
        "draw", xxhash64(lit(seed), "risk", "day", "censored")
    )
    samples = _pair_counts(
        cells, (), weigh=sample_weights, weightings=replicates + 1
    ).selectExpr("weighting", f"try_divide({_SETTLED}, comparable) AS c")
    return samples.selectExpr(
        f"{replicates:d} AS replicates",
        "max(c) FILTER (WHERE weighting = 0) AS c_index",
        "stddev_samp(c) FILTER (WHERE weighting > 0) AS std_error",
        f"percentile(c, {alpha / 2}D) FILTER (WHERE weighting > 0) AS c_lower",
        f"percentile(c, {1 - alpha / 2}D) FILTER (WHERE weighting > 0) AS c_upper",
    )


@dataclass
class _Tally:
    """Partial aggregate for one risk range. The last axis of each count array indexes the weightings.

    ``customers[d, 0]`` and ``customers[d, 1]`` count the customers who churned and were censored on
    ``days[d]``, so flattening the first two axes gives ascending survival order. ``pairs`` holds the
    concordant, tied and unresolved pair counts as arbitrary-precision integers.
    """

    days: np.ndarray
    customers: np.ndarray
    pairs: np.ndarray

    @classmethod
    def empty(cls, weightings: int) -> "_Tally":
        return cls(
            *(
                np.zeros(shape, np.int64)
                for shape in (0, (0, 2, weightings), (3, weightings))
            )
        )

    def below(self, other: "_Tally") -> "_Tally":
        """Merge this tally with ``other``, which must cover a higher risk range."""
        days = np.union1d(self.days, other.days)
        low = self._spread_over(days)
        high = other._spread_over(days)
        pairs = self.pairs.astype(object) + other.pairs
        pairs[0] += _count_comparable_pairs(high, low)
        return _Tally(days, low + high, pairs)

    def counts(self) -> list[list[int]]:
        counts = [
            self.customers.sum(axis=(0, 1)),
            *self.pairs,
            _count_comparable_pairs(self.customers, self.customers),
        ]
        return [count.tolist() for count in counts]

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.days, self.customers, self.pairs))

    def _spread_over(self, days: np.ndarray) -> np.ndarray:
        reindexed = np.zeros((len(days), *self.customers.shape[1:]), np.int64)
        reindexed[np.searchsorted(days, self.days)] = self.customers
        return reindexed


def _cells(
    customers: DataFrame, risk: str, by: Sequence[str], is_exact: str = "true"
) -> DataFrame:
    """Count customers per cell. Where ``is_exact`` is false, the risk is a range, so equal values are not ties."""
    cell_keys = customers.selectExpr(
        *by,
        f"double({risk}) AS risk",
        f"{is_exact} AS is_exact",
        f"{TENURE} AS day",
        f"1 - {CHURNED} AS censored",
    )
    return cell_keys.groupBy(*cell_keys.columns).agg(F.count("*").alias("n"))


def _pair_counts(
    cells: DataFrame,
    by: Sequence[str],
    always: Sequence[tuple] = (),
    weigh: Callable[[pa.RecordBatch], np.ndarray] = lambda cells: cells["n"].to_numpy()[
        :, None
    ],
    weightings: int = 1,
) -> DataFrame:
    """Compute the ``_COUNTS`` columns per group, and per ``weighting`` if there are several."""
    spark = cells.sparkSession
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tally_schema = schema(
        cells.select(*by).schema, range_no=BIGINT, tally=BinaryType()
    ).toNullable()
    merged_schema = schema(tally_schema, **dict.fromkeys(_COUNTS, ArrayType(_COUNT)))
    tally_fields = to_arrow_schema(tally_schema)
    merged_fields = to_arrow_schema(merged_schema)

    def aggregate_partition(batches):
        partition_id = TaskContext.get().partitionId()
        for group, keyed_batches in itertools.groupby(
            _split_batches_by_group(batches, by), key=lambda item: item[0]
        ):
            tally = _tally_pairs(
                (batch for _, batch in keyed_batches), weigh, weightings
            )
            yield pa.record_batch(
                [[value] for value in (*group, partition_id, tally.to_bytes())],
                schema=tally_fields,
            )

    def merge_ranges(tallies):
        tallies = tallies.sort_by("range_no")
        tally = reduce(
            _Tally.below,
            (
                _Tally(*pickle.loads(serialized.as_py()))
                for serialized in tallies["tally"]
            ),
        )
        keys = [tallies[name][0].as_py() for name in (*by, "wider_range")]
        return pa.table(
            [[value] for value in (*keys, tally.to_bytes(), *tally.counts())],
            schema=merged_fields,
        )

    # Multiple weightings make cells expensive, so pin the partition count to stop AQE coalescing by byte size.
    partition_args = [n_ranges] if weightings > 1 else []
    tallies = (
        cells.repartitionByRange(*partition_args, *by, "risk")
        .sortWithinPartitions(*by, "risk", "day", "censored")
        .mapInArrow(aggregate_partition, tally_schema)
    )
    if required_groups := (always if by else [()]):
        empty_tally = _Tally.empty(weightings).to_bytes()
        tallies = tallies.union(
            create_small_df(
                spark,
                [(*group, 0, empty_tally) for group in required_groups],
                tally_schema,
            )
        )
    while True:
        n_ranges = math.ceil(n_ranges / _RANGES_PER_MERGE)
        parent_range = expr(
            f"range_no div {_RANGES_PER_MERGE}" if n_ranges > 1 else "0L"
        )
        tallies = tallies.select(*tally_schema.names, parent_range.alias("wider_range"))
        tallies = tallies.groupBy(*by, "wider_range").applyInArrow(
            merge_ranges, merged_schema
        )
        if n_ranges == 1:
            break
    counts = tallies.select(
        *by, posexplode(arrays_zip(*_COUNTS)).alias("weighting", "counts")
    )
    return counts.select(*by, *(["weighting"] if weightings > 1 else []), "counts.*")


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at group boundaries, yielding (group key, batch) pairs."""
    for batch in batches:
        is_group_start = np.arange(batch.num_rows) == 0
        for name in by:
            codes = (
                batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            is_group_start[1:] |= codes[1:] != codes[:-1]
        for start, end in itertools.pairwise(
            [*np.flatnonzero(is_group_start).tolist(), batch.num_rows]
        ):
            yield tuple(batch[name][start].as_py() for name in by), batch.slice(
                start, end - start
            )


def _tally_pairs(
    batches: Iterable[pa.RecordBatch], weigh: Callable, weightings: int
) -> _Tally:
    """Count the pairs among one group's cells, which must be sorted by (risk, day, censored)."""
    total = _Tally.empty(weightings)
    last_risk, churned_at_last_risk = math.nan, 0
    for cells in batches:
        risk = cells["risk"].to_numpy()
        censored = cells["censored"].to_numpy()
        weights = weigh(cells)
        days, day_idx = np.unique(cells["day"].to_numpy(), return_inverse=True)
        customers = np.zeros((len(days), 2, weightings), np.int64)
        np.add.at(customers, (day_idx, censored), weights)
        churned = _widen_to_avoid_overflow(
            weights * (censored == 0)[:, None], customers, total.customers
        )

        churned_at_same_risk = _segmented_prefix_sum(churned, risk)
        churned_at_same_risk[risk == last_risk] += churned_at_last_risk
        last_risk = risk[-1]
        churned_at_last_risk = churned_at_same_risk[-1] + churned[-1]
        same_risk_pairs = weights * churned_at_same_risk
        is_exact = cells["is_exact"].to_numpy(zero_copy_only=False)

        concordant = _count_inversions(2 * day_idx + censored, weights, churned)
        pairs = np.array(
            [
                concordant,
                same_risk_pairs[is_exact].sum(axis=0),
                same_risk_pairs[~is_exact].sum(axis=0),
            ]
        )
        total = total.below(_Tally(days, customers, pairs))
    return total


def _count_inversions(
    ranks: np.ndarray, weights: np.ndarray, churned: np.ndarray
) -> np.ndarray:
    """Count pairs of a churner and an earlier entry with a greater rank, each at its highest differing bit."""
    ranks = ranks.astype(np.min_scalar_type(ranks.max()))
    total = np.zeros(weights.shape[1], churned.dtype)
    for bit in range(int(ranks.max()).bit_length()):
        order = np.argsort(ranks >> (bit + 1), kind="stable")
        is_greater = (ranks[order] >> bit & 1).astype(bool)
        greater = order[is_greater]
        lesser = order[~is_greater]
        prefix_sums = np.zeros((len(greater) + 1, weights.shape[1]), np.int64)
        np.cumsum(weights[greater], axis=0, out=prefix_sums[1:])
        starts = np.searchsorted(
            ranks[greater] >> (bit + 1), ranks[lesser] >> (bit + 1)
        )
        ends = np.cumsum(is_greater)[~is_greater]
        total += np.einsum(
            "ij,ij->j", churned[lesser], prefix_sums[ends] - prefix_sums[starts]
        )
    return total


def _segmented_prefix_sum(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of ``values`` within each key. Keys must be in ascending order."""
    prefix_sums = np.cumsum(values, axis=0) - values
    return prefix_sums - prefix_sums[np.searchsorted(sorted_keys, sorted_keys)]


def _count_comparable_pairs(churners: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count pairs of a churner in ``churners`` and a customer in ``others`` who survived longer."""
    flattened = others.reshape(-1, others.shape[-1])
    survivors = (flattened.sum(axis=0) - np.cumsum(flattened, axis=0))[::2]
    return (churners[:, 0] * _widen_to_avoid_overflow(survivors, churners, others)).sum(
        axis=0
    )


def _widen_to_avoid_overflow(counts: np.ndarray, *tallies: np.ndarray) -> np.ndarray:
    """Cast ``counts`` to Python integers if pair counts for the customers in ``tallies`` could overflow int64."""
    return (
        counts.astype(object)
        if sum(tally.sum(axis=(0, 1)).max() for tally in tallies) >= 2**31
        else counts
    )
