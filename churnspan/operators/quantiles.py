"""Scalable exact and approximate quantiles.

Spark's built-in exact percentile collects every distinct value in one task. This module builds a distributed
histogram instead and, if it is too large to collect, first filters it to the quantile candidates in parallel.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from churnspan.functions.numeric import array_literal
from churnspan.operators.skew import SkewProfile, slice_rows
from churnspan.sources.storage import materialize, work_scope


class _CumulativeHistogram(NamedTuple):
    """Values in ascending order, with their inclusive cumulative row counts in ``through``."""

    values: np.ndarray
    through: np.ndarray

    def at(self, rank: int) -> float:
        return float(self.values[np.searchsorted(self.through, rank)])


def exact_median(df: DataFrame, column: Column) -> float | None:
    """Return the median of the non-null values, averaging the middle two for an even count, or None if empty."""
    histogram = _build_cumulative_histograms(df, [column], 2).get(0)
    if histogram is None:
        return None
    total = int(histogram.through[-1])
    return histogram.at((total + 1) // 2) / 2 + histogram.at(total // 2 + 1) / 2


def exact_quantiles(
    df: DataFrame, columns: Mapping[str, Column], parts: int
) -> dict[str, list[float]]:
    """Return each column's exact k/parts quantiles for k from 1 to ``parts``.

    Each quantile is the smallest value with at least k/parts of the non-null rows at or below it.
    """
    histograms = _build_cumulative_histograms(df, list(columns.values()), parts)
    quantiles = {name: [] for name in columns}
    for position, name in enumerate(columns):
        if histogram := histograms.get(position):
            total = int(histogram.through[-1])
            quantiles[name] = [
                histogram.at(-(-k * total // parts)) for k in range(1, parts + 1)
            ]
    return quantiles


def approximate_quantiles(
    df: DataFrame, columns: Mapping[str, Column], parts: int, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each column's ``parts - 1`` interior cut points in a single pass, using mergeable sketches."""
    probabilities = array_literal([k / parts for k in range(1, parts)], "double")
    sketches = (
        struct(
            lit(name).alias("feature"),
            count(column).alias("n_values"),
            percentile_approx(column.cast("double"), probabilities, accuracy).alias(
                "cuts"
            ),
        )
        for name, column in columns.items()
    )
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("feature", "n_values", posexplode("cuts").alias("position", "cut"))
        .selectExpr("feature", "position + 1 AS cut_no", "n_values", "cut")
    )


def _build_cumulative_histograms(
    df: DataFrame, columns: list[Column], parts: int
) -> dict[int, _CumulativeHistogram]:
    """Build cumulative histograms by column position, covering at least the ranks around each k/parts quantile."""
    histogram = (
        df.select(
            posexplode(array(*(column.cast("double") for column in columns))).alias(
                "position", "value"
            )
        )
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(count("*").alias("n"))
    )
    with work_scope():
        histogram = materialize(histogram)
        if histogram.count() <= slice_rows(df.sparkSession):
            entries = histogram.toArrow().to_pandas().sort_values(["position", "value"])
            entries["through"] = entries.groupby("position")["n"].cumsum()
        else:
            entries = (
                _filter_quantile_candidates(histogram, len(columns), parts)
                .toArrow()
                .to_pandas()
                .sort_values("through")
            )
    return {
        position: _CumulativeHistogram(
            group["value"].to_numpy(), group["through"].to_numpy()
        )
        for position, group in entries.groupby("position")
    }


def _filter_quantile_candidates(
    histogram: DataFrame, n_columns: int, parts: int
) -> DataFrame:
    """Keep entries whose cumulative count range includes a k/parts quantile boundary, at most two per boundary."""
    totals = dict(histogram.groupBy("position").sum("n").collect())
    window = SkewProfile.of(histogram, "position", "value").window(
        ["position"], ["value"]
    )
    return (
        window.sums_before(histogram, {"below": col("n")})
        .withColumn("through", col("below") + col("n"))
        .withColumn(
            "total",
            array_literal([totals.get(i, 0) for i in range(n_columns)], "bigint")[
                col("position")
            ],
        )
        .filter(f"through * {parts} div total * total >= below * {parts}")
    )
