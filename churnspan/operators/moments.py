"""Predictor means and standard deviations, used to centre and scale the inputs of linear methods."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from churnspan.operators.design import Design
from churnspan.schemas import CHURNED
from churnspan.sources.tables import collect_bounded

_MAX_SUMMARIES = 1_000_000

# Sentinel position emitted for every row regardless of its predictors, used to compute group totals.
ALL_ROWS = -1


@dataclass(frozen=True)
class Moments:
    """Summary statistics for one group, with arrays in predictor order.

    The standard deviation of a constant predictor is exactly 0.
    """

    n_rows: int
    n_events: int
    n_numeric: int
    n_missing: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @property
    def centres(self) -> np.ndarray:
        """Means of the numeric predictors, subtracted within each task."""
        return self.means[: self.n_numeric]

    @property
    def shifts(self) -> np.ndarray:
        """Means to subtract after aggregation, since centring indicators within tasks would break sparsity."""
        return np.append(np.zeros(self.n_numeric), self.means[self.n_numeric :])


def entries(design: Design) -> Column:
    """Encode a row as a sparse (position, x) array: ``ALL_ROWS``, numeric predictors, then active indicators."""
    numeric = [
        (lit(position), value) for position, value in enumerate(design.numeric.values())
    ]
    pairs = [
        (lit(ALL_ROWS), lit(1)),
        *numeric,
        *((position, lit(1)) for position in design.indicator_places()),
    ]
    return array(
        *(
            struct(position.alias("position"), x.cast("double").alias("x"))
            for position, x in pairs
        )
    )


def predictor_moments(
    df: DataFrame, design: Design, group_col: str | None = None
) -> dict[Any, Moments]:
    """Compute moments per value of ``group_col``, or for all rows under the key None if it is omitted."""
    group = col(group_col) if group_col else lit(None).cast("string")
    summaries = (
        df.select(group.alias("group"), CHURNED, inline(entries(design)))
        .filter("position IS NOT NULL")
        .groupBy("group", "position")
        .agg(
            count("*").alias("n_rows"),
            F.sum(CHURNED).alias("n_events"),
            expr("count(*) - count(x)").alias("n_missing"),
            expr("if(min(x) < max(x), avg(x), coalesce(min(x), 0))").alias("mean"),
            expr("if(min(x) < max(x), stddev_samp(x), 0)").alias("deviation"),
        )
    )
    groups = {}
    for row in collect_bounded(
        summaries, _MAX_SUMMARIES, "groups times predictors"
    ).to_pylist():
        groups.setdefault(row["group"], {})[row["position"]] = row
    return {
        key: _build_moments(stats_by_position, design)
        for key, stats_by_position in groups.items()
    }


def require_no_missing_values(
    predictors: Mapping[str, Column], moments: Moments
) -> None:
    cols_with_nulls = [
        name for name, n_missing in zip(predictors, moments.n_missing) if n_missing
    ]
    if cols_with_nulls:
        raise ValueError(f"Missing values in {', '.join(cols_with_nulls)}")


def _build_moments(stats_by_position: dict[int, dict], design: Design) -> Moments:
    totals = stats_by_position.pop(ALL_ROWS)
    n_numeric = len(design.numeric)
    n_rows = totals["n_rows"]
    stats = np.zeros((len(design), 3))
    for position, row in stats_by_position.items():
        if position < n_numeric:
            stats[position] = row["n_missing"], row["mean"], row["deviation"]
        else:
            n_ones = row["n_rows"]
            stats[position] = (
                0,
                n_ones / n_rows,
                (n_ones * (n_rows - n_ones) / n_rows / max(n_rows - 1, 1)) ** 0.5,
            )
    return Moments(n_rows, totals["n_events"], n_numeric, *stats.T)
