"""Drift in model inputs and margins between a baseline and current customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from churnspan.operators.encoding import observed_values
from churnspan.operators.skew import SkewProfile
from churnspan.schemas import CATEGORICAL_PREDICTORS, MART, STRING, schema
from churnspan.sources.storage import materialize
from churnspan.sources.tables import create_small_df

_SIDES = ("baseline", "current")
_MIN_BIN_SHARE = 0.0001


def get_latest_records(updates: DataFrame) -> DataFrame:
    """Return the latest published mart row for each customer."""
    latest = max_by(struct(*MART.names[1:]), struct("published_at", "update_id")).alias(
        "newest"
    )
    return updates.groupBy("user_id").agg(latest).select("user_id", "newest.*")


def drift_report(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the population stability index and exact Kolmogorov-Smirnov distance for each input and ``margin``.

    Numeric features are binned by baseline decile and categorical features by value, with a separate bin for nulls.
    Both metrics are derived from one table of value counts, whose cumulative sums are computed in slices.
    """
    numeric_cols = observed_values() | {"margin": col("margin")}
    entries = [(name, value, lit(None)) for name, value in numeric_cols.items()]
    entries += [(name, lit(None), col(name)) for name in CATEGORICAL_PREDICTORS]
    structs = array(
        *(
            struct(lit(name).alias("feature"), num.alias("number"), text.alias("text"))
            for name, num, text in entries
        )
    )
    datasets = zip(_SIDES, (baseline, current))
    unpivoted_dfs = [
        df.select(lit(side).alias("side"), inline(structs)) for side, df in datasets
    ]
    counts = materialize(
        DataFrame.union(*unpivoted_dfs)
        .groupBy("feature", "number", "text")
        .agg(*(count_if(col("side") == side).alias(side) for side in _SIDES))
    )

    def build_side_exprs(alias_template: str, expr_template: str) -> list[Column]:
        return [
            expr(expr_template.format(side)).alias(alias_template.format(side))
            for side in _SIDES
        ]

    null_counts = build_side_exprs(
        "{}_missing", "sum(if(number IS NULL AND text IS NULL, {}, 0))"
    )
    totals = broadcast(
        counts.groupBy("feature").agg(
            *build_side_exprs("n_{}", "sum({})"), *null_counts
        )
    )
    numeric_counts = counts.filter("number IS NOT NULL")
    window = SkewProfile.of(numeric_counts, "feature", "number").window(
        ["feature"], ["number"]
    )
    cumulative_counts = window.sums_before(
        numeric_counts, {f"{side}_below": col(side) for side in _SIDES}
    )
    ecdfs = build_side_exprs("{}", "try_divide({0}_below + {0}, n_{0} - {0}_missing)")
    # A value is above the k-th decile if and only if at least k tenths of the baseline values are below it.
    decile = expr(
        "least(10 * baseline_below div greatest(n_baseline - baseline_missing, 1), 9)"
    )
    bins = (
        cumulative_counts.unionByName(
            counts.filter("number IS NULL"), allowMissingColumns=True
        )
        .join(totals, "feature")
        .groupBy(*totals.columns, "text", when(isnotnull("number"), decile))
        .agg(
            *build_side_exprs("{}", "sum({})"),
            F.max(F.abs(ecdfs[0] - ecdfs[1])).alias("gap"),
        )
    )
    expected, actual = (
        greatest(try_divide(side, f"n_{side}"), lit(_MIN_BIN_SHARE)) for side in _SIDES
    )
    psi = when(
        least("n_baseline", "n_current") > 0,
        F.sum((actual - expected) * log(actual / expected)),
    )
    metrics = bins.groupBy(*totals.columns).agg(
        psi.alias("psi"), F.max("gap").alias("ks_distance")
    )
    features = create_small_df(
        baseline.sparkSession, [entry[:1] for entry in entries], schema(feature=STRING)
    )
    return features.join(metrics, "feature", "left").fillna(0, totals.columns[1:])
