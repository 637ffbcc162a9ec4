"""Two-sample log-rank tests (Mantel 1966), computed from daily counts rather than customer-level rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, posexplode, try_divide, when

from churnspan.functions.distributions import chi_square_sf
from churnspan.functions.numeric import array_literal
from churnspan.operators.curves import (
    daily_counts,
    distinct_tenures,
    reverse_cumulative_window,
)
from churnspan.operators.encoding import unpivot_observed_values, observed_values
from churnspan.operators.quantiles import exact_quantiles


def logrank_test(customers: DataFrame, in_group: Column) -> DataFrame:
    """Run a log-rank test of customers matching ``in_group`` against the rest. Always returns one row."""
    return _two_sample_logrank(
        daily_counts(customers.withColumn("in_group", in_group), ["in_group"]), []
    )


def pairwise_logrank(customers: DataFrame, category_col: str) -> DataFrame:
    """Run a log-rank test for each pair of non-null category levels, with ``level_a`` < ``level_b``.

    Each level is aggregated to daily at-risk counts before the self-join.
    """
    with_level = customers.withColumnRenamed(category_col, "level").filter(
        "level IS NOT NULL"
    )
    counts = daily_counts(with_level, ["level"])
    all_days = explode(
        array_literal(distinct_tenures(with_level).tolist(), "bigint")
    ).alias("day")
    grid = (
        with_level.select("level")
        .distinct()
        .select("level", all_days)
        .join(counts, ["level", "day"], "left")
        .fillna(0)
        .select(
            "day",
            "level",
            "churned",
            F.sum("ended").over(reverse_cumulative_window(["level"])).alias("at_risk"),
        )
    )
    level_pairs = (
        grid.alias("a").join(grid.alias("b"), "day").filter("a.level < b.level")
    )
    risk_table = level_pairs.selectExpr(
        "a.level AS level_a",
        "b.level AS level_b",
        "a.at_risk AS group_at_risk",
        "a.churned AS group_churned",
        "a.at_risk + b.at_risk AS at_risk",
        "a.churned + b.churned AS churned",
    )
    return _logrank_statistic(risk_table, ["level_a", "level_b"])


def quantile_screen(mart: DataFrame, n_buckets: int = 10) -> DataFrame:
    """For each numeric predictor and interior quantile, test customers at or above the cut point against the rest."""
    quantiles = exact_quantiles(mart, observed_values(), n_buckets)
    feature_cuts = {
        name: array_literal(sorted(set(values[:-1])), "double")
        for name, values in quantiles.items()
    }
    cuts = coalesce(
        *(when(col("feature") == name, values) for name, values in feature_cuts.items())
    )
    # Bucket and aggregate first, so only the counts are exploded per cut point, not the customer rows.
    with_cuts = unpivot_observed_values(mart).withColumn("cuts", cuts)
    bucket_expr = " + ".join(
        f"if(value >= get(cuts, {position}), 1, 0)" for position in range(n_buckets - 1)
    )
    counts = (
        daily_counts(
            with_cuts.withColumn("band", F.expr(bucket_expr)), ["feature", "band"]
        )
        .select("*", posexplode(cuts).alias("position", "cut"))
        .withColumn("in_group", col("band") > col("position"))
    )
    return _two_sample_logrank(counts, ["feature", "cut"])


def _two_sample_logrank(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    daily_totals = counts.groupBy(*group_cols, "day").agg(
        F.sum("ended").alias("ended"),
        F.sum("churned").alias("churned"),
        F.expr("sum(if(in_group, ended, 0))").alias("group_ended"),
        F.expr("sum(if(in_group, churned, 0))").alias("group_churned"),
    )
    window = reverse_cumulative_window(group_cols)
    at_risk = {
        "at_risk": F.sum("ended").over(window),
        "group_at_risk": F.sum("group_ended").over(window),
    }
    return _logrank_statistic(daily_totals.withColumns(at_risk), group_cols)


def _logrank_statistic(risk_table: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    agg_exprs = {
        "n_group": "max(group_at_risk)",
        "n_rest": "max(at_risk - group_at_risk)",
        "observed": "sum(group_churned)",
        "expected": "sum(churned * share)",
        "variance": "sum(churned * share * (1 - share) * try_divide(at_risk - churned, at_risk - 1))",
    }
    return (
        risk_table.withColumn("share", try_divide("group_at_risk", "at_risk"))
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"coalesce({expr}, 0)").alias(name)
                for name, expr in agg_exprs.items()
            )
        )
        .withColumn(
            "chi2", F.expr("try_divide(power(observed - expected, 2), variance)")
        )
        .withColumn("p_value", chi_square_sf("chi2"))
    )
