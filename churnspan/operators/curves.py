"""Survival and hazard curves.

Customers are pre-aggregated by group and day of tenure. All window functions run over those counts, so window
partition size is bounded by the number of days rather than the number of customers.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, lead, least, lit, product

from churnspan.functions.distributions import normal_critical_value
from churnspan.schemas import CHURNED, TENURE
from churnspan.sources.tables import collect_bounded

MAX_TENURE_DAYS = 100_000


def cumulative_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def reverse_cumulative_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over the current day and all later days.

    Sorts in descending order because Spark recomputes an unbounded-following frame for every row.
    """
    return (
        Window.partitionBy(*by)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def distinct_tenures(customers: DataFrame) -> np.ndarray:
    """Collect distinct tenures in ascending order. Models store one value per tenure, so a count limit is enforced."""
    tenures = collect_bounded(
        customers.select(TENURE).distinct(),
        MAX_TENURE_DAYS,
        f"distinct values of {TENURE}",
    )
    return np.sort(tenures[TENURE].to_numpy())


def daily_counts(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the customers whose tenure ``ended``, and how many of them ``churned``, per group and ``day``."""
    return customers.groupBy(*by, col(TENURE).alias("day")).agg(
        count("*").alias("ended"), F.sum(CHURNED).alias("churned")
    )


def risk_table(
    customers: DataFrame, by: Sequence[str] = (), from_day_zero: bool = True
) -> DataFrame:
    """Count ``at_risk``, ``churned`` and ``censored`` customers per group for each day on which a tenure ends."""
    counts = daily_counts(customers, by).withColumn(
        "at_risk", F.sum("ended").over(reverse_cumulative_window(by))
    )
    if not from_day_zero:
        return counts.selectExpr(
            *by, "day", "at_risk", "churned", "ended - churned AS censored"
        )
    is_first = lead("day").over(Window.partitionBy(*by).orderBy(desc("day"))).isNull()
    row = "struct(day, at_risk, churned, ended - churned AS censored)"
    day_zero_row = "struct(0L AS day, at_risk, 0L AS churned, 0L AS censored)"
    return counts.withColumn("is_first", is_first).selectExpr(
        *by,
        f"inline(if(is_first AND day > 0, array({day_zero_row}, {row}), array({row})))",
    )


def kaplan_meier(
    customers: DataFrame, by: Sequence[str] = (), from_day_zero: bool = True
) -> DataFrame:
    """Return the risk table with Kaplan-Meier ``survival``, which is below 1 on day 0 if anyone churned that day."""
    return risk_table(customers, by, from_day_zero).withColumn(
        "survival", _survival(cumulative_window(by))
    )


def with_confidence_band(
    curve: DataFrame, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Add pointwise confidence limits from Greenwood's variance. The log-log scale keeps them between 0 and 1."""
    greenwood = F.sum(expr("try_divide(churned / at_risk, at_risk - churned)")).over(
        cumulative_window(by)
    )
    margin = f"{normal_critical_value(alpha)}D * sqrt(greenwood) / abs(ln(survival))"
    limits = {
        name: expr(
            f"if(survival IN (0, 1), survival, power(survival, exp({sign}{margin})))"
        )
        for name, sign in (("band_lower", "+"), ("band_upper", "-"))
    }
    return (
        curve.withColumn("greenwood", greenwood).withColumns(limits).drop("greenwood")
    )


def nelson_aalen(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Nelson-Aalen estimate of the cumulative churn hazard through each day."""
    hazard = F.sum(col("churned") / col("at_risk")).over(cumulative_window(by))
    return risk_table(customers, by).select(
        *by, "day", "at_risk", "churned", hazard.alias("cumulative_hazard")
    )


def resample_curve(curve: DataFrame, by: Sequence[str], step: int) -> DataFrame:
    """Resample a survival curve every ``step`` days, up to its last day."""
    window = Window.partitionBy(*by).orderBy("day")
    return (
        curve.withColumn("previous_day", lag("day", 1, -1).over(window))
        .withColumn("previous_survival", lag("survival", 1, 1.0).over(window))
        .withColumn(
            "first_mark", expr(f"(previous_day + {step:d}) div {step} * {step}")
        )
        .filter("first_mark <= day")
        .withColumn("mark", expr(f"explode(sequence(first_mark, day, {step}))"))
        .selectExpr(
            *by,
            "mark AS day",
            "at_risk",
            "if(mark = day, survival, previous_survival) AS survival",
        )
    )


def lifetime_summary(
    curve: DataFrame,
    by: Sequence[str],
    milestones: Sequence[int] = (30, 90, 365),
    horizon: int = 365,
) -> DataFrame:
    """Compute survival at each milestone, median lifetime and restricted mean survival time up to ``horizon``.

    Curves must start on day 0.
    """
    interval_end = least(
        lead("day").over(Window.partitionBy(*by).orderBy("day")), lit(horizon)
    )
    return (
        curve.withColumn("level_until", interval_end)
        .groupBy(*by)
        .agg(
            F.max("at_risk").alias("customers"),
            F.sum("churned").alias("churned"),
            *(
                expr(f"min(survival) FILTER (WHERE day <= {day:d})").alias(
                    f"survival_{day}"
                )
                for day in milestones
            ),
            # Floating-point error can push a product of exactly 0.5 slightly above the threshold.
            expr("min(day) FILTER (WHERE survival <= 0.5D + 1e-9)").alias(
                "median_days"
            ),
            expr("sum(survival * greatest(level_until - day, 0))").alias(
                f"expected_days_{horizon}"
            ),
        )
    )


def lifetime_value(
    customers: DataFrame,
    spending: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = (90, 365),
) -> DataFrame:
    """Estimate a new customer's expected spend within each horizon, adjusted for censoring (Lin et al. 1997).

    ``spending`` must contain the group columns, a ``day`` of tenure and an ``amount``. Each day's spend per
    at-risk customer is weighted by the probability of surviving to that day.
    """
    daily_spend = (
        spending.filter(col("day") < max(horizons))
        .groupBy(*by, "day")
        .agg(F.sum("amount").alias("amount"))
    )
    daily_stats = (
        daily_counts(customers, by)
        .unionByName(daily_spend, allowMissingColumns=True)
        .groupBy(*by, "day")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0)").alias(name)
                for name in ("ended", "churned", "amount")
            )
        )
        .withColumn("at_risk", F.sum("ended").over(reverse_cumulative_window(by)))
        .filter("at_risk > 0")
        .withColumn(
            "reached",
            _survival(cumulative_window(by).rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    daily_value = "coalesce(reached, 1) * amount / at_risk"
    return daily_stats.groupBy(*by).agg(
        F.max("at_risk").alias("customers"),
        *(
            expr(f"sum(if(day < {horizon:d}, {daily_value}, 0))").alias(
                f"value_{horizon}"
            )
            for horizon in horizons
        ),
    )


def _survival(window: WindowSpec) -> Column:
    return product(1 - col("churned") / col("at_risk")).over(window)
