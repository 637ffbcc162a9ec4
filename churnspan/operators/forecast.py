"""Estimate the baseline hazard and forecast churn probabilities from relative hazards.

These operators take customers with a ``relative_hazard`` from any proportional-hazards model, linear or boosted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, exp, expr, get, when

from churnspan.functions.numeric import array_literal, with_searchsorted_index
from churnspan.operators.curves import (
    MAX_TENURE_DAYS,
    reverse_cumulative_window,
    kaplan_meier,
    cumulative_window,
)
from churnspan.operators.quantiles import exact_quantiles
from churnspan.schemas import CHURNED, TENURE
from churnspan.sources.tables import collect_bounded


def baseline_hazard(customers: DataFrame) -> DataFrame:
    """Compute the Breslow estimate of the baseline hazard (relative hazard of 1) at each distinct tenure."""
    daily_totals = customers.groupBy(col(TENURE).alias("day")).agg(
        count("*").alias("ended"),
        F.sum(CHURNED).alias("churned"),
        F.sum("relative_hazard").alias("hazard"),
    )
    return (
        daily_totals.select(
            "day",
            F.sum("ended").over(reverse_cumulative_window([])).alias("at_risk"),
            "churned",
            (
                col("churned") / F.sum("hazard").over(reverse_cumulative_window([]))
            ).alias("baseline_hazard"),
        )
        .withColumn(
            "cumulative_hazard", F.sum("baseline_hazard").over(cumulative_window([]))
        )
        .withColumn("baseline_survival", exp(-col("cumulative_hazard")))
    )


def churn_forecast(
    customers: DataFrame, horizons: Sequence[int] = (30, 90)
) -> DataFrame:
    """Forecast each active customer's churn probability per horizon and median remaining lifetime in days."""
    horizon_hazards = {
        f"hazard_{days}": F.sum("baseline_hazard").over(
            Window.orderBy("day").rangeBetween(1, days)
        )
        for days in horizons
    }
    baseline = (
        baseline_hazard(customers)
        .withColumns(horizon_hazards)
        .select("day", "cumulative_hazard", *horizon_hazards)
    )
    baseline = collect_bounded(
        baseline.fillna(0.0), MAX_TENURE_DAYS, "days of baseline hazard"
    ).sort_by("day")
    hazard_lookup = customers.sparkSession.createDataFrame(baseline).withColumnRenamed(
        "day", TENURE
    )
    active = customers.filter(col(CHURNED) == 0).join(broadcast(hazard_lookup), TENURE)
    cumulative_hazards = array_literal(
        baseline["cumulative_hazard"].to_pylist(), "double"
    )
    hazard_at_median = expr("cumulative_hazard + try_divide(ln(2), relative_hazard)")
    median_day = get(array_literal(baseline["day"].to_pylist(), "bigint"), col("step"))
    return with_searchsorted_index(
        active, "step", cumulative_hazards, baseline.num_rows, hazard_at_median
    ).select(
        "user_id",
        TENURE,
        "relative_hazard",
        *(
            expr(f"abs(expm1(-relative_hazard * hazard_{days}))").alias(
                f"churn_within_{days}"
            )
            for days in horizons
        ),
        when(col("relative_hazard") > 0, median_day - col(TENURE)).alias(
            "median_days_left"
        ),
    )


def calibration(customers: DataFrame, day: int = 90, n_bands: int = 10) -> DataFrame:
    """Compare predicted and observed churn rates by ``day`` per relative hazard band, where band 1 is the lowest.

    The observed rate is a Kaplan-Meier estimate, so it accounts for censoring. Tied hazards share a band.
    """
    quantiles = exact_quantiles(customers, {"hazard": col("relative_hazard")}, n_bands)[
        "hazard"
    ]
    indexed = with_searchsorted_index(
        customers,
        "band",
        array_literal(quantiles, "double"),
        len(quantiles),
        col("relative_hazard"),
    )
    banded = indexed.withColumn("band", col("band") + 1)
    baseline = (
        baseline_hazard(customers)
        .filter(col("day") <= day)
        .agg(F.max("cumulative_hazard"))
        .first()[0]
        or 0.0
    )
    predicted = banded.groupBy("band").agg(
        count("*").alias("customers"),
        avg("relative_hazard").alias("mean_hazard"),
        avg(1 - exp(-baseline * col("relative_hazard"))).alias("predicted_churn"),
    )
    curve = kaplan_meier(banded, ["band"]).filter(col("day") <= day)
    return predicted.join(
        curve.groupBy("band").agg((1 - F.min("survival")).alias("observed_churn")),
        "band",
    )
