"""Time-dependent AUC and Brier score of model margins, adjusted for censoring (Graf et al. 1999; Uno et al. 2007).

*Cases* have churned by the evaluation day and *controls* have survived past it. Both use inverse probability of
censoring weighting (IPCW) to compensate for customers who were censored earlier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    expr,
    inline,
    lag,
    lead,
    lit,
    product,
    struct,
    when,
)

from churnspan.operators.curves import MAX_TENURE_DAYS, cumulative_window
from churnspan.operators.forecast import baseline_hazard
from churnspan.operators.skew import SkewProfile
from churnspan.schemas import BIGINT, CHURNED, DOUBLE, TENURE, schema
from churnspan.sources.storage import materialize
from churnspan.sources.tables import collect_bounded, create_small_df


def compute_timing_accuracy(
    customers: DataFrame, days: Sequence[int] = (0, 30, 90, 180, 365)
) -> DataFrame:
    """Return the ``cases`` and ``controls`` counts, ROC AUC and Brier score for each evaluation day."""
    spark = customers.sparkSession
    customers = materialize(
        customers.select(
            TENURE, CHURNED, "margin", exp("margin").alias("relative_hazard")
        )
    )
    steps = _compute_hazard_and_censoring_steps(customers)
    uncensored_probs = [(step["day"], step["observed_before"]) for step in steps]
    censoring_lookup = broadcast(
        create_small_df(
            spark, uncensored_probs, schema(tenure_days=BIGINT, observed_before=DOUBLE)
        )
    )

    def get_estimates_at(day: int) -> Column:
        latest_step = next(
            (step for step in reversed(steps) if step["day"] <= day),
            {"observed": 1.0, "hazard": 0.0},
        )
        return struct(
            lit(day).alias("day"),
            *(lit(latest_step[name]).alias(name) for name in ("observed", "hazard")),
        )

    is_case = f"{CHURNED} = 1 AND {TENURE} <= day"
    is_control = f"{TENURE} > day"
    margin_stats = materialize(
        customers.join(censoring_lookup, TENURE)
        .select("*", inline(array(*map(get_estimates_at, days))))
        .withColumn("survival", expr("exp(-relative_hazard * hazard)"))
        .withColumn("as_case", expr(f"if({is_case}, 1 / observed_before, 0)"))
        .withColumn("as_control", expr(f"if({is_control}, 1 / observed, 0)"))
        .groupBy("day", "margin")
        .agg(
            expr(f"count_if({is_case}) AS cases"),
            expr(f"count_if({is_control}) AS controls"),
            F.sum("as_case").alias("case_weight"),
            expr(
                "sum(as_case * pow(survival, 2) + as_control * pow(1 - survival, 2)) AS error"
            ),
            count("*").alias("customers"),
        )
    )
    # All controls for a given day have the same weight, so it cancels out of the AUC.
    window = SkewProfile.of(margin_stats, "day", "margin").window(["day"], ["margin"])
    concordant_weight = "sum(case_weight * (controls_below + controls / 2))"
    metrics = (
        window.sums_before(margin_stats, {"controls_below": col("controls")})
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in ("cases", "controls")),
            expr(
                f"try_divide({concordant_weight}, sum(case_weight) * sum(controls)) AS auc"
            ),
            expr("sum(error) / sum(customers) AS brier"),
        )
    )
    return (
        create_small_df(spark, zip(days), schema(day=BIGINT))
        .join(metrics, "day", "left")
        .fillna(0, ["cases", "controls"])
    )


def _compute_hazard_and_censoring_steps(customers: DataFrame) -> list[dict]:
    """Return, per distinct tenure, the cumulative hazard and the probabilities of being uncensored past and up to it."""
    censored = (
        col("at_risk")
        - col("churned")
        - lead("at_risk", default=0).over(Window.orderBy("day"))
    )
    uncensored_prob = when(
        censored > 0, 1 - censored / (col("at_risk") - col("churned"))
    ).otherwise(1.0)
    steps = (
        baseline_hazard(customers)
        .select(
            "day",
            col("cumulative_hazard").alias("hazard"),
            uncensored_prob.alias("stays"),
        )
        .withColumn("observed", product("stays").over(cumulative_window([])))
        .withColumn(
            "observed_before", lag("observed", default=1.0).over(Window.orderBy("day"))
        )
    )
    return (
        collect_bounded(steps, MAX_TENURE_DAYS, "days of baseline hazard")
        .sort_by("day")
        .to_pylist()
    )
