"""Reports for fitted Cox models: hazard ratios, goodness of fit and proportional hazards diagnostics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    log2,
    try_divide,
    when,
)

from churnspan.functions.distributions import chi_square_sf, normal_critical_value
from churnspan.functions.numeric import array_literal
from churnspan.operators.concordance import concordance
from churnspan.operators.cox import CoxModel
from churnspan.operators.curves import reverse_cumulative_window
from churnspan.operators.moments import ALL_ROWS, entries
from churnspan.schemas import BIGINT, CHURNED, DOUBLE, TENURE, STRING, schema
from churnspan.sources.storage import materialize
from churnspan.sources.tables import create_small_df

_COEFFICIENTS_SCHEMA = schema(
    group=STRING,
    penalty=DOUBLE,
    n_rows=BIGINT,
    feature=STRING,
    standardised_coef=DOUBLE,
    coef=DOUBLE,
    se=DOUBLE,
)


def coefficients(spark: SparkSession, models: Sequence[CoxModel]) -> DataFrame:
    """Return one row per model and predictor, with ``coef``, ``se`` and ``hazard_ratio`` in original units."""
    rows = [
        (model.group, float(model.penalty), model.n_rows, *estimate)
        for model in models
        for estimate in zip(
            model.predictors, model.standardised_coef, model.coef, model.se
        )
    ]
    return create_small_df(spark, rows, _COEFFICIENTS_SCHEMA).withColumn(
        "hazard_ratio", exp("coef")
    )


def hazard_summary(
    spark: SparkSession, model: CoxModel, alpha: float = 0.05
) -> DataFrame:
    """Return each predictor's coefficient and hazard ratio, with confidence intervals and a Wald test."""
    margin = f"{normal_critical_value(alpha)}D * se"
    return (
        coefficients(spark, [model])
        .selectExpr(
            "feature",
            "coef",
            "se",
            f"coef - {margin} AS coef_lower",
            f"coef + {margin} AS coef_upper",
            "hazard_ratio",
            f"exp(coef - {margin}) AS ratio_lower",
            f"exp(coef + {margin}) AS ratio_upper",
            "coef / se AS z",
        )
        .withColumn("p_value", chi_square_sf("(z * z)"))
        .withColumn("neg_log2_p", F.abs(log2("p_value")))
    )


def fit_statistics(customers: DataFrame, model: CoxModel) -> DataFrame:
    """Return one row with log-likelihoods, AIC, the likelihood-ratio test against the null model, and the C-index."""
    dof = len(model.predictors)
    concordance_df = concordance(
        customers.withColumn("log_hazard", model.log_hazard()), "log_hazard"
    )
    stats_df = concordance_df.select(
        lit(model.n_rows).cast("bigint").alias("n_rows"),
        lit(model.n_events).cast("bigint").alias("n_events"),
        lit(dof).alias("n_predictors"),
        lit(float(model.log_likelihood)).alias("log_likelihood"),
        lit(model.penalised_log_likelihood).alias("penalised_log_likelihood"),
        lit(model.null_log_likelihood).alias("null_log_likelihood"),
        lit(model.aic).alias("aic"),
        lit(2 * (model.penalised_log_likelihood - model.null_log_likelihood)).alias(
            "lr_statistic"
        ),
        "c_index",
    )
    p_value = chi_square_sf("lr_statistic", max(dof, 1))
    return stats_df.select(
        *stats_df.columns[:-1], p_value.alias("lr_p_value"), "c_index"
    )


def check_proportional_hazards(customers: DataFrame, model: CoxModel) -> DataFrame:
    """Correlate each predictor's Schoenfeld residuals with tenure. A time-invariant effect gives about 0.

    All churners on a given day share the same risk-set mean, so the correlation can be computed from their
    daily count, mean and variance without joining residuals back to customers.
    """
    is_indicator = col("position") >= len(model.predictors.numeric)
    churner_agg_suffix = f"(x) FILTER (WHERE {CHURNED} = 1)"
    # Indicators are sparse: a customer has entries only for nonzero ones. Days with no entries are filled in below.
    sums = materialize(
        model.score(customers)
        .select(
            col(TENURE).alias("day"),
            CHURNED,
            "relative_hazard",
            inline(entries(model.predictors)),
        )
        .withColumn("x", when(is_indicator, col("x")).otherwise(_standardised(model)))
        .groupBy("position", "day")
        .agg(
            F.sum(CHURNED).alias("churned"),
            F.sum("relative_hazard").alias("hazard"),
            expr("sum(relative_hazard * x)").alias("weighted"),
            expr(f"sum{churner_agg_suffix}").alias("churner_sum"),
            expr(f"var_pop{churner_agg_suffix}").alias("churner_variance"),
        )
    )
    positions = explode(array_literal(range(len(model.predictors)), "int")).alias(
        "position"
    )
    risk_window = reverse_cumulative_window(["position"])
    predictor_window = Window.partitionBy("position")
    mean = try_divide("churner_sum", "churned")
    daily_residuals = (
        sums.filter(col("position") == ALL_ROWS)
        .select("day", "churned", "hazard", positions)
        .join(sums.drop("churned", "hazard"), ["position", "day"], "left")
        .fillna(0.0, ["weighted", "churner_sum"])
        .withColumn(
            "churner_variance",
            when(is_indicator, mean * (1 - mean)).otherwise(col("churner_variance")),
        )
        .withColumn(
            "residual",
            mean
            - F.sum("weighted").over(risk_window) / F.sum("hazard").over(risk_window),
        )
        .filter("churned > 0")
    )
    n_events = F.sum("churned").over(predictor_window)
    centred = {
        name: col(name)
        - F.sum(col(name).cast("double") * col("churned")).over(predictor_window)
        / n_events
        for name in ("residual", "day")
    }
    residual_stats = (
        daily_residuals.withColumns(centred)
        .groupBy("position")
        .agg(
            F.sum("churned").alias("n_events"),
            count("*").alias("n_days"),
            expr("sum(churned * residual * day)").alias("covariance"),
            expr("sum(churned * (residual * residual + churner_variance))").alias(
                "residual_spread"
            ),
            expr("sum(churned * day * day)").alias("day_spread"),
        )
    )
    # Residuals are on the standardised scale, where a variance this small is rounding error.
    has_variance = expr("n_days > 1 AND residual_spread > 1e-24 * n_events")
    return residual_stats.select(
        get(array_literal(model.predictors, "string"), col("position")).alias(
            "feature"
        ),
        "n_events",
        when(
            has_variance, expr("covariance / sqrt(residual_spread * day_spread)")
        ).alias("time_correlation"),
    )


def _standardised(model: CoxModel) -> Column:
    """Convert each entry's ``x`` to a z-score using its predictor's mean and standard deviation."""
    means, stddevs = (
        array_literal(values.tolist(), "double")
        for values in (model.means, model.deviations)
    )
    return (col("x") - get(means, col("position"))) / get(stddevs, col("position"))
