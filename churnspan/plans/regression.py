"""Jobs that explain churn with a ridge Cox regression. Customers with a missing age are excluded from these fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnspan.operators import cox_reports, forecast
from churnspan.operators.cox import CoxModel, fit_cox, fit_cox_models
from churnspan.operators.encoding import MartEncoding, velocity_median, filter_known_age
from churnspan.operators.importance import rank_features, split_counts
from churnspan.schemas import CHANNEL
from churnspan.sources.tables import read_table


def cox_hazard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each predictor's hazard ratio and its uncertainty."""
    _, model = _fit_cox_model(spark, data_dir)
    return cox_reports.hazard_summary(spark, model)


def cox_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goodness-of-fit statistics for the Cox model."""
    return cox_reports.fit_statistics(*_fit_cox_model(spark, data_dir))


def cox_baseline_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Cox model's baseline hazard and survival curves for the average customer."""
    customers, model = _fit_cox_model(spark, data_dir)
    return forecast.baseline_hazard(model.score(customers))


def cox_churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each active customer will churn."""
    customers, model = _fit_cox_model(spark, data_dir)
    return forecast.churn_forecast(model.score(customers))


def cox_proportionality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the proportional hazards assumption that each predictor's effect is constant over tenure."""
    return cox_reports.check_proportional_hazards(*_fit_cox_model(spark, data_dir))


def cox_penalty_path(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Compute the regularisation path, showing how the coefficients shrink as the ridge penalty increases."""
    mart = read_table(spark, data_dir, "mart_extract")
    models = fit_cox_models(
        filter_known_age(mart), MartEncoding.fit(mart).linear_inputs(), penalties
    )
    coefficients = cox_reports.coefficients(spark, models)
    return coefficients.select(
        "penalty", "feature", "standardised_coef", "coef", "hazard_ratio"
    )


def cox_by_channel(
    spark: SparkSession, data_dir: str, min_churners: int = 30
) -> DataFrame:
    """Compare numeric predictor effects by fitting a Cox model for each channel with enough churners."""
    mart = read_table(spark, data_dir, "mart_extract")
    numeric_inputs = MartEncoding(velocity_median(mart), levels={}).linear_inputs()
    models = fit_cox_models(
        filter_known_age(mart), numeric_inputs, by=CHANNEL, min_events=min_churners
    )
    coefficients = cox_reports.coefficients(spark, models).withColumnRenamed(
        "group", CHANNEL
    )
    return coefficients.select(
        CHANNEL, "feature", "n_rows", "coef", "se", "hazard_ratio"
    )


def cox_importance_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictor rankings by Cox hazard ratio and by split count in the stored tree model."""
    _, model = _fit_cox_model(spark, data_dir)
    hazard_ratios = cox_reports.coefficients(spark, [model]).select(
        "feature", "hazard_ratio"
    )
    return split_counts(
        hazard_ratios, read_table(spark, data_dir, "model_nodes")
    ).select(
        "feature",
        "hazard_ratio",
        rank_features("hazard_ratio").alias("hazard_rank"),
        "splits",
        rank_features("splits").alias("split_rank"),
    )


def _fit_cox_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, CoxModel]:
    mart = read_table(spark, data_dir, "mart_extract")
    customers = filter_known_age(mart)
    return customers, fit_cox(customers, MartEncoding.fit(mart).linear_inputs())
