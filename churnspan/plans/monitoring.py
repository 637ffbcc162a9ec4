"""Jobs that evaluate a tree model's performance on current customers."""

from pyspark.sql import DataFrame, SparkSession

from churnspan.operators import concordance, drift, forecast, loss
from churnspan.operators.dashboard import OVERALL, SCOPE, explode_scopes
from churnspan.operators.encoding import predictor_table
from churnspan.operators.importance import split_importance
from churnspan.operators.timing_accuracy import compute_timing_accuracy
from churnspan.plans.scoring import Scoring
from churnspan.schemas import CHANNEL, CHURNED, TENURE
from churnspan.sources.storage import materialize
from churnspan.sources.tables import read_table


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mart's predictors by split count in the stored model."""
    predictors = predictor_table(read_table(spark, data_dir, "mart_extract"))
    return split_importance(predictors, read_table(spark, data_dir, "model_nodes"))


def model_concordance(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute the model's concordance index (C-index), overall and by channel."""
    scored = explode_scopes(_compute_margins(spark, data_dir, scoring))
    return concordance.concordance(scored, "margin", SCOPE, [OVERALL]).drop("n_rows")


def approx_concordance(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Bound the C-index to within 0.01, overall and by channel, without sorting the customers."""
    scored = explode_scopes(materialize(_compute_margins(spark, data_dir, scoring)))
    return concordance.concordance_bounds(scored, "margin", SCOPE, [OVERALL])


def concordance_bootstrap(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Estimate the sampling uncertainty of the overall C-index by bootstrapping customers."""
    return concordance.bootstrap_concordance(
        _compute_margins(spark, data_dir, scoring), "margin"
    )


def model_partial_loss(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compare the model's Cox loss with a constant-risk baseline, overall and by channel."""
    return loss.partial_loss(
        explode_scopes(_compute_margins(spark, data_dir, scoring)),
        "margin",
        SCOPE,
        [OVERALL],
    )


def model_loss_by_round(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute the Cox loss after each boosting round to show when additional trees stop helping."""
    mart = read_table(spark, data_dir, "mart_extract")
    return loss.loss_by_epoch(mart, scoring.model(data_dir, mart)).select(
        "epoch", "loss"
    )


def model_calibration(
    spark: SparkSession, data_dir: str, day: int = 90, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compare predicted and observed churn within ``day`` days of tenure for each risk decile."""
    hazards = _compute_margins(spark, data_dir, scoring).selectExpr(
        TENURE, CHURNED, "exp(margin) AS relative_hazard"
    )
    return forecast.calibration(materialize(hazards), day)


def churn_timing_accuracy(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute the model's time-dependent AUC and Brier score at horizons from 0 to 365 days."""
    return compute_timing_accuracy(_compute_margins(spark, data_dir, scoring))


def mart_drift_report(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Measure feature and margin drift between the mart and the latest updates to help decide when to retrain."""
    mart, updates = (
        read_table(spark, data_dir, name) for name in ("mart_extract", "mart_updates")
    )
    model = scoring.model(data_dir, mart)
    return drift.drift_report(
        model.score(mart), model.score(drift.get_latest_records(updates))
    )


def _compute_margins(spark: SparkSession, data_dir: str, scoring: Scoring) -> DataFrame:
    return scoring.risks(spark, data_dir).select(CHANNEL, TENURE, CHURNED, "margin")
