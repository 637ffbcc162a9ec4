"""Jobs that prepare the mart for modelling and check its predictors."""

from pyspark.sql import DataFrame, SparkSession

from churnspan.operators import collinearity, encoding, splits
from churnspan.operators.encoding import MartEncoding
from churnspan.operators.quantiles import approximate_quantiles
from churnspan.schemas import CHURNED, VELOCITY
from churnspan.sources.tables import read_table


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the mart for modelling: impute velocity, one-hot encode categories and add the signed label.

    The ordered predictor names are stored in ``schema["indicators"].metadata["predictors"]``.
    """
    mart = read_table(spark, data_dir, "mart_extract")
    return MartEncoding.fit(mart).model_frame(mart)


def collinearity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predictors by variance inflation factor (VIF)."""
    mart = read_table(spark, data_dir, "mart_extract")
    return collinearity.variance_inflation(
        encoding.filter_known_age(mart), MartEncoding.fit(mart).linear_inputs()
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise predictor correlations to help diagnose a high VIF."""
    mart = read_table(spark, data_dir, "mart_extract")
    return collinearity.pairwise_correlations(mart, MartEncoding.fit(mart).inputs())


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of customers as a test set, stratified by churn label."""
    return splits.holdout_split(
        read_table(spark, data_dir, "mart_extract").select("user_id", CHURNED)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to three equal-sized folds, stratified by churn label."""
    return splits.assign_folds(
        read_table(spark, data_dir, "mart_extract").select("user_id", CHURNED)
    )


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing velocities with the approximate median, using a sketch to avoid shuffling the values."""
    imputed = encoding.fill_velocity_approximately(
        read_table(spark, data_dir, "mart_extract")
    )
    return imputed.select("user_id", "was_missing", VELOCITY)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles that split each numeric predictor into 256 bins of nearly equal frequency."""
    return approximate_quantiles(
        read_table(spark, data_dir, "mart_extract"),
        encoding.observed_values(),
        parts=256,
    )
