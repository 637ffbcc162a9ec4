"""Survival analysis jobs that estimate customer lifetimes and test for differences between groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from churnspan.operators import curves, lifecycle, logrank
from churnspan.operators.concordance import concordance
from churnspan.operators.encoding import unpivot_observed_values
from churnspan.operators.mart import customers_with_purchase_features
from churnspan.operators.purchases import is_burnout
from churnspan.operators.skew import SkewProfile
from churnspan.plans.features import churn_labels
from churnspan.operators.rules import DEFAULT_RULES
from churnspan.schemas import CHANNEL, NUMERIC_PREDICTORS, TENURE
from churnspan.sources.tables import read_table

_TEST_COLUMNS = ("observed", "expected", "variance", "chi2")


def compute_burnout_curves(mart: DataFrame) -> DataFrame:
    group_cols = ["is_burnout"]
    return curves.with_confidence_band(
        curves.kaplan_meier(mart.withColumn("is_burnout", is_burnout()), group_cols),
        group_cols,
    )


def run_burnout_logrank_test(mart: DataFrame) -> DataFrame:
    return logrank.logrank_test(mart, is_burnout()).withColumnsRenamed(
        {"n_group": "n_burnout", "n_rest": "n_other"}
    )


def burnout_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves with 95% confidence bands for first-day burnout customers and all others."""
    return compute_burnout_curves(read_table(spark, data_dir, "mart_extract"))


def burnout_logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether first-day burnout customers churn at a different rate from all others."""
    return run_burnout_logrank_test(read_table(spark, data_dir, "mart_extract"))


def channel_cumulative_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Nelson-Aalen cumulative churn hazard over tenure for each acquisition channel."""
    return curves.nelson_aalen(read_table(spark, data_dir, "mart_extract"), [CHANNEL])


def channel_pairwise_logrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test for a difference in churn between each pair of acquisition channels."""
    test_results = logrank.pairwise_logrank(
        read_table(spark, data_dir, "mart_extract"), CHANNEL
    )
    return test_results.selectExpr(
        "level_a AS channel_a", "level_b AS channel_b", *_TEST_COLUMNS, "p_value"
    )


def segment_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fixed-horizon survival, median lifetime and 365-day restricted mean by channel and burnout flag."""
    group_cols = [CHANNEL, "is_burnout"]
    customers = read_table(spark, data_dir, "mart_extract").withColumn(
        "is_burnout", is_burnout()
    )
    return curves.lifetime_summary(
        curves.kaplan_meier(customers, group_cols), group_cols
    )


def feature_logrank_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for churn segments with a log-rank test at each decile split of each numeric predictor."""
    test_results = logrank.quantile_screen(read_table(spark, data_dir, "mart_extract"))
    return test_results.selectExpr(
        "feature", "cut", "n_group AS n_high", "n_rest AS n_low", *_TEST_COLUMNS
    )


def feature_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate concordance index of each numeric predictor, as a baseline for model evaluation."""
    feature_values = unpivot_observed_values(
        read_table(spark, data_dir, "mart_extract")
    )
    return concordance(
        feature_values,
        "value",
        ["feature"],
        always=[(name,) for name in NUMERIC_PREDICTORS],
    )


def channel_survival_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each acquisition channel's survival curve directly from the raw users and order items."""
    return curves.kaplan_meier(churn_labels(spark, data_dir), [CHANNEL])


def monthly_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival at 30-day intervals for each monthly first-purchase cohort, to track retention over time."""
    group_cols = ["cohort_month"]
    customers = churn_labels(spark, data_dir).withColumn(
        "cohort_month", trunc("first_purchase_date", "month")
    )
    return curves.resample_curve(
        curves.kaplan_meier(customers, group_cols, from_day_zero=False),
        group_cols,
        step=30,
    )


def landmark_burnout_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a landmark analysis of survival by burnout flag, for customers retained past the feature window.

    A single purchase produces both a burnout ratio of 1 and a tenure of 0. Once the feature window has
    closed, the ratio can no longer leak the label.
    """
    users = read_table(spark, data_dir, "shop_users")
    items = read_table(spark, data_dir, "order_items")
    retained = customers_with_purchase_features(users, items).filter(
        col(TENURE) > DEFAULT_RULES.window_days
    )
    curve = curves.kaplan_meier(
        retained.withColumn("is_burnout", is_burnout()),
        ["is_burnout"],
        from_day_zero=False,
    )
    return curve.drop("censored")


def channel_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 90-day and 365-day lifetime value of a new customer in each channel."""
    customers = churn_labels(spark, data_dir)
    items = read_table(spark, data_dir, "order_items")
    purchases = (
        lifecycle.valid_purchases(items)
        .select("id", "user_id", "created_at", "sale_price")
        .distinct()
    )
    spending = SkewProfile.of(items, "user_id").join(purchases, customers, "user_id")
    spending = spending.selectExpr(
        CHANNEL,
        "datediff(to_date(created_at), first_purchase_date) AS day",
        "sale_price AS amount",
    )
    return curves.lifetime_value(customers, spending, [CHANNEL])
