"""Jobs that transform the shop's raw tables into labels, features and the customer mart."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from churnspan.operators import lifecycle, mart, purchases, quality, sessions
from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.operators.skew import SkewProfile
from churnspan.operators.stored_mart import StoredMart
from churnspan.schemas import CHANNEL, CHURNED, MART, PURCHASE_FEATURES, TENURE
from churnspan.sources.csv_export import read_csv, write_csv
from churnspan.sources.storage import new_temp_path
from churnspan.sources.tables import get_max_timestamp, read_shop, read_table


def feature_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the customer mart, write it as CSV under ``mart``, and return the written rows."""
    path = f"{output_dir or new_temp_path(spark, 'feature-mart')}/mart"
    write_csv(mart.build_mart(read_shop(spark, data_dir), rules), path)
    return read_csv(spark, path, MART)


def feature_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_days: int = 30,
) -> DataFrame:
    """Load the mart without the rows received in the last ``delivery_days``, then merge those rows incrementally.

    If the mart already exists, only files added since its last update are merged. Each customer's
    previous label is returned with the current row to show which customers the batch affected.
    """
    stored_mart = StoredMart(spark, output_dir or new_temp_path(spark, "stored-mart"))
    if not stored_mart.n_deliveries() and (
        max_ts := get_max_timestamp(
            read_table(spark, data_dir, "order_items"), "received_at"
        )
    ):
        stored_mart.advance(data_dir, until=max_ts - timedelta(days=delivery_days))
    stored_mart.advance(data_dir)
    previous_labels = stored_mart.before_last_delivery().selectExpr(
        "user_id", f"{TENURE} AS previous_{TENURE}", f"{CHURNED} AS previous_{CHURNED}"
    )
    return stored_mart.read().join(previous_labels, "user_id", "left")


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source schemas and count duplicates, missing values, late rows and inconsistent sessions."""
    return quality.run_quality_checks(read_shop(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts remaining at each stage of the mart's eligibility funnel, per channel."""
    return quality.cohort_attrition(read_shop(spark, data_dir))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first and last valid purchase times, along with the observation horizon."""
    items = read_table(spark, data_dir, "order_items")
    return lifecycle.user_lifecycle(items).withColumn(
        "horizon_time", lifecycle.observation_end(items)
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tenure and churn flag of each mart customer from purchases only."""
    users = read_table(spark, data_dir, "shop_users")
    items = read_table(spark, data_dir, "order_items")
    return lifecycle.labelled_customers(
        users, lifecycle.user_lifecycle(items), lifecycle.observation_end(items)
    ).selectExpr(
        "user_id",
        "age",
        "gender",
        CHANNEL,
        "to_date(first_purchase_time) AS first_purchase_date",
        "to_date(last_purchase_time) AS last_purchase_date",
        TENURE,
        CHURNED,
    )


def churn_labels_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month_end: date | None = None,
) -> DataFrame:
    """Backfill labels for every past month end under ``labels``, or overwrite only the ``month_end`` partition."""
    path = f"{output_dir or new_temp_path(spark, 'label-history')}/labels"
    labels = lifecycle.month_end_labels(
        read_table(spark, data_dir, "order_items"), month_end
    )
    if month_end is None:
        labels.hint("rebalance", "as_of_date").write.parquet(
            path, "overwrite", "as_of_date"
        )
    else:
        labels.drop("as_of_date").write.parquet(
            f"{path}/as_of_date={month_end.isoformat()}", "overwrite"
        )
    return spark.read.schema(labels.schema).parquet(path).select(*labels.columns)


def churn_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rates for inactivity thresholds of 30 to 180 days against the default of 90."""
    return lifecycle.threshold_sensitivity(read_table(spark, data_dir, "order_items"))


def onboarding_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers' onboarding page events, each with the next event's type and the time until it."""
    clicks, skew_profile = _load_onboarding_clicks(spark, data_dir)
    return sessions.build_clickstream(clicks, sessions.build_click_window(skew_profile))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event density and cart velocity of each onboarding session."""
    clicks, skew_profile = _load_onboarding_clicks(spark, data_dir)
    metrics = sessions.compute_session_metrics(
        clicks, sessions.build_click_window(skew_profile)
    )
    return metrics.select(
        *sessions.SESSION_KEYS, "session_start", "n_events", "density", "cart_velocity"
    )


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each buyer's onboarding sessions and compute the hours between consecutive session starts."""
    clicks, skew_profile = _load_onboarding_clicks(spark, data_dir)
    window = sessions.build_user_session_window(skew_profile)
    return sessions.with_session_gap(
        window.row_number(sessions.get_session_starts(clicks), "session_no"), window
    )


def user_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's three browsing features for each buyer with an onboarding session."""
    clicks, skew_profile = _load_onboarding_clicks(spark, data_dir)
    metrics = sessions.compute_session_metrics(
        clicks, sessions.build_click_window(skew_profile)
    )
    return mart.round_features(
        sessions.compute_behaviour_features(
            metrics, sessions.build_user_session_window(skew_profile)
        )
    )


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's three purchase features for each buyer."""
    onboarding_items = purchases.onboarding_items(
        read_table(spark, data_dir, "order_items")
    )
    return mart.round_features(purchases.purchase_features(onboarding_items)).select(
        "user_id", "n_items", *PURCHASE_FEATURES
    )


def order_level_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase features over orders instead of items, with a first day of exactly 24 hours."""
    return purchases.order_features(
        purchases.onboarding_items(read_table(spark, data_dir, "order_items"))
    )


def onboarding_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six features over windows of 7, 14, 30 and 60 days to show how early they stabilize."""
    items = read_table(spark, data_dir, "order_items")
    events = read_table(spark, data_dir, "web_events")
    return mart.features_by_window(items, events)


def followup_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule two follow-up messages for each customer whose entire onboarding spend was on their first day."""
    users = read_table(spark, data_dir, "shop_users")
    items = read_table(spark, data_dir, "order_items")
    return purchases.followup_schedule(
        mart.customers_with_purchase_features(users, items)
    )


def session_density_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions with event density far above the customer's prior average, a sign they may need help."""
    return sessions.detect_density_surges(read_table(spark, data_dir, "web_events"))


def approx_session_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate thresholds for the real-time overload alerts from each month's most extreme sessions."""
    return sessions.compute_monthly_thresholds(
        read_table(spark, data_dir, "web_events")
    )


def _load_onboarding_clicks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SkewProfile]:
    items = read_table(spark, data_dir, "order_items")
    events = read_table(spark, data_dir, "web_events")
    skew_profile = sessions.profile_event_skew(events)
    return (
        mart.onboarding_clicks(events, lifecycle.user_lifecycle(items), skew_profile),
        skew_profile,
    )
