"""Purchase lifecycles and the churn labels derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    last_day,
    lead,
    lit,
    to_date,
    trunc,
    when,
)

from churnspan.functions.timing import hours_interval
from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.operators.skew import SkewProfile
from churnspan.schemas import CHANNEL, CHURNED, TENURE


def is_reversed(rules: MartRules = DEFAULT_RULES) -> Column:
    """Check whether an item's purchase was reversed. A null status yields null: neither valid nor reversed."""
    return col("status").isin(*rules.undone_statuses)


def valid_purchases(items: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return the items that have a user ID and a status and were not reversed."""
    return items.filter("user_id IS NOT NULL AND status IS NOT NULL").filter(
        ~is_reversed(rules)
    )


def observation_end(items: DataFrame) -> Column:
    """Return the end of the observation period as a scalar subquery: the latest item timestamp, of any status."""
    return items.agg(F.max("created_at")).scalar()


def user_lifecycle(items: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return the timestamps of each buyer's first and last valid purchase."""
    return (
        valid_purchases(items, rules)
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("first_purchase_time"),
            F.max("created_at").alias("last_purchase_time"),
        )
    )


def user_attributes(users: DataFrame) -> DataFrame:
    return users.selectExpr(
        "id AS user_id", "age", "gender", f"traffic_source AS {CHANNEL}"
    )


def filter_to_onboarding(
    df: DataFrame,
    lifecycle: DataFrame,
    skew: SkewProfile,
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Join events or items to ``lifecycle`` and keep those within the buyer's onboarding window."""
    event_time = col("created_at")
    first_purchase = col("first_purchase_time")
    in_window = event_time <= first_purchase + hours_interval(24 * rules.window_days)
    if rules.lookback_days is not None:
        in_window &= event_time >= first_purchase - hours_interval(
            24 * rules.lookback_days
        )
    return skew.join(
        df.filter("user_id IS NOT NULL AND created_at IS NOT NULL"),
        lifecycle,
        "user_id",
    ).filter(in_window)


def explode_windows(df: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Emit each onboarding row once per window that contains it, with the window length in ``window_days``."""
    return df.withColumn("window_days", explode(lit(list(window_lengths)))).filter(
        "created_at <= first_purchase_time + make_dt_interval(window_days)"
    )


def with_churn_label(
    buyers: DataFrame,
    as_of: Column,
    inactive_days: int | Column = DEFAULT_RULES.inactive_days,
    followup_days: int | Column = DEFAULT_RULES.followup_days,
) -> DataFrame:
    """Keep buyers observed for at least ``followup_days`` and add their churn labels, counting in calendar days.

    A buyer inactive for at least ``inactive_days`` is labelled as churned at their last purchase. All others are
    censored, with tenure measured up to ``as_of``.
    """
    first_date = to_date("first_purchase_time")
    last_date = to_date("last_purchase_time")
    as_of_date = col("_as_of")
    churned = datediff(as_of_date, last_date) >= inactive_days
    tenure = datediff(when(churned, last_date).otherwise(as_of_date), first_date)
    return (
        buyers.withColumn("_as_of", to_date(as_of))
        .filter(datediff(as_of_date, first_date) >= followup_days)
        .withColumns({TENURE: tenure.cast("bigint"), CHURNED: churned.cast("bigint")})
        .drop("_as_of")
    )


def labelled_customers(users: DataFrame, buyers: DataFrame, as_of: Column) -> DataFrame:
    """Return user attributes and churn labels for the ``buyers`` with an account and sufficient follow-up."""
    return user_attributes(users).join(with_churn_label(buyers, as_of), "user_id")


def month_end_labels(items: DataFrame, as_of_date: date | None = None) -> DataFrame:
    """Compute each buyer's point-in-time label at every observed month end, or only the month end ``as_of_date``.

    Purchases are aggregated to one row per buyer and month, which is then forward-filled to every month end
    before the buyer's next active month.
    """
    purchases = valid_purchases(items)
    if as_of_date is not None:
        purchases = purchases.filter(to_date("created_at") <= as_of_date)
    user_window = Window.partitionBy("user_id").orderBy("month")
    active_months = (
        purchases.groupBy(
            "user_id", trunc(to_date("created_at"), "month").alias("month")
        )
        .agg(
            F.min("created_at").alias("earliest"),
            F.max("created_at").alias("last_purchase_time"),
        )
        .withColumn("first_purchase_time", F.min("earliest").over(user_window))
        .withColumn("next_month", lead("month").over(user_window))
        .withColumn("horizon_date", to_date(observation_end(items)))
    )
    month_ends = (
        active_months.withColumn(
            "month",
            expr(
                "explode(sequence(month, coalesce(next_month - 1, horizon_date), INTERVAL 1 MONTH))"
            ),
        )
        .withColumn("as_of_date", last_day("month"))
        .filter("as_of_date <= horizon_date")
    )
    if as_of_date is not None:
        month_ends = month_ends.filter(col("as_of_date") == as_of_date)
    return with_churn_label(month_ends, col("as_of_date")).select(
        "as_of_date", "user_id", TENURE, CHURNED
    )


def threshold_sensitivity(
    items: DataFrame, thresholds: Sequence[int] = (30, 60, 90, 120, 180)
) -> DataFrame:
    """Compute churn metrics per inactivity threshold, including how many buyers reactivated after a longer gap."""
    previous_day = lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    buyers = (
        valid_purchases(items)
        .select("user_id", to_date("created_at").alias("day"))
        .distinct()
        .withColumn("pause", datediff("day", previous_day))
        .groupBy("user_id")
        .agg(
            F.min("day").alias("first_purchase_time"),
            F.max("day").alias("last_purchase_time"),
            F.max("pause").alias("longest_pause"),
        )
    )
    exploded_thresholds = explode(lit(list(thresholds))).alias("inactive_days")
    threshold = col("inactive_days")
    metrics = (
        with_churn_label(
            buyers.select("*", exploded_thresholds),
            observation_end(items),
            threshold,
            threshold,
        )
        .groupBy("inactive_days")
        .agg(
            count("*").alias("eligible"),
            F.sum(CHURNED).alias("churned"),
            avg(CHURNED).alias("churn_rate"),
            avg(TENURE).alias("mean_tenure_days"),
            count_if(col("longest_pause") > threshold).alias("came_back"),
        )
    )
    all_thresholds = items.sparkSession.range(1).select(exploded_thresholds)
    return all_thresholds.join(metrics, "inactive_days", "left").fillna(
        0, ["eligible", "churned", "came_back"]
    )
