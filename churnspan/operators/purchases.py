"""Onboarding purchase features: night purchase ratio, cancel/return rate and first-day spend (burnout) ratio."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    try_divide,
    when,
)

from churnspan.functions.timing import hours_interval
from churnspan.operators.lifecycle import (
    is_reversed,
    filter_to_onboarding,
    user_lifecycle,
)
from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.operators.skew import SkewProfile
from churnspan.schemas import BURNOUT_RATIO, MIDNIGHT_RATIO, CANCEL_RETURN_RATE

# Days after the first purchase on which first-day spenders are contacted.
FOLLOWUP_OFFSETS = (3, 7)


def onboarding_items(items: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return order items within each buyer's onboarding window, regardless of status."""
    return filter_to_onboarding(
        items, user_lifecycle(items, rules), SkewProfile.of(items, "user_id"), rules
    )


def in_first_day(rules: MartRules = DEFAULT_RULES) -> Column:
    return col("created_at") < col("first_purchase_time") + hours_interval(
        rules.first_day_hours
    )


def is_burnout() -> Column:
    """Check whether all of a customer's onboarding spend was on the first day, based on the rounded ratio."""
    return col(BURNOUT_RATIO) == 1.0


def purchase_features(
    items: DataFrame, group_cols: Sequence[str] = (), rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate onboarding items into unrounded night purchase, cancel/return and first-day spend ratios per buyer."""
    return items.groupBy(
        "user_id", "first_purchase_time", "last_purchase_time", *group_cols
    ).agg(
        count("*").alias("n_items"),
        _share(_is_night("created_at", rules)).alias(MIDNIGHT_RATIO),
        _share(is_reversed(rules)).alias(CANCEL_RETURN_RATE),
        _spend_share(when(in_first_day(rules), col("sale_price")), "sale_price").alias(
            BURNOUT_RATIO
        ),
    )


def order_features(items: DataFrame) -> DataFrame:
    """Compute the three ``purchase_features`` ratios from onboarding items under stricter rules.

    Counts orders instead of items, removes duplicates, excludes items before the first purchase, and
    ends the first day after exactly 24 hours.
    """
    is_first_day = col("created_at") <= col("first_purchase_time") + hours_interval(24)
    orders = (
        items.filter("created_at >= first_purchase_time")
        .select(
            "id",
            "user_id",
            "order_id",
            "status",
            "sale_price",
            "created_at",
            "first_purchase_time",
        )
        .distinct()
        .groupBy("user_id", "order_id")
        .agg(
            F.min("created_at").alias("ordered_at"),
            bool_or(is_reversed()).alias("undone"),
            F.sum(when(is_first_day, col("sale_price"))).alias("first_day_spend"),
            F.sum("sale_price").alias("spend"),
        )
    )
    return orders.groupBy("user_id").agg(
        count("*").alias("n_orders"),
        _share(_is_night("ordered_at")).alias("midnight_order_ratio"),
        _share(col("undone")).alias("cancel_return_order_rate"),
        _spend_share("first_day_spend", "spend").alias("first_day_spend_ratio"),
    )


def followup_schedule(
    customers: DataFrame, offsets: Sequence[int] = FOLLOWUP_OFFSETS
) -> DataFrame:
    """Return contact dates for customers whose onboarding spend was all on the first day."""
    return (
        customers.filter(is_burnout())
        .withColumn("day_offset", explode(lit(list(offsets))))
        .selectExpr(
            "user_id",
            "day_offset",
            "date_add(to_date(first_purchase_time), day_offset) AS contact_date",
        )
    )


def _is_night(timestamp_col: str, rules: MartRules = DEFAULT_RULES) -> Column:
    return hour(timestamp_col).isin(*rules.night_hours)


def _share(condition: Column) -> Column:
    return count_if(condition) / count("*")


def _spend_share(numerator: Column | str, denominator: str) -> Column:
    return coalesce(try_divide(F.sum(numerator), F.sum(denominator)), lit(0.0))
