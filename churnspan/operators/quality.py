"""Data quality checks on the raw tables, and cohort attrition under the mart's rules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    to_date,
    when,
)

from churnspan.operators import lifecycle, sessions
from churnspan.operators.mart import onboarding_clicks
from churnspan.operators.rules import DEFAULT_RULES
from churnspan.operators.skew import SkewProfile
from churnspan.schemas import CHANNEL
from churnspan.sources.tables import ShopTables


def run_quality_checks(shop: ShopTables) -> DataFrame:
    """Return one row per table and check, with the number of rows matching the check's condition."""
    accounts = shop.users.selectExpr("id AS user_id", "true AS has_account").distinct()
    results = [
        _row_checks(
            "shop_users",
            shop.users,
            null_attribute="age IS NULL OR gender IS NULL OR traffic_source IS NULL",
        ),
        _row_checks(
            "order_items",
            shop.items,
            null_status="status IS NULL",
            null_price="sale_price IS NULL",
        ),
        _row_checks(
            "web_events",
            shop.events,
            null_time="created_at IS NULL",
            null_type="event_type IS NULL",
        ),
        _user_integrity_checks("order_items", shop.items, accounts),
        _user_integrity_checks("web_events", shop.events, accounts),
        _session_checks("web_events", shop.events),
    ]
    return reduce(DataFrame.unionByName, results)


def cohort_attrition(shop: ShopTables) -> DataFrame:
    """Count the accounts remaining per channel after each mart rule, down to those with all behaviour features."""
    shoppers = (
        shop.items.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min(when(~lifecycle.is_reversed(), col("created_at"))).alias(
                "first_purchase_time"
            )
        )
    )
    session_counts = (
        onboarding_clicks(shop.events, shoppers, SkewProfile.of(shop.events, "user_id"))
        .groupBy("user_id")
        .agg(count_distinct("session_id").alias("n_sessions"))
    )
    observed_days = datediff(
        to_date(lifecycle.observation_end(shop.items)), to_date("first_purchase_time")
    )
    return (
        lifecycle.user_attributes(shop.users)
        .join(shoppers.withColumn("has_item", lit(True)), "user_id", "left")
        .join(session_counts, "user_id", "left")
        .withColumn("in_mart", observed_days >= DEFAULT_RULES.followup_days)
        .groupBy(CHANNEL)
        .agg(
            count("*").alias("accounts"),
            count("has_item").alias("with_item"),
            count("first_purchase_time").alias("with_valid_item"),
            count_if("in_mart").alias("in_mart"),
            F.expr("count_if(in_mart AND n_sessions >= 1)").alias("with_session"),
            F.expr("count_if(in_mart AND n_sessions >= 3)").alias(
                "with_three_sessions"
            ),
        )
    )


def _row_checks(table_name: str, df: DataFrame, **conditions: str) -> DataFrame:
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    return _build_report(
        table_name,
        df,
        total="count(*)",
        repeated="count(*) - count(DISTINCT id)",
        **counts,
    )


def _user_integrity_checks(
    table_name: str, df: DataFrame, accounts: DataFrame
) -> DataFrame:
    per_user = df.groupBy("user_id").agg(
        count("*").alias("n"), count_if(sessions.is_late()).alias("n_late")
    )
    return _build_report(
        table_name,
        per_user.join(accounts, "user_id", "left"),
        no_user="sum(n) FILTER (WHERE user_id IS NULL)",
        unknown_user="sum(n) FILTER (WHERE user_id IS NOT NULL AND has_account IS NULL)",
        late="sum(n_late)",
    )


def _session_checks(table_name: str, events: DataFrame) -> DataFrame:
    per_sequence_number = events.groupBy("session_id", "sequence_number").agg(
        count("*").alias("n"),
        F.expr("min(id) < max(id)").alias("clashes"),
        F.min("user_id").alias("least_user"),
        F.max("user_id").alias("greatest_user"),
    )
    per_session = per_sequence_number.groupBy("session_id").agg(
        F.expr("if(min(least_user) < max(greatest_user), sum(n), 0)").alias("shared"),
        F.expr("sum(n) FILTER (WHERE clashes)").alias("clashing"),
    )
    return _build_report(
        table_name,
        per_session,
        shared_session="sum(shared)",
        sequence_clash="sum(clashing)",
    )


def _build_report(table_name: str, df: DataFrame, **counts: str) -> DataFrame:
    totals = df.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in counts.items())
    )
    return totals.withColumn("table_name", lit(table_name)).unpivot(
        "table_name", list(counts), "check_name", "n_rows"
    )
