"""Streaming jobs. Each job replays stored tables as streams, or watches their directories, and returns its output.

Scoring jobs fit the alert scale from the mart and the stored model, or load it from a saved model at ``model_path``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.plans.scoring import Scoring
from churnspan.schemas import SOURCE_TABLES
from churnspan.sources.mart_files import read_lines
from churnspan.sources.storage import new_temp_path
from churnspan.sources.tables import read_table
from churnspan.streaming.alerts import AlertFeed, CriticalEntries, CurrentAlerts
from churnspan.streaming.clicks import SLACK_SECONDS, FastCartAdds, SessionOverload
from churnspan.streaming.job import StreamJob
from churnspan.streaming.landing import EventLanding, MartFileIngestion
from churnspan.streaming.onboarding import OnboardingAlerts
from churnspan.streaming.purchases import FollowupTriggers, Lapses, Lifecycles
from churnspan.streaming.replay import (
    DEFAULT_DELIVERIES,
    read_parquet_stream,
    replay_files,
    replay_rows,
)


@dataclass(frozen=True)
class Feed:
    """Input configuration for a streaming job.

    By default, the stored tables are replayed in ``deliveries`` batches and the job then exits. If ``watch_seconds``
    is set, the job ingests each table's directory and polls for new files at that interval until it is stopped.
    """

    deliveries: int = DEFAULT_DELIVERIES
    watch_seconds: float | None = None

    def run(self, job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
        if self.watch_seconds is None:
            replay_rows(
                job,
                {name: read_table(job.spark, data_dir, name) for name in table_names},
                self.deliveries,
            )
        else:
            streams = (
                read_parquet_stream(
                    job.spark, f"{data_dir}/{name}.parquet", SOURCE_TABLES[name]
                )
                for name in table_names
            )
            job.watch(*streams, seconds=self.watch_seconds)
        return job.read()


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Score each mart update as it arrives, using the alert scale from the last batch run."""
    job = AlertFeed(
        spark,
        output_dir or new_temp_path(spark, "alert-feed"),
        scoring.scale(spark, data_dir),
    )
    return feed.run(job, data_dir, "mart_updates")


def stream_alert_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Upsert each customer's current alert as mart updates arrive."""
    job_dir = output_dir or new_temp_path(spark, "current-alerts")
    job = CurrentAlerts(
        spark,
        job_dir,
        scoring.scale(spark, data_dir),
        read_table(spark, data_dir, "mart_extract"),
    )
    return feed.run(job, data_dir, "mart_updates")


def stream_critical_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Record transitions into the critical tier, so customers who stay critical are not reported again."""
    job_dir = output_dir or new_temp_path(spark, "critical-entries")
    job = CriticalEntries(
        spark,
        job_dir,
        scoring.scale(spark, data_dir),
        read_table(spark, data_dir, "mart_extract"),
    )
    return feed.run(job, data_dir, "mart_updates")


def stream_onboarding_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
    scoring: Scoring = Scoring(),
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Update buyer features, alert tiers and the critical list as purchases and page events arrive."""
    job_dir = output_dir or new_temp_path(spark, "onboarding-alerts")
    users = read_table(spark, data_dir, "shop_users")
    job = OnboardingAlerts(spark, job_dir, scoring.scale(spark, data_dir), users, rules)
    return feed.run(job, data_dir, "order_items", "web_events")


def stream_session_overload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
    slack_seconds: float = SLACK_SECONDS,
) -> DataFrame:
    """Flag session windows with high event density or fast cart adds, which suggest overload or impulse buying."""
    job = SessionOverload(
        spark,
        output_dir or new_temp_path(spark, "session-overload"),
        slack_seconds=slack_seconds,
    )
    feed.run(job, data_dir, "web_events")
    if feed.watch_seconds is None:
        job.close()
    return job.read()


def stream_fast_cart_adds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Detect products added to the cart within five seconds of being viewed."""
    return feed.run(
        FastCartAdds(spark, output_dir or new_temp_path(spark, "fast-cart-adds")),
        data_dir,
        "web_events",
    )


def stream_user_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Track each buyer's first and last valid purchase as order items arrive."""
    return feed.run(
        Lifecycles(spark, output_dir or new_temp_path(spark, "lifecycles")),
        data_dir,
        "order_items",
    )


def stream_churn_lapses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Track each buyer's 90-day inactivity periods and the purchase, if any, that ended each one."""
    return feed.run(
        Lapses(spark, output_dir or new_temp_path(spark, "lapses")),
        data_dir,
        "order_items",
    )


def stream_followup_triggers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Track the day-3 and day-7 follow-up messages due for buyers who stopped spending after day one."""
    job = FollowupTriggers(
        spark, output_dir or new_temp_path(spark, "followup-triggers")
    )
    return feed.run(job, data_dir, "order_items")


def stream_event_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Deduplicate incoming page events, store them partitioned by date, and return daily counts."""
    return feed.run(
        EventLanding(spark, output_dir or new_temp_path(spark, "event-landing")),
        data_dir,
        "web_events",
    )


def stream_mart_csv_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Ingest mart CSV files as they arrive and return load statistics for each file.

    In watch mode, ``data_dir`` is the landing directory for the CSV files.
    """
    job = MartFileIngestion(spark, output_dir or new_temp_path(spark, "mart-intake"))
    if feed.watch_seconds is None:
        replay_files(
            job, read_table(spark, data_dir, "mart_csv_lines"), feed.deliveries
        )
    else:
        job.watch(read_lines(spark.readStream, data_dir), seconds=feed.watch_seconds)
    return job.read()
