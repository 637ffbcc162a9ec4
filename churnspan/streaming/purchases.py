"""Lifecycles, lapses and follow-ups from the stream of purchased items.

Items can arrive years late, so these jobs have no watermark. They publish results and revise them as late data arrives.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    sort_array,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from churnspan.operators.history import HistoryTable, KeyedTable
from churnspan.operators.lifecycle import is_reversed, valid_purchases
from churnspan.operators.purchases import (
    FOLLOWUP_OFFSETS,
    in_first_day,
    onboarding_items,
)
from churnspan.operators.rules import DEFAULT_RULES
from churnspan.operators.skew import KeySet, deduplicate_within_batches
from churnspan.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP_NTZ, schema
from churnspan.sources.storage import materialize
from churnspan.sources.tables import get_max_timestamp
from churnspan.streaming.job import StreamJob, foreach_batch, build_upsert_writer


class Lifecycles(StreamJob):
    """Maintains each buyer's first and last valid purchase times and valid item count.

    Duplicates must not inflate the count however late they arrive, so valid item IDs stay in streaming state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        lifecycle_schema = schema(
            user_id=BIGINT,
            first_purchase_time=TIMESTAMP_NTZ,
            last_purchase_time=TIMESTAMP_NTZ,
            valid_items=BIGINT,
        )
        self._table = KeyedTable(
            spark, f"{folder}/lifecycles", lifecycle_schema, ["user_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        lifecycles = (
            deduplicate_within_batches(
                valid_purchases(stream).select("id", "user_id", "created_at"), "id"
            )
            .dropDuplicates(["id"])
            .groupBy("user_id")
            .agg(
                F.min("created_at").alias("first_purchase_time"),
                F.max("created_at").alias("last_purchase_time"),
                count("*").alias("valid_items"),
            )
        )
        return build_upsert_writer(lifecycles, self._table)

    def read(self) -> DataFrame:
        return self._table.read()


class Lapses(StreamJob):
    """Tracks each period of ``inactive_days`` without a valid purchase, with the reactivation date if any.

    Per-buyer state is the set of purchase dates, which has at most one entry per day and is unaffected by duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inactive_days: int = DEFAULT_RULES.inactive_days,
    ):
        super().__init__(spark, folder)
        self._inactive_days = inactive_days
        lapse_schema = schema(
            last_purchase_date=DATE, churn_date=DATE, return_date=DATE
        )
        self._schedule = _Schedule(
            spark,
            f"{folder}/lapses",
            lapse_schema,
            col("churn_date").cast(TIMESTAMP_NTZ),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        purchase_date = when(
            ~is_reversed() & col("user_id").isNotNull(), to_date("created_at")
        )
        buyers = stream.groupBy("user_id").agg(
            sort_array(collect_set(purchase_date)).alias("dates"),
            F.max("created_at").alias("created_at"),
        )
        return foreach_batch(buyers, self._take_in, cache=True).outputMode("update")

    def read(self) -> DataFrame:
        return self._schedule.due()

    def _take_in(self, buyers: DataFrame, batch_id: int) -> None:
        gaps = expr(f"""transform(dates, (day, i) -> struct(
            day AS last_purchase_date, day + {self._inactive_days:d} AS churn_date, get(dates, i + 1) AS return_date
        ))""")
        lapses = F.filter(
            gaps,
            lambda gap: gap.return_date.isNull() | (gap.return_date > gap.churn_date),
        )
        self._schedule.update(
            batch_id,
            buyers.filter("user_id IS NOT NULL"),
            lapses,
            get_max_timestamp(buyers, "created_at"),
        )


class FollowupTriggers(StreamJob):
    """Tracks the follow-up messages due for new buyers who have spent nothing since their first day.

    A late item can change the first purchase time, so each micro-batch recomputes its buyers from their full history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        item_schema = schema(
            id=BIGINT,
            user_id=BIGINT,
            status=STRING,
            sale_price=DOUBLE,
            created_at=TIMESTAMP_NTZ,
        )
        self._items = HistoryTable(spark, f"{folder}/items", item_schema, "user_id")
        trigger_schema = schema(
            day_offset=INT, due_at=TIMESTAMP_NTZ, first_day_spend=DOUBLE
        )
        self._schedule = _Schedule(
            spark, f"{folder}/triggers", trigger_schema, col("due_at")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            stream.select(*self._items.changes.columns.names), self._take_in
        )

    def read(self) -> DataFrame:
        return self._schedule.due()

    def _take_in(self, items: DataFrame, batch_id: int) -> None:
        self._items.append(batch_id, items.filter("user_id IS NOT NULL").distinct())
        item_history = materialize(
            self._items.read(
                among=[KeySet(self._items.changes.read([batch_id]), "user_id")]
            ).distinct()
        )
        is_repeat_purchase = ~in_first_day() & (col("sale_price") > 0)
        buyers = (
            onboarding_items(
                item_history, replace(DEFAULT_RULES, window_days=max(FOLLOWUP_OFFSETS))
            )
            .groupBy("user_id", "first_purchase_time")
            .agg(
                F.sum(when(in_first_day(), col("sale_price"))).alias("first_day_spend"),
                F.min(when(is_repeat_purchase, col("created_at"))).alias(
                    "spent_again_at"
                ),
            )
        )
        messages = f"""transform(array{FOLLOWUP_OFFSETS}, days -> struct(
            days AS day_offset, first_purchase_time + make_dt_interval(days) AS due_at, first_day_spend))"""
        needs_followup = "first_day_spend > 0 AND (spent_again_at IS NULL OR spent_again_at > message.due_at)"
        triggers = expr(f"filter({messages}, message -> {needs_followup})")
        self._schedule.update(
            batch_id, buyers, triggers, get_max_timestamp(items, "created_at")
        )


class _Schedule:
    """Stores a few scheduled rows per user. A row is due once the max event time across all users reaches its due time.

    Rows are stored in advance, and the max event time is committed with every batch. A row therefore becomes visible
    as soon as it is due, even for an inactive user, and a micro-batch never has to read the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_schema: StructType, due_at: Column
    ):
        self._falls_due = due_at
        self._table = KeyedTable(
            spark,
            path,
            schema(user_id=BIGINT, planned=ArrayType(row_schema)),
            ["user_id"],
        )

    def update(
        self,
        batch_id: int,
        users: DataFrame,
        scheduled_rows: Column,
        max_event_time: datetime | None,
    ) -> None:
        """Upsert the ``scheduled_rows`` array for ``users``, and advance the stored max event time if it is older."""
        if max_event_time is not None:
            metadata = {
                "clock": max(
                    max_event_time.isoformat(),
                    self._table.changes.note_before(batch_id).get("clock", ""),
                )
            }
            self._table.upsert(
                batch_id, users.withColumn("planned", scheduled_rows), metadata
            )

    def due(self) -> DataFrame:
        next_batch_id = next(self._table.changes.batches(), -1) + 1
        max_event_time = lit(
            self._table.changes.note_before(next_batch_id).get("clock")
        ).cast(TIMESTAMP_NTZ)
        return (
            self._table.read(next_batch_id)
            .select("user_id", inline("planned"))
            .filter(self._falls_due <= max_event_time)
        )
