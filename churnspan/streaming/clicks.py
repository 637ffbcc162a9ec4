"""Streaming signals from page events, which are expected in arrival order.

Device clock skew is unbounded, so the watermark is driven by ``received_at``: once it is two hours
past a given event time, all on-time events up to that time have been received.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from churnspan.functions.timing import (
    fractional_seconds_between,
    to_zoned_timestamp,
    seconds_interval,
    time_bucket,
    timestamp_literal,
)
from churnspan.operators import sessions
from churnspan.operators.sessions import (
    CART_EVENT,
    CLICK_COLUMNS,
    LATE_AFTER_HOURS,
    PRODUCT_EVENT,
    SESSION_KEYS,
)
from churnspan.operators.skew import SkewProfile, deduplicate_within_batches
from churnspan.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    WEB_EVENTS,
    schema,
)
from churnspan.sources.storage import materialize, work_scope
from churnspan.sources.tables import get_max_timestamp
from churnspan.sources.versioned import BatchFolder
from churnspan.streaming.job import StreamJob, foreach_batch

log = logging.getLogger(__name__)

SLACK_SECONDS = 10 * 60
PAUSE_SECONDS = 30 * 60
DENSE_FROM = 4.0
HASTY_SECONDS = 5

_CLICKS = StructType([WEB_EVENTS[name] for name in CLICK_COLUMNS])
# A time range of session clicks with no gap over ``PAUSE_SECONDS``, and the steps in which they were buffered.
_SPANS = schema(
    user_id=BIGINT,
    session_id=STRING,
    burst_start=TIMESTAMP_NTZ,
    burst_end=TIMESTAMP_NTZ,
    steps=ArrayType(BIGINT),
)
_BURSTS = schema(
    user_id=BIGINT,
    session_id=STRING,
    burst_start=TIMESTAMP_NTZ,
    burst_end=TIMESTAMP_NTZ,
    n_events=BIGINT,
    density=DOUBLE,
    cart_velocity=DOUBLE,
    is_dense=BOOLEAN,
    is_hasty=BOOLEAN,
)
_FAST_ADDS = schema(
    product_event_id=BIGINT,
    cart_event_id=BIGINT,
    user_id=BIGINT,
    session_id=STRING,
    cart_time=TIMESTAMP_NTZ,
    delay_seconds=DOUBLE,
)


def filter_on_time_clicks(events: DataFrame) -> DataFrame:
    return (
        sessions.filter_signed_in_events(events)
        .filter(~sessions.is_late())
        .select(*CLICK_COLUMNS)
    )


class SessionOverload(StreamJob):
    """Appends each burst with high click density or fast cart adds exactly once, after the burst closes.

    Clicks in an open burst are buffered once and read back once, when it closes. Until then, micro-batches carry only
    one row per open burst. A session window would hold all its clicks in one state row, which a bot could overflow.

    Files may be up to ``slack_seconds`` out of arrival order. On-time clicks delayed beyond that, whose
    bursts may already have been scored, are written to ``quarantine`` and their count is logged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dense_from: float = DENSE_FROM,
        hasty_seconds: float = HASTY_SECONDS,
        slack_seconds: float = SLACK_SECONDS,
    ):
        super().__init__(spark, folder)
        self._flags = {
            "is_dense": col("density") >= dense_from,
            "is_hasty": col("cart_velocity").between(0, hasty_seconds).eqNullSafe(True),
        }
        self._patience = timedelta(hours=LATE_AFTER_HOURS, seconds=slack_seconds)
        self._flagged = BatchFolder(spark, f"{folder}/bursts", _BURSTS)
        self._open = BatchFolder(spark, f"{folder}/open", _SPANS)
        self._waiting = BatchFolder(spark, f"{folder}/waiting", _CLICKS)
        self.quarantine = BatchFolder(spark, f"{folder}/quarantine", _CLICKS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Micro-batches use even step numbers, reserving the odd ones for a ``close`` after any batch.
        return foreach_batch(
            stream.drop("uri"),
            lambda events, batch_id: self._take_in(events, 2 * batch_id),
        )

    def close(self) -> None:
        """Score the remaining open bursts at the end of the stream."""
        last_step = next(self._open.batches(), None)
        if last_step is not None and last_step % 2 == 0:
            with work_scope():
                self._rate(
                    last_step + 1,
                    self._open.read([last_step]).drop("batch"),
                    self._waiting.read([]).drop("batch"),
                )
            self._open.write(
                last_step + 1, self._open.read([]), self._open.note(last_step)
            )

    def read(self) -> DataFrame:
        return self._flagged.read().drop("batch")

    def _take_in(self, events: DataFrame, step: int) -> None:
        max_received_at = (
            None if self._open.has(step) else get_max_timestamp(events, "received_at")
        )
        if max_received_at is None:
            return
        clicks = filter_on_time_clicks(events).distinct()
        watermark = max_received_at - self._patience
        prev_step = next(self._open.batches(before=step), None)
        if prev_step is not None:
            prev_watermark = datetime.fromisoformat(
                self._open.note(prev_step)["complete_until"]
            )
            clicks = self._without_stragglers(clicks, step, prev_watermark)
            watermark = max(watermark, prev_watermark)
        clicks = materialize(clicks)
        open_bursts = self._open.read([] if prev_step is None else [prev_step]).drop(
            "batch"
        )
        bursts = materialize(
            _merge_spans(_aggregate_bucket_spans(clicks, step).unionByName(open_bursts))
        )

        is_closed = col("burst_end") + seconds_interval(
            PAUSE_SECONDS
        ) < timestamp_literal(watermark)
        self._rate(step, bursts.filter(is_closed), clicks)
        self._waiting.write(step, _inside(clicks, bursts.filter(~is_closed)))
        self._open.write(
            step, bursts.filter(~is_closed), {"complete_until": watermark.isoformat()}
        )
        self._open.release(before=step)
        self._waiting.release(
            before=step, keep=_collect_steps(bursts.filter(~is_closed))
        )

    def _without_stragglers(
        self, clicks: DataFrame, step: int, watermark: datetime
    ) -> DataFrame:
        is_before_watermark = col("created_at") < timestamp_literal(watermark)
        self.quarantine.write(step, clicks.filter(is_before_watermark))
        if n_quarantined := self.quarantine.note(step)["rows"]:
            log.warning(
                "%d clicks came too far out of order and were put in %s",
                n_quarantined,
                self.quarantine.path,
            )
        return clicks.filter(~is_before_watermark)

    def _rate(self, step: int, closed_bursts: DataFrame, new_clicks: DataFrame) -> None:
        buffered_clicks = self._waiting.read(
            [s for s in _collect_steps(closed_bursts) if s < step]
        ).drop("batch")
        clicks = materialize(
            _inside(new_clicks.unionByName(buffered_clicks), closed_bursts)
        )
        burst_keys = [*SESSION_KEYS, "burst_start"]
        window = SkewProfile.of(clicks, *burst_keys, *sessions.CLICK_ORDER).window(
            burst_keys, sessions.CLICK_ORDER
        )
        metrics = sessions.compute_session_metrics(clicks, window, copies_count=False)
        flagged = metrics.withColumns(self._flags).filter("is_dense OR is_hasty")
        self._flagged.write(step, flagged.withColumnRenamed("session_end", "burst_end"))


def _aggregate_bucket_spans(clicks: DataFrame, step: int) -> DataFrame:
    """Return one span per session and ``PAUSE_SECONDS`` bucket. A bucket is too short to hold a burst-ending gap."""
    buckets = clicks.groupBy(
        *SESSION_KEYS, time_bucket("created_at", PAUSE_SECONDS).alias("stretch")
    )
    spans = buckets.agg(
        F.min("created_at").alias("burst_start"), F.max("created_at").alias("burst_end")
    )
    return spans.withColumn("steps", expr(f"array({step}L)")).drop("stretch")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans at most ``PAUSE_SECONDS`` apart. Skew is not a concern, as even long sessions have few spans."""
    window = Window.partitionBy(*SESSION_KEYS).orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            col("burst_start") > prev_max_end + seconds_interval(PAUSE_SECONDS),
        )
        .withColumn("burst_no", count_if("after_pause").over(window))
        .groupBy(*SESSION_KEYS, "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            array_distinct(flatten(collect_list("steps"))).alias("steps"),
        )
        .drop("burst_no")
    )


def _inside(clicks: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return the clicks in ``bursts`` with their ``burst_start``. Joining on time bucket reduces long-session skew."""
    buckets = explode(
        sequence(
            *(
                time_bucket(bound, PAUSE_SECONDS)
                for bound in ("burst_start", "burst_end")
            )
        )
    )
    return (
        clicks.withColumn("stretch", time_bucket("created_at", PAUSE_SECONDS))
        .join(
            bursts.drop("steps").withColumn("stretch", buckets),
            [*SESSION_KEYS, "stretch"],
        )
        .filter("created_at BETWEEN burst_start AND burst_end")
        .select(*CLICK_COLUMNS, "burst_start")
    )


def _collect_steps(bursts: DataFrame) -> list[int]:
    return [step for (step,) in bursts.select(explode("steps")).distinct().collect()]


class FastCartAdds(StreamJob):
    """Appends each cart add that directly follows a product view within seconds, as soon as both have arrived."""

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = HASTY_SECONDS
    ):
        super().__init__(spark, folder)
        self._within_seconds = within_seconds

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        watermark_delay = f"{LATE_AFTER_HOURS} hours 1 second"

        def prepare_clicks(event_type: str) -> DataFrame:
            return (
                deduplicate_within_batches(
                    filter_on_time_clicks(stream).filter(
                        col("event_type") == event_type
                    ),
                    "id",
                )
                .withColumns(
                    {
                        "instant": to_zoned_timestamp("created_at"),
                        "second": time_bucket("created_at", 1),
                    }
                )
                .withWatermark("instant", watermark_delay)
                .dropDuplicates(["id", "instant"])
            )

        # Include the minute in the join key to avoid skew when a session reuses its sequence numbers.
        candidate_minutes = expr(
            f"explode(sequence(second div 60, (second + {self._within_seconds:d}) div 60))"
        )
        join_condition = expr(
            f"""
            cart.user_id = product.user_id AND cart.session_id = product.session_id
            AND cart.sequence_number = try_add(product.sequence_number, 1) AND cart.second div 60 = product.minute
            AND cart.instant >= product.instant
            AND cart.instant <= product.instant + INTERVAL {self._within_seconds} SECONDS"""
        )
        pairs = (
            prepare_clicks(PRODUCT_EVENT)
            .withColumn("minute", candidate_minutes)
            .alias("product")
            .join(prepare_clicks(CART_EVENT).alias("cart"), join_condition)
            .select(
                "product.id",
                "cart.id",
                "cart.user_id",
                "cart.session_id",
                "cart.created_at",
                fractional_seconds_between("product.created_at", "cart.created_at"),
            )
            .toDF(*_FAST_ADDS.names)
        )
        # Spark uses the minimum of a query's watermarks. This branch emits no rows; it only prevents
        # a device whose clock runs ahead from advancing the global watermark past the arrival-time watermark.
        arrival_watermark_stream = (
            stream.select(to_zoned_timestamp("received_at").alias("instant"))
            .withWatermark("instant", watermark_delay)
            .filter("instant < TIMESTAMP '0001-01-01'")
            .select(
                *(
                    lit(None).cast(field.dataType).alias(field.name)
                    for field in _FAST_ADDS
                )
            )
        )
        return (
            pairs.union(arrival_watermark_stream)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/signals")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_FAST_ADDS).parquet(f"{self.folder}/signals")
