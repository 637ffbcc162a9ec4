"""Streaming alerts from mart row updates, scored on a fixed scale from the last batch run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_date, trunc
from pyspark.sql.streaming import DataStreamWriter

from churnspan.operators.alerts import LEVEL, SCORE, AlertScale
from churnspan.operators.history import HistoryTable, KeyedTable
from churnspan.operators.skew import KeySet, SkewProfile
from churnspan.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, schema
from churnspan.sources.deduplicated import DeduplicatedTable
from churnspan.sources.storage import materialize
from churnspan.streaming.job import StreamJob, foreach_batch, build_upsert_writer

_UPDATE_SCHEMA = schema(update_id=BIGINT, user_id=BIGINT, published_at=TIMESTAMP_NTZ)
_PREDICTION_SCHEMA = schema(predicted_risk_score=DOUBLE, alert_level=STRING)
_SCORED_SCHEMA = schema(_UPDATE_SCHEMA, _PREDICTION_SCHEMA, received_at=TIMESTAMP_NTZ)
_VERSION_ORDER = ("published_at", "update_id")


class AlertFeed(StreamJob):
    """Appends one scored row per update to the ``alerts`` table."""

    def __init__(self, spark: SparkSession, folder: str, scale: AlertScale):
        super().__init__(spark, folder)
        self._scale = scale
        self._alerts = DeduplicatedTable(
            spark, f"{folder}/alerts", _SCORED_SCHEMA, "update_id", "month"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        month = trunc(to_date("published_at"), "month").alias("month")
        scored = self._scale.alerts(stream).select(*_SCORED_SCHEMA.names, month)
        return foreach_batch(
            scored, lambda updates, _: self._alerts.append(updates), cache=True
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("received_at", "month")


class CurrentAlerts(StreamJob):
    """Maintains one alert per customer from their latest update, falling back to ``mart``.

    Each customer's latest version is held in streaming state, so a micro-batch upserts its rows without
    reading the table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scale: AlertScale, mart: DataFrame
    ):
        super().__init__(spark, folder)
        self._scale = scale
        self._starting = _with_null_version(scale.alerts(mart))
        table_schema = schema(
            schema(user_id=BIGINT, update_id=BIGINT, published_at=TIMESTAMP_NTZ),
            _PREDICTION_SCHEMA,
        )
        self._table = KeyedTable(spark, f"{folder}/current", table_schema, ["user_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._table.upsert(0, self._starting)
        latest_version = F.max(struct(*_VERSION_ORDER, SCORE, LEVEL)).alias("newest")
        latest_alerts = (
            self._scale.alerts(stream)
            .groupBy("user_id")
            .agg(latest_version)
            .select("user_id", "newest.*")
        )
        return build_upsert_writer(latest_alerts, self._table, first_batch=1)

    def read(self) -> DataFrame:
        return self._table.read()


class CriticalEntries(StreamJob):
    """Tracks the updates that moved a customer into the critical tier.

    A late update can fall between any two earlier ones. Each micro-batch therefore reads the version history of
    the affected customers, recomputes their transitions, and writes only the changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scale: AlertScale, mart: DataFrame
    ):
        super().__init__(spark, folder)
        self._scale = scale
        # The initial score has a null version, so it sorts before the customer's updates.
        self._starting = _with_null_version(scale.alerts(mart))
        self._versions = HistoryTable(
            spark,
            f"{folder}/versions",
            schema(_UPDATE_SCHEMA, predicted_risk_score=DOUBLE),
            "user_id",
        )
        entries_schema = schema(
            _UPDATE_SCHEMA, previous_score=DOUBLE, predicted_risk_score=DOUBLE
        )
        self.entries = KeyedTable(
            spark, f"{folder}/entries", entries_schema, ["user_id", "update_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._versions.start_with(self._starting)
        return foreach_batch(
            self._scale.alerts(stream).select(*_UPDATE_SCHEMA.names, SCORE),
            self._take_in,
        )

    def read(self) -> DataFrame:
        return self.entries.read()

    def _take_in(self, updates: DataFrame, batch_id: int) -> None:
        self._versions.append(batch_id + 1, updates.distinct())
        affected_keys = [KeySet(self._versions.changes.read([batch_id + 1]), "user_id")]
        versions = materialize(self._versions.read(among=affected_keys).distinct())
        window = SkewProfile.of(versions, *_UPDATE_SCHEMA.names).window(
            ["user_id"], _VERSION_ORDER
        )
        threshold = self._scale.tiers.critical_from
        entries = (
            window.lag(versions, {"previous_score": SCORE})
            .filter(isnotnull("update_id") & (col(SCORE) >= threshold))
            .filter(isnull("previous_score") | (col("previous_score") < threshold))
        )
        self.entries.reconcile(batch_id, entries, affected_keys)


def _with_null_version(alerts: DataFrame) -> DataFrame:
    return alerts.withColumns(
        {name: lit(None).cast(_UPDATE_SCHEMA[name].dataType) for name in _VERSION_ORDER}
    )
