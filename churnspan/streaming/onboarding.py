"""Streaming alerts computed directly from purchases and page events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from churnspan.operators.alerts import CRITICAL, LEVEL, AlertScale
from churnspan.operators.history import KeyedTable
from churnspan.operators.live_features import LiveFeatures
from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.schemas import BIGINT, DOUBLE, FEATURES, STRING, TIMESTAMP_NTZ, schema
from churnspan.streaming.job import StreamJob, foreach_batch

_ALERTS_SCHEMA = schema(
    schema(
        user_id=BIGINT,
        first_purchase_time=TIMESTAMP_NTZ,
        **dict.fromkeys(FEATURES, DOUBLE),
    ),
    predicted_risk_score=DOUBLE,
    alert_level=STRING,
)


class OnboardingAlerts(StreamJob):
    """Maintains each buyer's features and alert tier from their first purchase, plus a table of ``critical`` buyers.

    Late rows are always accepted and duplicates count once, so arrival order and stream lag do not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scale: AlertScale,
        users: DataFrame,
        rules: MartRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self._scale, self._users = scale, users
        self._features = LiveFeatures(
            spark, f"{folder}/features", rules, copies_count=False
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, ["user_id"]
        )
        self.critical = KeyedTable(
            spark, f"{folder}/critical", _ALERTS_SCHEMA, ["user_id"]
        )

    def writer(self, items: DataFrame, events: DataFrame) -> DataStreamWriter:
        items = items.selectExpr("struct(*) AS item")
        events = events.drop("uri").selectExpr("struct(*) AS event")
        return foreach_batch(
            items.unionByName(events, allowMissingColumns=True), self._take_in
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        items, events = (
            batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in ("item", "event")
        )
        affected_keys = self._features.take_in(batch_id, items, events)
        self._alerts.upsert(
            batch_id,
            self._scale.alerts(self._features.customers(self._users, affected_keys)),
        )
        self.critical.reconcile(
            batch_id,
            self._alerts.changes.read([batch_id]).filter(col(LEVEL) == CRITICAL),
            affected_keys,
        )
