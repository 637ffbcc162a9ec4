"""Buyer onboarding features, updated incrementally with each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnspan.operators import purchases, sessions
from churnspan.operators.history import HistoryTable, KeyedTable
from churnspan.operators.mart import customer_features, onboarding_clicks
from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.operators.skew import KeySet, SkewProfile
from churnspan.schemas import (
    BEHAVIOUR_FEATURES,
    BIGINT,
    DOUBLE,
    PURCHASE_FEATURES,
    STRING,
    TIMESTAMP_NTZ,
    WEB_EVENTS,
    schema,
)
from churnspan.sources.storage import materialize

_ITEMS_SCHEMA = schema(
    id=BIGINT,
    user_id=BIGINT,
    status=STRING,
    sale_price=DOUBLE,
    created_at=TIMESTAMP_NTZ,
)
_CLICKS_SCHEMA = StructType([WEB_EVENTS[name] for name in sessions.CLICK_COLUMNS])
_VISITS_SCHEMA = schema(user_id=BIGINT, session_id=STRING)
_BUYERS_SCHEMA = schema(
    user_id=BIGINT,
    first_purchase_time=TIMESTAMP_NTZ,
    last_purchase_time=TIMESTAMP_NTZ,
    **dict.fromkeys(PURCHASE_FEATURES, DOUBLE),
)
_SESSIONS_SCHEMA = schema(
    _VISITS_SCHEMA, session_start=TIMESTAMP_NTZ, density=DOUBLE, cart_velocity=DOUBLE
)
_BROWSING_SCHEMA = schema(user_id=BIGINT, **dict.fromkeys(BEHAVIOUR_FEATURES, DOUBLE))


class LiveFeatures:
    """Maintains item and click history, and the per-buyer and per-session tables derived from it.

    Each batch recomputes only the affected buyers and sessions, no matter how late its rows arrive. Writes are
    idempotent per table and batch, so an interrupted batch can safely be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: MartRules = DEFAULT_RULES,
        copies_count: bool = True,
    ):
        self._rules = rules
        self._copies_count = copies_count
        self._items = HistoryTable(spark, f"{folder}/items", _ITEMS_SCHEMA, "user_id")
        self._clicks = HistoryTable(
            spark, f"{folder}/clicks", _CLICKS_SCHEMA, "session_id"
        )
        self._visits = HistoryTable(
            spark, f"{folder}/visits", _VISITS_SCHEMA, "user_id"
        )
        self._buyers = KeyedTable(
            spark, f"{folder}/buyers", _BUYERS_SCHEMA, ["user_id"]
        )
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", _SESSIONS_SCHEMA, sessions.SESSION_KEYS
        )
        self._browsing = KeyedTable(
            spark, f"{folder}/browsing", _BROWSING_SCHEMA, ["user_id"]
        )

    def take_in(self, batch: int, items: DataFrame, events: DataFrame) -> list[KeySet]:
        """Ingest items and events. Return key sets of users whose features changed, or no filter on the first batch."""
        is_first_batch = not self._items.changes.note_before(batch)
        items = items.filter("user_id IS NOT NULL").select(*_ITEMS_SCHEMA.names)
        clicks = sessions.filter_signed_in_events(events).select(*_CLICKS_SCHEMA.names)
        # Only the first batch is read as stored. For later ones, any deduplication follows the union with earlier rows.
        for history, df in ((self._items, items), (self._clicks, clicks)):
            history.append(batch, self._counted(df) if is_first_batch else df)
        self._visits.append(
            batch,
            self._clicks.changes.read([batch])
            .select(*sessions.SESSION_KEYS)
            .distinct(),
        )

        def get_changed_users(*tables: HistoryTable) -> list[KeySet]:
            return (
                []
                if is_first_batch
                else [
                    KeySet.of(
                        "user_id", *(table.changes.read([batch]) for table in tables)
                    )
                ]
            )

        self._update_buyers(batch, get_changed_users(self._items))
        self._update_sessions(
            batch, [] if is_first_batch else [self._touched_sessions(batch)]
        )
        self._update_browsing(batch, get_changed_users(self._sessions))
        return get_changed_users(self._buyers, self._browsing)

    def customers(self, users: DataFrame, key_sets: Sequence[KeySet] = ()) -> DataFrame:
        """Return ``customer_features`` for the buyers who have an account in ``users``."""
        return customer_features(
            users,
            self._buyers.read(among=key_sets),
            self._browsing.read(among=key_sets),
        )

    def _update_buyers(self, batch: int, user_keys: list[KeySet]) -> None:
        items = purchases.onboarding_items(
            self._recalled(self._items, batch, user_keys), self._rules
        )
        self._buyers.upsert(
            batch, purchases.purchase_features(items, rules=self._rules)
        )

    def _touched_sessions(self, batch: int) -> KeySet:
        """Return the IDs of sessions that have new clicks or belong to buyers whose onboarding window changed."""
        updated = self._buyers.changes.read([batch])
        previous = self._buyers.read(batch, [KeySet(updated, "user_id")])
        affected_users = KeySet(
            updated.join(previous, ["user_id", "first_purchase_time"], "left_anti"),
            "user_id",
        )
        return KeySet.of(
            "session_id",
            self._visits.changes.read([batch]),
            self._visits.read(batch, [affected_users]),
        )

    def _update_sessions(self, batch: int, session_keys: list[KeySet]) -> None:
        """Recompute affected sessions in full, for all their users, since one user's click can follow another's."""
        events = self._recalled(self._clicks, batch, session_keys)
        user_keys = [KeySet(events, "user_id")] if session_keys else []
        skew = sessions.profile_event_skew(events)
        clicks = onboarding_clicks(
            events, self._buyers.read(among=user_keys), skew, self._rules
        )
        session_metrics = sessions.compute_session_metrics(
            clicks, sessions.build_click_window(skew)
        )
        self._sessions.reconcile(batch, session_metrics, user_keys + session_keys)

    def _update_browsing(self, batch: int, user_keys: list[KeySet]) -> None:
        sessions_df = (
            materialize(self._sessions.read(among=user_keys))
            if user_keys
            else self._sessions.read()
        )
        window = sessions.build_user_session_window(
            SkewProfile.of(sessions_df, *sessions.SESSION_KEYS, "session_start")
        )
        self._browsing.reconcile(
            batch, sessions.compute_behaviour_features(sessions_df, window), user_keys
        )

    def _recalled(
        self, history: HistoryTable, batch: int, key_sets: list[KeySet]
    ) -> DataFrame:
        """Read all rows for the keys a batch affects. Its own rows already match, so only earlier ones are looked up."""
        if not key_sets:
            return history.read()
        batch_df = (
            history.changes.read([batch])
            .drop("batch")
            .dropna(subset=[keys.key for keys in key_sets])
        )
        return materialize(
            self._counted(history.read(batch, key_sets).unionByName(batch_df))
        )

    def _counted(self, df: DataFrame) -> DataFrame:
        return df if self._copies_count else df.distinct()
