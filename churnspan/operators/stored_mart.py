"""A persisted mart, updated incrementally from new batches of purchases and events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from churnspan.functions.timing import timestamp_literal
from churnspan.operators.history import KeyedTable
from churnspan.operators.live_features import LiveFeatures
from churnspan.operators.mart import labelled_mart
from churnspan.schemas import (
    CHURNED,
    MART,
    SOURCE_TABLES,
    TENURE,
    TIMESTAMP_NTZ,
    schema,
)
from churnspan.sources.storage import (
    exists,
    list_files,
    read_json,
    work_scope,
    write_note,
)
from churnspan.sources.tables import get_max_timestamp, read_table
from churnspan.sources.versioned import BatchFolder

_INCREMENTAL_SOURCES = ("order_items", "web_events")
_CUSTOMERS_SCHEMA = schema(
    StructType([field for field in MART if field.name not in (TENURE, CHURNED)]),
    first_purchase_time=TIMESTAMP_NTZ,
    last_purchase_time=TIMESTAMP_NTZ,
)


class StoredMart:
    """A customer feature table that records the observation horizon of each batch.

    A batch (or delivery) consists of the source files not yet ingested, so late rows are included regardless of
    their arrival timestamps. Each batch reads only those files and rewrites only the affected customers. A new horizon
    also changes the labels of inactive customers, so labels are computed on read from the stored purchase times.
    If an ingested file is rewritten or removed, the next batch rebuilds the features from scratch.

    The customer table is committed last: after an interruption the mart is unchanged, and the next call resumes the batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.customers = KeyedTable(
            spark, f"{folder}/customers", _CUSTOMERS_SCHEMA, ["user_id"]
        )
        self._held_back = {
            name: BatchFolder(spark, f"{folder}/held/{name}", SOURCE_TABLES[name])
            for name in _INCREMENTAL_SOURCES
        }

    def advance(self, data_dir: str, until: datetime | None = None) -> None:
        """Ingest new source files. Rows received at or after ``until`` are deferred to a later call."""
        users = read_table(self._spark, data_dir, "shop_users")
        for name in _INCREMENTAL_SOURCES:
            read_table(self._spark, data_dir, name)
        batch_id = self.n_deliveries()
        if exists(self._spark, self._plan_path(batch_id)):
            self._take_in(batch_id, users)
            batch_id += 1
        files = {
            name: list_files(self._spark, f"{data_dir}/{name}.parquet")
            for name in ("shop_users", *_INCREMENTAL_SOURCES)
        }
        if (
            not batch_id
            or files != self._plan(batch_id - 1)["files"]
            or self._holds_rows(batch_id - 1, until)
        ):
            # Write the manifest first so that a restart completes the batch with exactly the same rows.
            write_note(
                self._spark,
                self._plan_path(batch_id),
                {"files": files, "until": until and until.isoformat()},
            )
            self._take_in(batch_id, users)

    def n_deliveries(self) -> int:
        return next(self.customers.changes.batches(), -1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current mart, or its snapshot prior to batch ``before``."""
        horizon = lit(self.customers.changes.note_before(before).get("horizon")).cast(
            TIMESTAMP_NTZ
        )
        return labelled_mart(self.customers.read(before), horizon)

    def before_last_delivery(self) -> DataFrame:
        return self.read(before=self.n_deliveries() - 1)

    def _take_in(self, batch_id: int, users: DataFrame) -> None:
        manifest, state = self._plan(batch_id), self.customers.changes.note_before(
            batch_id
        )
        seen_files = self._plan(batch_id - 1)["files"] if batch_id else None
        if seen_files is None or any(
            seen_files[name].items() - manifest["files"][name].items()
            for name in _INCREMENTAL_SOURCES
        ):
            seen_files, state = dict.fromkeys(manifest["files"], {}), {
                "since": batch_id,
                "horizon": None,
            }

        def ingest_source(name: str) -> DataFrame:
            df = (
                self._held_back[name]
                .read([batch_id - 1] if state["since"] < batch_id else [])
                .drop("batch")
            )
            if new_files := sorted(
                manifest["files"][name].keys() - seen_files[name].keys()
            ):
                df = df.unionByName(
                    self._spark.read.schema(SOURCE_TABLES[name]).parquet(*new_files)
                )
            is_before_cutoff = _is_received_before(
                manifest["until"] and datetime.fromisoformat(manifest["until"])
            )
            self._held_back[name].write(batch_id, df.filter(~is_before_cutoff))
            self._held_back[name].release(before=batch_id - 1)
            return df.filter(is_before_cutoff)

        with work_scope():
            items, events = map(ingest_source, _INCREMENTAL_SOURCES)
            features = LiveFeatures(
                self._spark, f"{self._folder}/features/{state['since']}"
            )
            affected_keys = features.take_in(batch_id, items, events)
            if manifest["files"]["shop_users"] != seen_files["shop_users"]:
                affected_keys = []
            if max_created_at := get_max_timestamp(items, "created_at"):
                state["horizon"] = max(
                    max_created_at.isoformat(), state["horizon"] or ""
                )
            self.customers.reconcile(
                batch_id, features.customers(users, affected_keys), affected_keys, state
            )

    def _holds_rows(self, batch_id: int, until: datetime | None) -> bool:
        return any(
            not store.read([batch_id]).filter(_is_received_before(until)).isEmpty()
            for store in self._held_back.values()
        )

    def _plan(self, batch_id: int) -> dict:
        return read_json(self._spark, self._plan_path(batch_id))

    def _plan_path(self, batch_id: int) -> str:
        return f"{self._folder}/deliveries/{batch_id}.json"


def _is_received_before(until: datetime | None) -> Column:
    return col("received_at") < timestamp_literal(until) if until else lit(True)
