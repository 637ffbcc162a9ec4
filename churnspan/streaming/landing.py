"""Streaming ingestion jobs for page events and mart CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date, trunc
from pyspark.sql.streaming import DataStreamWriter

from churnspan.operators.sessions import is_late
from churnspan.schemas import CHURNED, MISSING_VELOCITY, VELOCITY, WEB_EVENTS
from churnspan.sources import mart_files
from churnspan.sources.deduplicated import DeduplicatedTable
from churnspan.sources.mart_files import LOADED, REJECTED
from churnspan.sources.versioned import BatchFolder
from churnspan.streaming.job import StreamJob, foreach_batch


class EventLanding(StreamJob):
    """Writes deduplicated page events to web_events, partitioned by date. Quarantines those without an event time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = DeduplicatedTable(
            spark, f"{folder}/web_events.parquet", WEB_EVENTS, "id", "event_date"
        )
        self.quarantine = DeduplicatedTable(
            spark, f"{folder}/quarantine", WEB_EVENTS, "id", "received_quarter"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(stream, self._take_in)

    def read(self) -> DataFrame:
        """Summarize the stored events by date. Quarantined events are grouped under a null date."""
        all_events = self.events.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_events.groupBy("event_date").agg(
            count("*").alias("n_events"),
            count_if(is_late()).alias("n_late"),
            count_if(col("user_id").isNull()).alias("n_anonymous"),
            count_distinct("session_id").alias("n_sessions"),
        )

    def _take_in(self, events: DataFrame, _: int) -> None:
        quarter = trunc(to_date("received_at"), "quarter")
        self.events.append(
            events.filter("created_at IS NOT NULL").withColumn(
                "event_date", to_date("created_at")
            )
        )
        self.quarantine.append(
            events.filter("created_at IS NULL").withColumn("received_quarter", quarter)
        )


class MartFileIngestion(StreamJob):
    """Ingests each new CSV file in a directory exactly once. Expects a stream from ``mart_files.read_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = BatchFolder(spark, f"{folder}/lines", mart_files.SORTED_LINES)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(lines: DataFrame, batch_id: int) -> None:
            self._lines.write(
                batch_id, mart_files.classify_lines(lines), partition_by=["outcome"]
            )

        return foreach_batch(stream, process_batch)

    def mart(self) -> DataFrame:
        return mart_files.get_valid_records(self._lines.read())

    def rejected(self) -> DataFrame:
        return mart_files.get_rejected_lines(self._lines.read())

    def read(self) -> DataFrame:
        """Return ingestion counts for each file."""
        is_loaded = col("outcome") == LOADED
        return (
            self._lines.read()
            .groupBy("file_name")
            .agg(
                count_if(is_loaded).alias("loaded"),
                count_if(col("outcome") == REJECTED).alias("rejected"),
                count_if(is_loaded & (col(CHURNED) == 1)).alias("churned"),
                count_if(is_loaded & (col(VELOCITY) == MISSING_VELOCITY)).alias(
                    "missing_velocity"
                ),
            )
        )
