"""Base class and helpers for streaming jobs: checkpointing, triggers and ``foreachBatch`` sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnspan.operators.history import KeyedTable
from churnspan.sources.storage import cached, work_scope

# Defaults, applied unless set on the session. RocksDB lets state exceed the executor heap, and no job here
# emits output from a no-data micro-batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Parallelism settings that Spark does not adapt to batch size. Unless set on the session, they use the core count.
_TASK_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in ``folder`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Write any initial state and build the stream writer, given one stream per input table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        conf = self.spark.conf
        defaults = _STATE_SETTINGS | dict.fromkeys(
            _TASK_SETTINGS, self.spark.sparkContext.defaultParallelism
        )
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if conf.get(name, None) is None
        }
        # A query copies the session config on start, so the config can be restored immediately.
        try:
            for name, value in missing_settings.items():
                conf.set(name, value)
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for name in missing_settings:
                conf.unset(name)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def watch(self, *streams: DataFrame, seconds: float) -> None:
        """Poll for new files at the given interval until the query is stopped or the process is interrupted."""
        query = self.start(
            *streams, processingTime=f"{round(seconds * 1000)} milliseconds"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], cache: bool = False
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler``, which must be idempotent and may read the batch multiple times.

    Set ``cache`` if the stream is scored or aggregated upstream, to avoid recomputing that work.
    Checkpoints created by the handler are deleted when it exits.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with work_scope(), cached(batch_df) if cache else nullcontext():
            if cache:
                # Evaluate every partition: stateful operators require it even if ``handler`` skips the batch.
                batch_df.count()
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def build_upsert_writer(
    aggregated_stream: DataFrame, table: KeyedTable, first_batch: int = 0
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into a table with the same keys."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.changes.has(first_batch + batch_id):
            # This batch was committed before a restart, but must still be evaluated to update the aggregation state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(first_batch + batch_id, batch_df)

    return aggregated_stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
