"""Batch-versioned Parquet tables with exactly-once writes.

Each batch is written to its own directory and becomes visible once its commit file exists. A job that
fails mid-write therefore leaves the previous state readable, and rewriting a committed batch is a no-op.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from churnspan.schemas import BIGINT, schema
from churnspan.sources.storage import (
    ManagedFolder,
    exists,
    list_names,
    read_json,
    write_note,
)
from churnspan.sources.tables import create_small_df


class BatchFolder:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._own: dict[int, ManagedFolder] = {}

    def has(self, batch: int) -> bool:
        return exists(self.spark, self._note_path(batch))

    def batches(self, after: int = -1, before: int | None = None) -> Iterator[int]:
        """Return the committed batch IDs strictly between ``after`` and ``before``, newest first."""
        names = list_names(self.spark, self.path)
        batch_ids = sorted(
            (
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            )
        )
        return (
            n
            for n in reversed(batch_ids)
            if n > after and (before is None or n < before) and self.has(n)
        )

    def write(
        self,
        batch: int,
        df: DataFrame,
        metadata: dict | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit a batch with optional metadata, such as a watermark. The row count is recorded under ``rows``."""
        if self.has(batch):
            return
        if not exists(self.spark, self._folder(batch)):
            self._own[batch] = ManagedFolder(self.spark, self._folder(batch))
        observation = Observation()
        observed_df = df.select(*self.columns.names).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.parquet(self._folder(batch), "overwrite", list(partition_by))
        write_note(
            self.spark, self._note_path(batch), (metadata or {}) | observation.get
        )

    def note(self, batch: int) -> dict:
        return read_json(self.spark, self._note_path(batch))

    def note_before(self, batch: int | None = None) -> dict:
        """Return the metadata of the latest commit (before ``batch``, if given), or an empty dict if none exists."""
        previous_batch = next(self.batches(before=batch), None)
        return {} if previous_batch is None else self.note(previous_batch)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches (all by default), with the batch ID in a ``batch`` column."""
        return self._read(
            [
                self._folder(batch)
                for batch in (self.batches() if batch_ids is None else batch_ids)
            ]
        )

    def read_partitions(self, batch: int, column: str, values: set[int]) -> DataFrame:
        """Read selected partitions of a batch without listing the files in its other partitions."""
        partitions = {f"{column}={value}" for value in values}.intersection(
            list_names(self.spark, self._folder(batch))
        )
        return self._read(
            [f"{self._folder(batch)}/{name}" for name in sorted(partitions)]
        )

    def release(self, before: int, keep: Sequence[int] = ()) -> None:
        """Delete earlier batches created by this instance, except ``keep``. Batches from before a restart remain."""
        for batch in [
            batch for batch in self._own if batch < before and batch not in keep
        ]:
            self._own.pop(batch).discard()

    def _read(self, paths: list[str]) -> DataFrame:
        read_schema = schema(self.columns, batch=BIGINT)
        if not paths:
            return create_small_df(self.spark, [], read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*read_schema.names)
        )

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def _note_path(self, batch: int) -> str:
        return f"{self._folder(batch)}/_commit.json"
