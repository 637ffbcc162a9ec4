"""A Parquet table that deduplicates on append, including redelivered and late-arriving rows."""

import math
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64
from pyspark.sql.types import StructType

from churnspan.functions.timing import timestamp_literal
from churnspan.schemas import DATE, schema
from churnspan.sources.storage import list_names
from churnspan.sources.tables import collect_bounded, create_small_df

_MAX_DATES = 100_000
_ROWS_PER_FILE = 1_000_000
_FILES_PER_TASK = 32


class DeduplicatedTable:
    """A table with a unique ``key`` and a ``received_at`` column, partitioned by a date derived from each row.

    Duplicates are identical in every column. A batch is therefore compared only with existing rows in the same
    date partitions that were received no earlier than its oldest row, so no global state of seen keys is needed.
    Appends are idempotent: retrying a partially written batch adds only the missing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        data_schema: StructType,
        key: str,
        date_column: str,
    ):
        self._spark = spark
        self._path = path
        self._columns = schema(data_schema, **{date_column: DATE})
        self._key = key
        self._date_column = date_column

    def append(self, df: DataFrame) -> None:
        date_stats = df.groupBy(self._date_column).agg(
            F.count("*"), F.min("received_at")
        )
        dates, counts, arrival_times = (
            collect_bounded(date_stats, _MAX_DATES, "dates in one batch")
            .to_pydict()
            .values()
        )
        if not dates:
            return
        row_counts = dict(zip(dates, counts))
        new_rows = df.select(*self._columns.names).distinct()
        if affected_partitions := self._stored_folders() & {
            f"{self._date_column}={day}" for day in dates
        }:
            reader = df.sparkSession.read.schema(
                StructType([self._columns[self._key], self._columns["received_at"]])
            )
            existing_rows = reader.parquet(
                *(f"{self._path}/{name}" for name in sorted(affected_partitions))
            )
            existing_keys = existing_rows.filter(
                col("received_at") >= timestamp_literal(min(arrival_times))
            )
            new_rows = new_rows.join(existing_keys, self._key, "left_anti").select(
                *self._columns.names
            )
        # Use a unique staging directory so this write cannot commit files left behind by a killed write.
        staging_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._by_file(new_rows, row_counts).write.options(**staging_options).parquet(
            self._path, "append", self._date_column
        )

    def read(self) -> DataFrame:
        if not self._stored_folders():
            return create_small_df(self._spark, [], self._columns)
        return self._spark.read.schema(self._columns).parquet(self._path)

    def _by_file(self, df: DataFrame, row_counts: dict[date, int]) -> DataFrame:
        """Repartition to write one file per date, salting dates that have too many rows for a single file."""
        num_partitions = math.ceil(
            sum(row_counts.values()) / _ROWS_PER_FILE
            + len(row_counts) / _FILES_PER_TASK
        )
        is_large = col(self._date_column).isin(
            [day for day, count in row_counts.items() if count > _ROWS_PER_FILE]
        )
        salt = pmod(
            xxhash64(self._key), math.ceil(max(row_counts.values()) / _ROWS_PER_FILE)
        )
        return df.repartition(num_partitions, self._date_column, when(is_large, salt))

    def _stored_folders(self) -> set[str]:
        return {
            name
            for name in list_names(self._spark, self._path)
            if name.startswith(f"{self._date_column}=")
        }
