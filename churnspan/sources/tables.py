"""Source table readers, and helpers for moving small results between Spark and the Python driver."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from churnspan.schemas import SOURCE_TABLES, TIMESTAMP_NTZ
from churnspan.sources.storage import exists


class SchemaMismatch(ValueError):
    """Raised when a source table is missing a declared column or stores it with a different type."""


class ShopTables(NamedTuple):
    users: DataFrame
    items: DataFrame
    events: DataFrame

    def where(self, condition: Column) -> "ShopTables":
        """Filter items and events by ``condition``, leaving users unchanged."""
        return ShopTables(
            self.users, self.items.filter(condition), self.events.filter(condition)
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema.

    The Parquet reader would fill a missing column with nulls, so the stored schema is validated first.
    Timezone-aware timestamps are accepted and read as UTC.
    """
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(f"Table {name} not found at {path}")
    expected_schema = SOURCE_TABLES[name]
    actual_types = {
        field.name: field.dataType for field in spark.read.parquet(path).schema
    }
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            raise SchemaMismatch(f"Table {name} lacks the column {field.name}")
        if field.dataType != (
            TIMESTAMP_NTZ if actual_type == TimestampType() else actual_type
        ):
            raise SchemaMismatch(
                f"Column {name}.{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return (
        spark.read.schema(expected_schema)
        .parquet(path)
        .selectExpr(*expected_schema.names)
    )


def read_shop(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the three raw shop tables: users, order items and web events."""
    return ShopTables(
        *(
            read_table(spark, data_dir, name)
            for name in ("shop_users", "order_items", "web_events")
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per predictor or trial."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table. Raise rather than truncate if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return table


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    return df.agg(F.max(timestamp_col)).first()[0]


def write_report(summary: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at ``path`` with a small result, such as one row per predictor, in a single file."""
    summary.repartition(1).write.parquet(path, "overwrite")
