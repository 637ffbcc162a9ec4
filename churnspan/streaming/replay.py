"""Backfills that replay a stored table through a streaming job in its original arrival order.

The job stops after each delivery and restarts from its checkpoint for the next, as it would under a scheduler.
An interrupted backfill resumes from the first missing delivery.
"""

import itertools
import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnspan.functions.timing import time_bucket
from churnspan.sources.mart_files import read_lines, restore_files
from churnspan.sources.storage import exists, read_json, write_note
from churnspan.sources.versioned import BatchFolder
from churnspan.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3


def replay_rows(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    n_deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Replay the input tables through the job in ascending ``received_at`` order."""
    spark = job.spark
    input_folders = [
        BatchFolder(spark, f"{job.folder}/inbox/{name}", df.schema)
        for name, df in tables.items()
    ]
    arrival_times = reduce(
        DataFrame.union, (df.select("received_at") for df in tables.values())
    )
    for delivery_id, range_filter in enumerate(
        _build_range_filters(
            job, arrival_times, time_bucket("received_at", 1), n_deliveries
        )
    ):
        for folder, df in zip(input_folders, tables.values()):
            folder.write(delivery_id, df.filter(range_filter))
        job.catch_up(
            *(
                read_parquet_stream(spark, folder.path, folder.columns)
                for folder in input_folders
            )
        )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream existing and new Parquet files found recursively under ``path``."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def replay_files(
    job: StreamJob, archive: DataFrame, n_deliveries: int = DEFAULT_DELIVERIES
) -> None:
    """Replay the CSV files of a line archive into the job's input directory, in groups of whole files."""
    input_dir = f"{job.folder}/inbox"
    files = archive.select("file_name").distinct()
    for delivery_id, range_filter in enumerate(
        _build_range_filters(job, files, F.hash("file_name"), n_deliveries)
    ):
        delivery_dir = f"{input_dir}/delivery-{delivery_id}"
        if not exists(job.spark, f"{delivery_dir}/_delivered.json"):
            restore_files(archive.filter(range_filter), delivery_dir)
            write_note(job.spark, f"{delivery_dir}/_delivered.json", {})
        job.catch_up(read_lines(job.spark.readStream, input_dir))


def _build_range_filters(
    job: StreamJob, df: DataFrame, sort_key: Column, n_ranges: int
) -> list[Column]:
    """Return filters that split ``df`` into up to ``n_ranges`` contiguous ``sort_key`` ranges of similar row count."""
    plan_path = f"{job.folder}/deliveries.json"
    if not exists(job.spark, plan_path):
        positions = df.select(sort_key.alias("position"))
        quantiles = (
            positions.approxQuantile(
                "position", [k / n_ranges for k in range(1, n_ranges)], 0.01
            )
            if n_ranges > 1
            else []
        )
        write_note(job.spark, plan_path, {"cuts": sorted(set(quantiles))})
    bounds = [-math.inf, *read_json(job.spark, plan_path)["cuts"], math.inf]
    return [
        (sort_key > low) & (sort_key <= high)
        for low, high in itertools.pairwise(bounds)
    ]
