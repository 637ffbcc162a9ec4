"""Ingestion of mart CSV files from external systems, which may contain malformed lines.

Spark's CSV reader is too permissive for training data: it accepts ``NaN`` as a number, closes unterminated
quotes and pads short lines. Files are therefore read as text, and each line is validated against a regex
built from the mart schema.
"""

import logging
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, regexp_replace, split, when
from pyspark.sql.streaming import DataStreamReader

from churnspan.schemas import (
    BIGINT,
    BOOLEAN,
    CATEGORICAL_PREDICTORS,
    CHURNED,
    DOUBLE,
    MART,
    TENURE,
    STRING,
    schema,
)
from churnspan.sources.storage import exists

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"
SORTED_LINES = schema(
    MART, file_name=STRING, line_text=STRING, reason=STRING, outcome=STRING
)

_LINES = schema(file_name=STRING, line_text=STRING, is_header=BOOLEAN)
_OPTIONAL_COLUMNS = ("age", *CATEGORICAL_PREDICTORS)
_NUMBER_PATTERNS = {
    BIGINT: r"[+-]?\d++",
    DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_BARE_TEXT = '[^",]*+'
_LINES_PER_PART = 1_000_000


@dataclass(frozen=True)
class MartLoad:
    """The parsed valid records, the rejected lines with their file names, and line counts by outcome."""

    mart: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def load_mart_files(
    spark: SparkSession, path: str, target: str, fallback: str | None = None
) -> MartLoad:
    """Load the CSV lines at ``path`` (or ``fallback`` if it is missing) into ``target``, partitioned by outcome."""
    source = next(
        (
            candidate
            for candidate in (path, fallback)
            if candidate and exists(spark, candidate)
        ),
        None,
    )
    if source is None:
        raise FileNotFoundError(
            f"No mart files at {path}" + (f" or {fallback}" if fallback else "")
        )
    observation = Observation()
    metrics = (
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in (LOADED, REJECTED, SKIPPED)
    )
    classify_lines(read_lines(spark.read, source)).observe(
        observation, *metrics
    ).write.parquet(target, "overwrite", "outcome")
    log.info("Lines of %s: %s", source, observation.get)
    classified_lines = spark.read.schema(SORTED_LINES).parquet(target)
    return MartLoad(
        get_valid_records(classified_lines),
        get_rejected_lines(classified_lines),
        observation.get,
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under ``path``, as a batch or a stream, flagging each file's first line as a header."""
    lines = reader.text(path, recursiveFileLookup=True).selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start = 0 AS in_first_split",
    )
    return lines.mapInArrow(_add_line_metadata, _LINES)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each line from ``read_lines``, with typed values if loaded, or its raw text and a reason if rejected."""
    is_header_or_empty = expr("is_header OR line_text = ''")
    outcome = (
        when(is_header_or_empty, SKIPPED)
        .when(col("reason").isNull(), LOADED)
        .otherwise(REJECTED)
    )
    return (
        lines.withColumn("fields", _fields())
        .withColumns(
            {field.name: _cast_field(position) for position, field in enumerate(MART)}
        )
        .withColumn("reason", _rejection_reason())
        .withColumn("outcome", outcome)
        .withColumn("line_text", expr(f"if(outcome = '{REJECTED}', line_text, NULL)"))
        .select(*SORTED_LINES.names)
    )


def get_valid_records(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.filter(col("outcome") == LOADED).select(*MART.names)


def get_rejected_lines(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.filter(col("outcome") == REJECTED).select(
        "file_name", "line_text", "reason"
    )


def restore_files(archive: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Restore CSV files from a table of archived lines, with one ``file_name=`` partition per file.

    Large files are split into parts that each start with a header, as in Spark's own CSV output.
    """
    lines = archive.selectExpr(
        "file_name",
        "line_no",
        "line_text",
        f"(line_no - 1) div {_LINES_PER_PART} AS part",
    )
    continuation_headers = (
        lines.groupBy("file_name", "part")
        .agg(F.min("line_no").alias("first_line"))
        .filter("first_line > 1")
        .select(
            "file_name",
            "part",
            lit(1).alias("line_no"),
            lit(",".join(MART.names)).alias("line_text"),
        )
    )
    ordered_lines = (
        lines.unionByName(continuation_headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
    )
    ordered_lines.write.mode(mode).option("maxRecordsPerFile", 0).partitionBy(
        "file_name", "part"
    ).text(folder)


def _add_line_metadata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the file name and header flag. Tasks read each split in order, so the header is the first split's first line."""
    seen_paths = set()
    for batch in batches:
        paths = batch["file_path"].dictionary_encode()
        first_split_rows = np.flatnonzero(
            batch["in_first_split"].to_numpy(zero_copy_only=False)
        )
        _, first_indices = np.unique(
            paths.indices.to_numpy()[first_split_rows], return_index=True
        )
        is_header = np.zeros(batch.num_rows, bool)
        for row in first_split_rows[first_indices]:
            is_header[row] = paths[row].as_py() not in seen_paths
            seen_paths.add(paths[row].as_py())
        file_names = pa.array(
            [_parse_file_name(path) for path in paths.dictionary.to_pylist()],
            pa.string(),
        )
        yield pa.record_batch(
            [file_names.take(paths.indices), batch["value"], is_header], _LINES.names
        )


def _parse_file_name(url: str) -> str:
    """Return the file's base name, or the original file name if it is part of a restored file."""
    path = unquote(url)
    partition_match = re.search(r"/file_name=([^/]+)/part=\d+/[^/]+$", path)
    return unquote(partition_match[1]) if partition_match else path.rpartition("/")[2]


def _fields() -> Column:
    """Split a well-formed line into its twelve fields, stripping outer quotes. Malformed lines are left unsplit."""
    patterns = []
    for field in MART:
        number_pattern = _NUMBER_PATTERNS.get(field.dataType)
        patterns.append(
            f'(?:"({number_pattern or _QUOTED_TEXT})?"|({number_pattern or _BARE_TEXT})?)'
        )
    replacement = "\n".join(
        f"${2 * position - 1}${2 * position}" for position in range(1, len(MART) + 1)
    )
    return split(
        regexp_replace("line_text", rf"\A{','.join(patterns)}\z", replacement), "\n"
    )


def _cast_field(position: int) -> Column:
    field = f"nullif(get(fields, {position}), '')"
    dtype = MART[position].dataType
    return expr(
        f"""replace({field}, '""', '"')"""
        if dtype == STRING
        else f"try_cast({field} AS {dtype.simpleString()})"
    )


def _rejection_reason() -> Column:
    """Return the first validation rule that a line fails, or null if it is valid."""
    is_present = {
        name: f"get(fields, {position}) != ''"
        for position, name in enumerate(MART.names)
    }
    numeric_cols = [field.name for field in MART if field.dataType != STRING]
    rules = {
        "malformed": [f"size(fields) = {len(MART)}"],
        "missing_value": [
            is_present[name] for name in MART.names if name not in _OPTIONAL_COLUMNS
        ],
        "number_too_large": [
            f"(NOT {is_present[name]} OR abs(double({name})) < double('infinity'))"
            for name in numeric_cols
        ],
        "impossible_label": [f"{TENURE} >= 0", f"{CHURNED} IN (0, 1)"],
    }
    cases = (
        f"WHEN ({' AND '.join(checks)}) IS NOT TRUE THEN '{reason}'"
        for reason, checks in rules.items()
    )
    return expr(f"CASE {' '.join(cases)} END")
