"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ. Nothing here depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours:d} HOURS")


def seconds_interval(seconds: int) -> Column:
    return expr(f"INTERVAL {seconds:d} SECONDS")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return expr(f"cast({end} - {start} AS bigint)")


def fractional_seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return expr(f"cast(cast({end} - {start} AS decimal(18, 6)) AS double)")


def whole_hours_between(start: str, end: str) -> Column:
    """Return the hours from ``start`` to ``end``, truncated toward zero."""
    return expr(f"cast({end} - {start} AS bigint) div 3600")


def to_zoned_timestamp(time_col: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ column to TIMESTAMP, the only type that watermarks accept."""
    return expr(
        f"timestamp_seconds(cast({time_col} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)))"
    )


def time_bucket(time_col: str, width_seconds: int) -> Column:
    """Return a timestamp's bucket index, for fixed-width buckets of ``width_seconds``."""
    return expr(
        f"cast({time_col} - TIMESTAMP_NTZ '0001-01-01' AS bigint) div {width_seconds:d}"
    )


def timestamp_literal(value: datetime | None) -> Column:
    """Convert a collected datetime to a TIMESTAMP_NTZ literal; ``lit`` would shift it by the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")
