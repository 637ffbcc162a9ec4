"""Helpers for rounding, array literals and binary search."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, get, lit, when

_PRE_ROUND_PLACES = 10


def round_half_away(value: Column | str, places: int) -> Column:
    """Round half away from zero, even if floating-point summation error left the value just short of the midpoint."""
    return F.round(F.round(value, _PRE_ROUND_PLACES), places)


def array_literal(values: Iterable[float | str], element_type: str) -> Column:
    """Build a large constant array from a single literal; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def with_searchsorted_index(
    df: DataFrame, name: str, sorted_array: Column, size: int, value: Column
) -> DataFrame:
    """Add a column counting how many of the ``size`` sorted entries are less than ``value``; 0 if ``value`` is null.

    The binary search is unrolled so that Spark can generate code for it. Each step goes through a single-element
    explode, which stops the optimizer from inlining the steps into an exponentially large expression.
    """
    df = df.withColumns({"_probe": value, name: lit(0)})
    for bit in reversed(range(size.bit_length())):
        next_index = col(name) + (1 << bit)
        is_greater = col("_probe") > get(sorted_array, next_index - 1)
        df = df.withColumn(
            name, explode(array(when(is_greater, next_index).otherwise(col(name))))
        )
    return df.drop("_probe")
