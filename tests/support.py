"""Shared test helpers."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from churnspan.schemas import SOURCE_TABLES


def run_sql(sql, data_dir):
    """Run a DuckDB query against the source tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df):
    return df.toArrow().to_pylist()


def write_tables(folder, **tables):
    """Write lists of dicts as Parquet source tables and return the folder path. Missing fields become null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[name]))
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts are equal, ignoring row order and allowing a tolerance for floats."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)

    def sort_key(row):
        return [
            (
                (0, 0)
                if row[n] is None
                else (1, float(f"{row[n]:.7g}") if n in float_columns else row[n])
            )
            for n in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in columns:
            if name in float_columns and None not in (
                actual_row[name],
                expected_row[name],
            ):
                assert math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=tolerance,
                    abs_tol=tolerance,
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == expected_row[name], (
                    name,
                    actual_row,
                    expected_row,
                )


def assert_matches_sql(df, sql, data_dir):
    assert_same_rows(collect_records(df), run_sql(sql, data_dir))


def assert_is_quantile(value, values, probability, relative_error):
    """Assert that ``value`` is in ``values`` with a fractional rank within ``relative_error`` of ``probability``."""
    values = np.asarray(values)
    assert value in values
    assert (values < value).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= value).sum() >= (probability - relative_error) * len(values) - 1


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts. Missing fields become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def read_stored_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


@contextmanager
def setting(spark, name, value):
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_part_files(folder):
    return set(Path(folder).rglob("part-*"))
