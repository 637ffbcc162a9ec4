"""Compare each job that can be expressed in SQL with its reference query."""

import pytest

from churnspan import cli
from churnspan.plans import (
    features,
    features_sql,
    live,
    live_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    survival,
    survival_sql,
)
from tests.support import assert_matches_sql

JOB_SQL_MODULE_PAIRS = [
    (features, features_sql),
    (preparation, preparation_sql),
    (survival, survival_sql),
    (scoring, scoring_sql),
    (monitoring, monitoring_sql),
    (runs, runs_sql),
    (live, live_sql),
]

JOB_SQL_CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for job_module, sql_module in JOB_SQL_MODULE_PAIRS
    for name, job in cli.discover_jobs([job_module]).items()
    if hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_CASES)
def test_job_matches_sql_on_shop_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_CASES)
def test_job_matches_sql_on_messy_tables_with_skewed_keys(
    spark, messy_dir, thin_slices, job, sql
):
    assert_matches_sql(job(spark, messy_dir), sql, messy_dir)
