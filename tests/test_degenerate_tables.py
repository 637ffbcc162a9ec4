"""Tests for empty tables and zero-variance marts."""

import pytest

from churnspan.plans import (
    features,
    live,
    monitoring,
    preparation,
    scoring,
    scoring_sql,
    survival,
)
from churnspan.schemas import VELOCITY
from tests.shop_data import make_messy_tables
from tests.support import assert_matches_sql, collect_records, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {
        name: rows if name == "model_nodes" else []
        for name, rows in make_messy_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (features.source_validation, 19),
        (features.churn_threshold_sensitivity, 5),
        (features.churn_labels_backfill, 0),
        (features.feature_mart_incremental, 0),
        (preparation.feature_correlations, 21),
        (survival.burnout_logrank_test, 1),
        (survival.feature_concordance, 7),
        (survival.feature_logrank_screen, 0),
        (scoring.raw_customer_rescoring, 0),
        (scoring.dashboard_refresh, 3),
        (scoring.alert_reasons, 0),
        (monitoring.mart_drift_report, 10),
        (monitoring.churn_timing_accuracy, 5),
        (monitoring.feature_importance, 7),
        (monitoring.model_concordance, 1),
        (monitoring.model_partial_loss, 1),
        (live.stream_session_overload, 0),
        (live.stream_followup_triggers, 0),
        (live.stream_critical_entries, 0),
        (live.stream_mart_csv_intake, 0),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_jobs_return_fixed_row_counts_on_empty_tables(spark, empty_dir, job, n_rows):
    assert len(collect_records(job(spark, empty_dir))) == n_rows


def test_scoring_when_every_velocity_is_missing(spark, tmp_path):
    tables = make_messy_tables()
    tables["mart_extract"] = [row | {VELOCITY: 999.0} for row in tables["mart_extract"]]
    data_dir = write_tables(tmp_path, **tables)
    alerts_df = scoring.alert_export(spark, data_dir)
    assert {row[VELOCITY] for row in collect_records(alerts_df)} == {None}
    assert_matches_sql(alerts_df, scoring_sql.ALERT_EXPORT, data_dir)


def test_model_without_splits_yields_null_scores_and_chance_concordance(
    spark, tmp_path
):
    tables = make_messy_tables()
    tables["model_nodes"] = [
        node | {"tree_no": 0} for node in tables["model_nodes"] if node["tree_no"] == 1
    ]
    data_dir = write_tables(tmp_path, **tables)
    scores_and_tiers = {
        tuple(row.values())[-2:]
        for row in collect_records(scoring.alert_export(spark, data_dir))
    }
    assert scores_and_tiers == {(None, "✅ STABLE (Low Risk)")}
    assert {
        row["c_index"]
        for row in collect_records(monitoring.model_concordance(spark, data_dir))
    } == {0.5}
