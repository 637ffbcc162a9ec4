"""Tests for the physical plan properties that determine whether a job scales."""

import math
import re

import pytest

from churnspan.operators import skew
from churnspan.operators.mart import build_mart
from churnspan.plans import features, monitoring, scoring, survival
from churnspan.sources.tables import read_shop
from tests.support import get_physical_plan, setting, read_stored_rows


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield


@pytest.mark.parametrize(
    "job",
    [
        features.source_validation,
        features.cohort_attrition,
        features.churn_threshold_sensitivity,
        features.onboarding_window_sensitivity,
        features.session_density_surges,
        survival.channel_pairwise_logrank,
        survival.feature_logrank_screen,
        survival.channel_lifetime_value,
        scoring.alert_tier_summary,
        monitoring.model_concordance,
        monitoring.model_loss_by_round,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_join_forced_broadcast_or_row_wise_python_udf(
    spark, tiny_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|BatchEvalPython",
        get_physical_plan(job(spark, tiny_dir)),
    )


def test_mart_scans_events_once_with_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(build_mart(read_shop(spark, tiny_dir)))
    [scan] = [line for line in plan.splitlines() if "web_events.parquet" in line]
    assert "IsNotNull(user_id)" in scan
    assert not re.search(r"\b(uri|received_at)\b", scan)
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Arrow", plan)


@pytest.mark.parametrize(
    "job", [features.user_behavior_features, features.onboarding_window_sensitivity]
)
def test_events_are_shuffled_by_session_id_once(spark, tiny_dir, job):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*session_id",
                get_physical_plan(job(spark, tiny_dir)),
            )
        )
        == 1
    )


def test_partition_count_accounts_for_events_replicated_per_window(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(skew, "_SORTED_ROWS", 10)
    plan = get_physical_plan(features.onboarding_window_sensitivity(spark, messy_dir))
    [n_partitions] = re.findall(
        r"Exchange hashpartitioning\(session_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert int(n_partitions) == math.ceil(
        4 * len(read_stored_rows(messy_dir, "web_events")) / 10
    )


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of each intermediate DataFrame that a job checkpoints."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return plans


def whole_mart(spark, data_dir):
    return build_mart(read_shop(spark, data_dir))


@pytest.mark.parametrize(
    "job", [whole_mart, features.session_gaps, features.onboarding_window_sensitivity]
)
def test_skewed_events_are_scanned_once_after_sampling(
    spark, messy_dir, thin_slices, stored_plans, job
):
    final_plan = get_physical_plan(job(spark, messy_dir))
    assert "_slice" in final_plan
    sample_plan, scan_plan = (
        plan for plan in [*stored_plans, final_plan] if "web_events.parquet" in plan
    )
    assert "Sample" in sample_plan and scan_plan.count("web_events.parquet") == 1


def test_customers_are_scored_once_for_normalization_and_segment_map(
    spark, tiny_dir, stored_plans
):
    final_plan = get_physical_plan(scoring.segment_map(spark, tiny_dir))
    assert "".join([*stored_plans, final_plan]).count("ArrowEvalPython") == 1
