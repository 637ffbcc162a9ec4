import numpy as np
import pytest

from churnspan.functions.resampling import draw_poisson
from churnspan.operators.concordance import (
    bootstrap_concordance,
    concordance,
    concordance_bounds,
)
from churnspan.plans import monitoring, monitoring_sql
from churnspan.schemas import BIGINT, DOUBLE, STRING, schema
from churnspan.sources.tables import create_small_df
from tests import brute_force
from tests.remission_data import make_remission_df
from tests.support import collect_records, run_sql, setting

CUSTOMER_SCHEMA = schema(
    team=STRING, tenure_days=BIGINT, is_churned=BIGINT, risk=DOUBLE
)


def make_random_customers(size, seed=0):
    """Generate customer column arrays, with about a third of the rows tied on risk and a third tied on tenure."""
    rng = np.random.default_rng(seed)
    risk = np.where(
        rng.random(size) < 1 / 3,
        rng.choice([0.0, -0.0], size),
        rng.normal(size=size).round(3),
    )
    tenure = np.where(
        rng.random(size) < 1 / 3, 0, rng.exponential(40 * np.exp(-risk)).astype(int)
    )
    tenure[0] = 2**62
    return (
        rng.choice(np.array(["a", "b", "", None]), size),
        tenure,
        rng.random(size) < 0.6,
        risk,
    )


def make_customers_df(spark, team, tenure, churned, risk):
    return create_small_df(
        spark,
        zip(team, tenure.tolist(), churned.astype(int).tolist(), risk.tolist()),
        CUSTOMER_SCHEMA,
    )


def counts(row):
    return row["concordant"], row["tied"], row["comparable"]


def test_remission_trial(spark):
    [row] = collect_records(concordance(make_remission_df(spark), "placebo"))
    assert counts(row) == (335, 314, 713)
    assert row["c_index"] == pytest.approx(0.690042, abs=1e-6)


def test_tied_tenures_are_comparable_only_between_churned_and_censored(spark):
    rows = [
        ("", 1, 1, 5.0),
        ("", 2, 1, 3.0),
        ("", 2, 1, 1.0),
        ("", 2, 0, 3.0),
        ("", 3, 0, 2.0),
    ]
    assert counts(
        collect_records(
            concordance(create_small_df(spark, rows, CUSTOMER_SCHEMA), "risk")
        )[0]
    ) == (5, 1, 8)


@pytest.mark.parametrize(("ranges", "batch_rows"), [(1, 7), (5, 10_000), (140, 3)])
def test_counts_are_exact_for_any_partition_count_and_batch_size(
    spark, ranges, batch_rows
):
    team, tenure, churned, risk = customers = make_random_customers(1500)
    with (
        setting(spark, "spark.sql.shuffle.partitions", ranges),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows),
    ):
        actual = collect_records(
            concordance(make_customers_df(spark, *customers), "risk", ["team"])
        )
    assert len(actual) == len(set(team))
    for row in actual:
        team_mask = team == row["team"]
        assert counts(row) == brute_force.count_pairs(
            tenure[team_mask], churned[team_mask], risk[team_mask]
        )


def test_returns_null_c_index_without_comparable_pairs(spark):
    empty_df = create_small_df(spark, [], CUSTOMER_SCHEMA)
    expected = {
        "n_rows": 0,
        "concordant": 0,
        "tied": 0,
        "comparable": 0,
        "c_index": None,
    }
    assert collect_records(concordance(empty_df, "risk")) == [expected]
    assert collect_records(
        concordance(empty_df, "risk", ["team"], always=[(None,)])
    ) == [{"team": None} | expected]
    assert [tuple(row) for row in concordance_bounds(empty_df, "risk").collect()] == [
        (0, None, None, None)
    ]
    [row] = collect_records(
        bootstrap_concordance(
            create_small_df(spark, [("", 1, 0, 1.0), ("", 2, 0, 2.0)], CUSTOMER_SCHEMA),
            "risk",
        )
    )
    assert list(row.values()) == [200, None, None, None, None]


def test_bounds_contain_exact_c_index(spark, roomy_dir):
    exact_rows = run_sql(monitoring_sql.MODEL_CONCORDANCE, roomy_dir)
    exact_by_group = {
        (row["scope"], row["acquisition_channel"]): row for row in exact_rows
    }
    approx_rows = collect_records(monitoring.approx_concordance(spark, roomy_dir))
    assert len(approx_rows) == len(exact_by_group)
    for row in approx_rows:
        expected = exact_by_group[row["scope"], row["acquisition_channel"]]
        assert row["comparable"] == expected["comparable"]
        assert (
            row["c_lower"]
            <= expected["c_index"]
            <= row["c_upper"]
            <= row["c_lower"] + 0.01
        )
        assert row["c_index"] == pytest.approx((row["c_lower"] + row["c_upper"]) / 2)


def test_bounds_are_exact_for_group_within_single_bucket(spark):
    team, tenure, churned, risk = make_random_customers(20_000)
    team[:] = "wide"
    team[:12], risk[:12] = None, 0.7001 + np.arange(12) * 1e-9
    bounds_df = concordance_bounds(
        make_customers_df(spark, team, tenure, churned, risk), "risk", ["team"]
    )
    bounds_by_team = {row["team"]: row for row in collect_records(bounds_df)}
    concordant, _, comparable = brute_force.count_pairs(
        tenure[:12], churned[:12], risk[:12]
    )
    assert (
        bounds_by_team[None]["c_lower"]
        == bounds_by_team[None]["c_upper"]
        == concordant / comparable
    )
    assert (
        0
        < bounds_by_team["wide"]["c_upper"] - bounds_by_team["wide"]["c_lower"]
        <= 0.01
    )


def test_bootstrap_agrees_with_resampling_customers(spark):
    _, tenure, churned, risk = customers = make_random_customers(600)

    def compute_c_index(weights):
        concordant, tied, comparable = brute_force.count_pairs(
            tenure, churned, risk, weights
        )
        return (concordant + tied / 2) / comparable

    rng = np.random.default_rng(1)
    std_error = np.std(
        [
            compute_c_index(np.bincount(rng.integers(600, size=600), minlength=600))
            for _ in range(400)
        ]
    )
    [row] = collect_records(
        bootstrap_concordance(make_customers_df(spark, *customers), "risk")
    )
    assert row["c_index"] == compute_c_index(None)
    assert row["std_error"] == pytest.approx(std_error, rel=0.2)
    assert row["c_lower"] == pytest.approx(
        row["c_index"] - 1.96 * std_error, abs=std_error
    )
    assert row["c_upper"] == pytest.approx(
        row["c_index"] + 1.96 * std_error, abs=std_error
    )
    reordered_df = make_customers_df(
        spark, *(column[::-1] for column in customers)
    ).repartition(3)
    assert collect_records(bootstrap_concordance(reordered_df, "risk")) == [row]


@pytest.mark.parametrize("mean", [1, 7, 10**9])
def test_poisson_draws_have_expected_mean_and_variance(mean):
    draws = draw_poisson(np.full(500, mean), np.arange(500) * 7919, 200)
    assert draws.mean() == pytest.approx(mean, abs=0.02 * mean**0.5)
    assert draws.var() == pytest.approx(mean, rel=0.03)
