import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from churnspan.operators.cox import (
    ConvergenceError,
    efron_sums,
    fit_cox,
    fit_cox_models,
)
from churnspan.plans import regression
from churnspan.schemas import NUMERIC_PREDICTORS, VELOCITY
from tests import brute_force
from tests.remission_data import make_remission_df
from tests.support import (
    assert_same_rows,
    collect_records,
    read_stored_rows,
    write_tables,
)


class ReferenceFit:
    """Brute-force Cox fit on the messy mart, used as the reference result."""

    def __init__(self, rows):
        self.names, x = brute_force.design_matrix(rows)
        self.rows = [row for row in rows if row["age"] is not None]
        self.x = x[~np.isnan(x[:, 0])]
        self.tenure, self.churned = brute_force.survival_labels(self.rows)
        self.coef, self.se, self.log_likelihood = brute_force.fit_ridge_cox(
            self.x, self.tenure, self.churned, 0.1
        )
        self.hazard = np.exp((self.x - self.x.mean(axis=0)) @ self.coef)
        at_risk = np.bincount(self.tenure, self.hazard)[::-1].cumsum()[::-1]
        self.daily_hazard = np.bincount(self.tenure, self.churned) / at_risk


@pytest.fixture(scope="module")
def expected(messy_dir):
    return ReferenceFit(read_stored_rows(messy_dir, "mart_extract"))


@pytest.mark.parametrize(
    ("penalty", "coef", "se", "penalised", "aic"),
    [
        (0.0, 1.572125, 0.412397, -85.008425, 172.016849),
        (0.1, 1.337211, 0.366934, -86.136860, 174.273720),
    ],
)
def test_remission_trial(spark, penalty, coef, se, penalised, aic):
    model = fit_cox(
        make_remission_df(spark), {"placebo": col("placebo").cast("double")}, penalty
    )
    actual = (model.coef[0], model.se[0], model.penalised_log_likelihood, model.aic)
    assert actual == pytest.approx((coef, se, penalised, aic), abs=1e-6)


@pytest.mark.parametrize("ties", [1, 2, 64, 65, 66, 1000, 3_000_000])
@pytest.mark.parametrize("share", [1e-12, 1e-4, 0.3, 0.999999, 1.0])
def test_efron_sums_match_direct_summation(ties, share):
    remaining_fraction = (
        (ties - np.arange(ties)) + np.arange(ties) * (1 - share)
    ) / ties
    actual = [
        value[0] for value in efron_sums(np.array([float(ties)]), np.array([share]))
    ]
    direct_sums = [
        np.log(remaining_fraction).sum(),
        (1 / remaining_fraction).sum(),
        (1 / remaining_fraction**2).sum(),
    ]
    assert actual == pytest.approx(direct_sums, rel=1e-9, abs=ties * 1e-14)


def test_hazard_summary(spark, messy_dir, thin_slices, expected):
    rows = []
    for name, coef, se in zip(expected.names, expected.coef, expected.se):
        lower = coef - 1.959963984540054 * se
        upper = coef + 1.959963984540054 * se
        p = math.erfc(abs(coef / se) / 2**0.5)
        rows.append(
            {
                "feature": name,
                "coef": coef,
                "se": se,
                "coef_lower": lower,
                "coef_upper": upper,
            }
            | {
                "hazard_ratio": math.exp(coef),
                "ratio_lower": math.exp(lower),
                "ratio_upper": math.exp(upper),
            }
            | {"z": coef / se, "p_value": p, "neg_log2_p": -math.log2(p)}
        )
    assert_same_rows(
        collect_records(regression.cox_hazard_summary(spark, messy_dir)), rows
    )


def test_fit_statistics(spark, messy_dir, expected):
    [row] = collect_records(regression.cox_fit_statistics(spark, messy_dir))
    n_rows, n_predictors = expected.x.shape
    penalised_log_likelihood = (
        expected.log_likelihood
        - n_rows * 0.05 * ((expected.coef * expected.x.std(axis=0, ddof=1)) ** 2).sum()
    )
    null_log_likelihood = brute_force.efron_likelihood_terms(
        expected.x, expected.tenure, expected.churned, np.zeros(n_predictors)
    )[0]
    concordant, tied, comparable = brute_force.count_pairs(
        expected.tenure, expected.churned, expected.hazard
    )
    assert 0 < row.pop("lr_p_value") < 1e-6
    assert row == pytest.approx(
        {
            "n_rows": n_rows,
            "n_events": expected.churned.sum(),
            "n_predictors": n_predictors,
            "log_likelihood": expected.log_likelihood,
            "penalised_log_likelihood": penalised_log_likelihood,
            "null_log_likelihood": null_log_likelihood,
            "aic": 2 * n_predictors - 2 * penalised_log_likelihood,
            "lr_statistic": 2 * (penalised_log_likelihood - null_log_likelihood),
            "c_index": (concordant + tied / 2) / comparable,
        },
        rel=1e-10,
    )


def test_baseline_hazard(spark, messy_dir, expected):
    cumulative_hazard = expected.daily_hazard.cumsum()
    rows = [
        {
            "day": day,
            "at_risk": (expected.tenure >= day).sum(),
            "churned": expected.churned[expected.tenure == day].sum(),
            "baseline_hazard": expected.daily_hazard[day],
            "cumulative_hazard": cumulative_hazard[day],
            "baseline_survival": math.exp(-cumulative_hazard[day]),
        }
        for day in np.unique(expected.tenure)
    ]
    assert_same_rows(
        collect_records(regression.cox_baseline_hazard(spark, messy_dir)), rows
    )


def test_churn_forecast(spark, messy_dir, expected):
    rows = []
    for row, hazard in zip(expected.rows, expected.hazard):
        if not row["is_churned"]:
            future_hazard = np.concatenate(
                [[0], expected.daily_hazard[row["tenure_days"] + 1 :], np.zeros(90)]
            )
            churn_prob = 1 - np.exp(-hazard * future_hazard.cumsum())
            rows.append(
                {
                    "user_id": row["user_id"],
                    "tenure_days": row["tenure_days"],
                    "relative_hazard": hazard,
                }
                | {"churn_within_30": churn_prob[30], "churn_within_90": churn_prob[90]}
                | {
                    "median_days_left": (
                        np.argmax(churn_prob >= 0.5) if churn_prob[-1] >= 0.5 else None
                    )
                }
            )
    assert {row["median_days_left"] is None for row in rows} == {True, False}
    assert_same_rows(
        collect_records(regression.cox_churn_forecast(spark, messy_dir)), rows
    )


def test_proportionality_check(spark, messy_dir, expected):
    event_days = expected.tenure[expected.churned]
    risk_set_means = [
        np.average(
            expected.x, axis=0, weights=expected.hazard * (expected.tenure >= day)
        )
        for day in event_days
    ]
    rows = [
        {
            "feature": name,
            "n_events": len(event_days),
            "time_correlation": np.corrcoef(residuals, event_days)[0, 1],
        }
        for name, residuals in zip(
            expected.names, (expected.x[expected.churned] - risk_set_means).T
        )
    ]
    assert_same_rows(
        collect_records(regression.cox_proportionality_check(spark, messy_dir)), rows
    )


def test_penalty_path(spark, messy_dir, expected):
    rows = [
        {"penalty": penalty, "feature": name, "standardised_coef": coef * scale}
        | {"coef": coef, "hazard_ratio": math.exp(coef)}
        for penalty in (0.001, 0.01, 0.1, 1.0, 10.0)
        for name, coef, scale in zip(
            expected.names,
            brute_force.fit_ridge_cox(
                expected.x, expected.tenure, expected.churned, penalty
            )[0],
            expected.x.std(axis=0, ddof=1),
        )
    ]
    assert_same_rows(
        collect_records(regression.cox_penalty_path(spark, messy_dir)), rows
    )


def test_models_by_channel_drop_constants_and_skip_small_channels(
    spark, messy_dir, tmp_path
):
    mart = read_stored_rows(messy_dir, "mart_extract")
    for row in mart:
        if row["acquisition_channel"] in (None, ""):
            row.update(acquisition_channel=None, midnight_purchase_ratio=0.1)
    _, x = brute_force.design_matrix(mart)
    tenure, churned = brute_force.survival_labels(mart)
    rows = []
    for channel in {row["acquisition_channel"] for row in mart}:
        channel_mask = np.array(
            [
                row["acquisition_channel"] == channel and row["age"] is not None
                for row in mart
            ]
        )
        if churned[channel_mask].sum() >= 30:
            nonconstant_columns = [
                column for column in range(7) if np.ptp(x[channel_mask, column])
            ]
            coefs, std_errors, _ = brute_force.fit_ridge_cox(
                x[channel_mask][:, nonconstant_columns],
                tenure[channel_mask],
                churned[channel_mask],
                0.1,
            )
            rows += [
                {
                    "acquisition_channel": channel,
                    "feature": NUMERIC_PREDICTORS[column],
                    "n_rows": channel_mask.sum(),
                }
                | {"coef": coef, "se": se, "hazard_ratio": math.exp(coef)}
                for column, coef, se in zip(nonconstant_columns, coefs, std_errors)
            ]
    assert sum(row["acquisition_channel"] is None for row in rows) == 6
    assert_same_rows(
        collect_records(
            regression.cox_by_channel(spark, write_tables(tmp_path, mart_extract=mart))
        ),
        rows,
    )


def test_importance_agreement(spark, messy_dir, expected):
    split_features = [
        node["feature"] for node in read_stored_rows(messy_dir, "model_nodes")
    ]
    ratios = dict(zip(expected.names, np.exp(expected.coef)))
    by_ratio = sorted(ratios, key=lambda name: -ratios[name])
    by_splits = sorted(ratios, key=lambda name: (-split_features.count(name), name))
    rows = [
        {
            "feature": name,
            "hazard_ratio": ratio,
            "hazard_rank": by_ratio.index(name) + 1,
        }
        | {
            "splits": split_features.count(name),
            "split_rank": by_splits.index(name) + 1,
        }
        for name, ratio in ratios.items()
    ]
    assert_same_rows(
        collect_records(regression.cox_importance_agreement(spark, messy_dir)), rows
    )


def test_damped_newton_converges_with_extreme_outlier(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 1))
    tenure = rng.integers(1, 30, 500)
    churned = rng.random(500) < 0.1
    x[0], tenure[0], churned[0] = 1e4, 0, True
    rows = zip(x[:, 0].tolist(), tenure.tolist(), churned.astype(int).tolist())
    model = fit_cox(
        spark.createDataFrame(rows, "x double, tenure_days long, is_churned long"),
        {"x": col("x")},
        1e-5,
    )
    _, gradient, _ = brute_force.efron_likelihood_terms(
        (x - x.mean()) / x.std(ddof=1), tenure, churned, model.standardised_coef
    )
    assert gradient == pytest.approx(500 * 1e-5 * model.standardised_coef, abs=1e-9)


@pytest.mark.parametrize(
    ("change", "message"),
    [({"is_churned": 0}, "nobody churned"), ({VELOCITY: 999.0}, VELOCITY)],
)
def test_degenerate_marts_raise_value_error(
    spark, messy_dir, tmp_path, change, message
):
    mart = [row | change for row in read_stored_rows(messy_dir, "mart_extract")]
    with pytest.raises(ValueError, match=message):
        regression.cox_hazard_summary(spark, write_tables(tmp_path, mart_extract=mart))


def test_exceeding_max_steps_raises_convergence_error(spark):
    with pytest.raises(ConvergenceError):
        fit_cox_models(
            make_remission_df(spark),
            {"placebo": col("placebo").cast("double")},
            max_steps=2,
        )
