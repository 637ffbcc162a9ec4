"""Compare reports on the stored model with NumPy reference implementations."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from churnspan.operators.reasons import EFFECT_COLUMNS, MODEL_INPUTS
from churnspan.plans import monitoring, scoring
from churnspan.schemas import (
    CATEGORICAL_PREDICTORS,
    DENSITY,
    NUMERIC_PREDICTORS,
    VELOCITY,
)
from tests import brute_force
from tests.shop_data import make_messy_tables
from tests.support import (
    assert_same_rows,
    collect_records,
    read_stored_rows,
    write_tables,
)

TABLES = make_messy_tables()
MART = TABLES["mart_extract"]
MEDIAN_VELOCITY = np.median([row[VELOCITY] for row in MART if row[VELOCITY] != 999])
TENURE, CHURNED = brute_force.survival_labels(MART)


def get_split_input(node):
    return next(
        (name for name in CATEGORICAL_PREDICTORS if node["feature"].startswith(name)),
        node["feature"],
    )


def goes_right(node, row):
    name = get_split_input(node)
    value = (
        node["feature"] == f"{name}_{row[name]}"
        if name in CATEGORICAL_PREDICTORS
        else row[name]
    )
    value = MEDIAN_VELOCITY if name == VELOCITY and value == 999 else value
    return (
        not node["missing_left"] if value is None else bool(value >= node["threshold"])
    )


def get_visited_nodes(nodes, row):
    """Yield the nodes on the row's decision path through each tree."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    for node in (node for node in nodes if node["node_no"] == 1):
        yield node
        while not node["is_leaf"]:
            yield (
                node := nodes_by_key[
                    node["tree_no"], 2 * node["node_no"] + goes_right(node, row)
                ]
            )


def predict_margin(row, nodes=TABLES["model_nodes"]):
    return sum(node["leaf_value"] for node in get_visited_nodes(nodes, row))


RISK = np.exp([predict_margin(row) for row in MART])


def baseline_hazard(day):
    return sum(
        1 / RISK[TENURE >= tenure].sum() for tenure in TENURE[CHURNED & (TENURE <= day)]
    )


def map_points():
    scores = (RISK - RISK.min()) / (RISK.max() - RISK.min())
    points = [
        (
            MEDIAN_VELOCITY if row[VELOCITY] == 999 else row[VELOCITY],
            row[DENSITY],
            row["user_id"],
        )
        for row in MART
    ]
    return [
        (*point, score)
        for point, score in zip(points, scores.tolist())
        if 0 <= point[0] <= 180
    ]


def test_alert_reasons_match_brute_force_shapley_values(spark, tiny_dir, tmp_path):
    deep_nodes = [
        node | {"tree_no": node["tree_no"] + 50}
        for node in read_stored_rows(tiny_dir, "model_nodes")
    ]
    nodes = TABLES["model_nodes"] + [
        node for node in deep_nodes if node["tree_no"] < 56
    ]
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    covers = Counter(
        (node["tree_no"], node["node_no"])
        for row in MART
        for node in get_visited_nodes(nodes, row)
    )

    def compute_expectation(row, subset, tree_no, node_no=1):
        node = nodes_by_key[tree_no, node_no]
        if node["is_leaf"]:
            return node["leaf_value"]
        p_right = (
            covers[tree_no, 2 * node_no + 1] / covers[tree_no, node_no]
            if covers[tree_no, node_no]
            else 0.5
        )
        p_right = goes_right(node, row) if get_split_input(node) in subset else p_right
        return sum(
            w * compute_expectation(row, subset, tree_no, 2 * node_no + side)
            for side, w in enumerate((1 - p_right, p_right))
            if w
        )

    actual = collect_records(
        scoring.alert_reasons(
            spark, write_tables(tmp_path, mart_extract=MART, model_nodes=nodes)
        )
    )
    margins = [predict_margin(row, nodes) for row in MART]
    assert [row["margin"] for row in actual] == pytest.approx(margins)
    assert [
        row["base_margin"] + sum(row[name] for name in EFFECT_COLUMNS) for row in actual
    ] == pytest.approx(margins)
    subsets = [
        frozenset(names)
        for size in range(10)
        for names in itertools.combinations(MODEL_INPUTS, size)
    ]
    for row, reasons in zip(MART[:8], actual):
        subset_values = {
            subset: sum(
                compute_expectation(row, subset, tree_no)
                for tree_no, node_no in nodes_by_key
                if node_no == 1
            )
            for subset in subsets
        }
        shap_values = [
            sum(
                (subset_values[subset | {name}] - subset_values[subset])
                / 9
                / math.comb(8, len(subset))
                for subset in subsets[:-1]
            )
            for name in MODEL_INPUTS
        ]
        assert [reasons[name] for name in EFFECT_COLUMNS] == pytest.approx(
            shap_values, abs=1e-10
        )
        assert reasons["top_reason"] == next(
            name
            for name, x in zip(MODEL_INPUTS, shap_values)
            if x >= max(shap_values) - 1e-9
        )


def test_drift_report_matches_reference_psi_and_ks(spark, messy_dir, thin_slices):
    sorted_updates = sorted(
        TABLES["mart_updates"], key=lambda row: (row["published_at"], row["update_id"])
    )
    snapshots = [MART, list({row["user_id"]: row for row in sorted_updates}.values())]
    expected = []
    for name in (*NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS, "margin"):
        values = [
            [predict_margin(row) if name == "margin" else row[name] for row in rows]
            for rows in snapshots
        ]
        non_missing = [
            [x for x in sample if x is not None and (name, x) != (VELOCITY, 999)]
            for sample in values
        ]
        bins, ks_distance = non_missing, None
        if name not in CATEGORICAL_PREDICTORS:
            bin_edges = [
                sorted(non_missing[0])[math.ceil(k * len(non_missing[0]) / 10) - 1]
                for k in range(1, 10)
            ]
            bins = [
                [sum(x > edge for edge in bin_edges) for x in sample]
                for sample in non_missing
            ]
            ks_distance = max(
                abs(
                    np.mean(np.array(non_missing[0]) <= x)
                    - np.mean(np.array(non_missing[1]) <= x)
                )
                for x in sum(non_missing, [])
            )
        counts = [
            Counter(sample) + Counter({None: len(rows) - len(sample)})
            for sample, rows in zip(bins, snapshots)
        ]
        proportions = [
            [max(histogram[key] / histogram.total(), 1e-4) for histogram in counts]
            for key in counts[0] | counts[1]
        ]
        expected.append(
            {"feature": name, "n_baseline": len(MART), "n_current": len(snapshots[1])}
            | {"baseline_missing": counts[0][None], "current_missing": counts[1][None]}
            | {
                "psi": sum(
                    (current - baseline) * math.log(current / baseline)
                    for baseline, current in proportions
                ),
                "ks_distance": ks_distance,
            }
        )
    assert_same_rows(
        collect_records(monitoring.mart_drift_report(spark, messy_dir)), expected
    )


def test_timing_accuracy_matches_reference_auc_and_brier_score(
    spark, messy_dir, thin_slices
):
    def estimate_censoring_survival(day):
        censored = Counter(TENURE[~CHURNED & (TENURE <= day)])
        return math.prod(
            (TENURE > tenure).sum() / ((TENURE > tenure).sum() + count)
            for tenure, count in censored.items()
        )

    expected = []
    for day in (0, 30, 90, 180, 365):
        cases, controls = CHURNED & (TENURE <= day), TENURE > day
        weights = np.array(
            [1 / estimate_censoring_survival(tenure - 1) for tenure in TENURE[cases]]
        )
        concordance = (np.sign(RISK[cases, None] - RISK[controls]) + 1) / 2
        survival = np.exp(-RISK * baseline_hazard(day))
        squared_error = weights @ survival[cases] ** 2 + (
            (1 - survival[controls]) ** 2
        ).sum() / estimate_censoring_survival(day)
        metrics = {
            "auc": np.average(concordance.mean(axis=1), weights=weights),
            "brier": squared_error / len(MART),
        }
        expected.append(
            {"day": day, "cases": cases.sum(), "controls": controls.sum()} | metrics
        )
    assert_same_rows(
        collect_records(monitoring.churn_timing_accuracy(spark, messy_dir)), expected
    )


def test_calibration_matches_reference_per_risk_band(spark, messy_dir):
    bands = 1 + np.searchsorted(
        np.quantile(RISK, np.arange(1, 11) / 10 - 1e-12, method="inverted_cdf"), RISK
    )
    expected = []
    for band, in_band in ((band, bands == band) for band in np.unique(bands)):
        churns_by_day = Counter(TENURE[in_band & CHURNED & (TENURE <= 90)])
        survival = math.prod(
            1 - count / (in_band & (TENURE >= day)).sum()
            for day, count in churns_by_day.items()
        )
        expected.append(
            {
                "band": band,
                "customers": in_band.sum(),
                "mean_hazard": RISK[in_band].mean(),
            }
            | {
                "predicted_churn": np.mean(
                    1 - np.exp(-RISK[in_band] * baseline_hazard(90))
                ),
                "observed_churn": 1 - survival,
            }
        )
    assert_same_rows(
        collect_records(monitoring.model_calibration(spark, messy_dir)), expected
    )


def test_concordance_bootstrap_matches_customer_resampling(spark, messy_dir):
    def compute_c_index(weights):
        concordant, tied, comparable = brute_force.count_pairs(
            TENURE, CHURNED, RISK, weights
        )
        return (concordant + tied / 2) / comparable

    bootstrap_weights = np.random.default_rng(0).multinomial(
        len(MART), np.full(len(MART), 1 / len(MART)), 400
    )
    estimate = compute_c_index(None)
    std_error = np.std(list(map(compute_c_index, bootstrap_weights)))
    [actual] = collect_records(monitoring.concordance_bootstrap(spark, messy_dir))
    assert (actual["replicates"], actual["c_index"]) == (200, estimate)
    assert actual["std_error"] == pytest.approx(std_error, rel=0.25)
    assert [actual["c_lower"], actual["c_upper"]] == pytest.approx(
        estimate + np.array([-1.96, 1.96]) * std_error, abs=std_error
    )


def test_map_grid_aggregates_points_by_cell(spark, messy_dir):
    scores_by_cell = {}
    for velocity, density, _, score in map_points():
        scores_by_cell.setdefault(
            (int(velocity // 5), int(density // 0.25)), []
        ).append(score)
    expected = [
        {
            "velocity_cell": velocity_cell,
            "density_cell": density_cell,
            "customers": len(scores),
        }
        | dict(
            zip(
                ["critical", "warning", "stable"],
                np.histogram(scores, [0, 0.4, 0.75, 2])[0][::-1],
            )
        )
        | {"mean_score": np.mean(scores)}
        for (velocity_cell, density_cell), scores in scores_by_cell.items()
    ]
    assert_same_rows(
        collect_records(scoring.segment_map_grid(spark, messy_dir)), expected
    )


def test_drilldown_matches_brute_force_range_join(spark, messy_dir):
    def is_within_bounds(value, box, axis):
        low, high = box[f"{axis}_min"], box[f"{axis}_max"]
        return (low is None or low <= value) and (high is None or value <= high)

    critical_points = [point for point in map_points() if point[3] >= 0.75]
    expected = []
    for box in TABLES["map_selections"]:
        matches = [
            point
            for point in critical_points
            if is_within_bounds(point[0], box, "velocity")
            and is_within_bounds(point[1], box, "density")
        ]
        expected += [
            {
                "selection_id": box["selection_id"],
                "user_id": user_id,
                "priority": rank,
                "predicted_risk_score": score,
            }
            for rank, (*_, user_id, score) in enumerate(
                sorted(matches, key=lambda point: (-point[3], point[2])), 1
            )
        ]
    assert expected
    assert_same_rows(
        collect_records(scoring.segment_drilldown(spark, messy_dir)), expected
    )
