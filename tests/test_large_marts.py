"""Scalability tests for marts with thousands of channels or billions of customers."""

import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from churnspan.operators import concordance, dashboard
from churnspan.operators.design import CodedRows, shift_cross_products
from churnspan.plans import monitoring, preparation, regression, scoring
from churnspan.schemas import CHANNEL
from tests import brute_force
from tests.shop_data import make_mart_row, make_messy_tables
from tests.support import assert_same_rows, collect_records, write_tables


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a 5,000-channel mart: customer n has channel n, and 300 more in channel 4321 churn on day 0."""
    rng = random.Random(5)
    mart = [
        make_mart_row(rng, n) | {"gender": "F", CHANNEL: f"é{n:04}"}
        for n in range(5000)
    ]
    mart += [
        mart[n]
        | {"user_id": 5000 + n, CHANNEL: "é4321", "tenure_days": 0, "is_churned": 1}
        for n in range(300)
    ]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        mart_extract=mart,
        model_nodes=make_messy_tables()["model_nodes"],
    )


def test_feature_importance_ranks_five_thousand_channels(spark, wide_dir):
    ranks = [
        row["importance_rank"]
        for row in collect_records(monitoring.feature_importance(spark, wide_dir))
    ]
    assert sorted(ranks) == list(range(1, 7 + 5000))


def test_model_frame_encodes_five_thousand_channels(spark, wide_dir):
    indicator_stats_df = preparation.model_frame(spark, wide_dir).selectExpr(
        "user_id",
        "size(indicators)",
        "size(array_remove(indicators, 0))",
        "array_position(indicators, 1)",
    )
    assert sorted(map(tuple, indicator_stats_df.collect())) == [
        (n, 4999, min(n, 1), n if n < 5000 else 4321) for n in range(5300)
    ]


def test_cox_model_with_many_channels_matches_dense_fit(spark, tmp_path):
    rng = random.Random(6)
    mart = [
        make_mart_row(rng, n) | {"age": 20 + n % 30, CHANNEL: f"{'zé'[n % 2]}{n % 80}"}
        for n in range(300)
    ]
    feature_names, x = brute_force.design_matrix(mart)
    coef, se, _ = brute_force.fit_ridge_cox(x, *brute_force.survival_labels(mart), 0.1)
    actual = collect_records(
        regression.cox_hazard_summary(spark, write_tables(tmp_path, mart_extract=mart))
    )
    assert [row["feature"] for row in actual] == feature_names
    assert np.allclose(
        [(row["coef"], row["se"]) for row in actual], np.column_stack([coef, se])
    )


def test_sums_over_category_codes_match_one_hot_encoding():
    rng = np.random.default_rng(0)
    numeric_values = rng.normal(size=200)
    weights = rng.random(200)
    groups = rng.integers(3, size=200)
    low_cardinality = rng.integers(3, size=200)
    high_cardinality = rng.integers(301, size=200)
    rows = CodedRows.of(
        [numeric_values, low_cardinality, high_cardinality],
        200,
        np.array([0.5]),
        [2, 300],
    )
    dense = np.column_stack(
        [
            np.ones(200),
            numeric_values - 0.5,
            np.eye(3)[low_cardinality, 1:],
            np.eye(301)[high_cardinality, 1:],
        ]
    )
    vector = rng.normal(size=304)
    assert rows.dense.size + rows.places.size == 4 * 200
    assert rows.times(vector) == pytest.approx(dense @ vector)
    assert np.allclose(
        rows.sums(weights, groups, 3), np.eye(3)[groups].T * weights @ dense
    )
    shifted = dense[:, 1:] - vector[1:]
    assert np.allclose(
        shift_cross_products(rows.cross_products(weights), vector[1:]),
        shifted.T * weights @ shifted,
    )


def test_c_index_is_correct_when_pair_counts_overflow_bigint(spark, monkeypatch):
    customers_df = spark.range(60).selectExpr(
        "id % 7 AS risk", "id % 11 AS tenure_days", "id % 2 AS is_churned"
    )
    expected = concordance.concordance(customers_df, "risk").first().c_index
    original_cells = concordance._cells
    monkeypatch.setattr(
        concordance,
        "_cells",
        lambda *args: (df := original_cells(*args)).withColumn("n", df.n * 10**10),
    )
    assert concordance.concordance(customers_df, "risk").select("c_index").first()[
        0
    ] == pytest.approx(expected)
    with pytest.raises(SparkRuntimeException, match="Too many comparable pairs"):
        concordance.concordance(customers_df, "risk").select("comparable").first()


def test_map_sample_expands_undersized_candidate_set(spark, messy_dir, monkeypatch):
    alerts = scoring.Scoring().alerts(spark, messy_dir)
    expected = collect_records(dashboard.map_sample(alerts, per_tier=20))
    monkeypatch.setattr(
        dashboard, "_shortlist_length", lambda sample_size: sample_size / 8
    )
    assert_same_rows(
        collect_records(dashboard.map_sample(alerts, per_tier=20)), expected
    )
