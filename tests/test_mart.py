"""Boundary tests for the mart's business rules, using eight users with hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from churnspan.operators.encoding import MartEncoding
from churnspan.operators.mart import build_mart
from churnspan.operators.rules import MartRules
from churnspan.plans import features, features_sql
from churnspan.schemas import MART
from churnspan.sources.tables import read_shop
from tests.support import (
    assert_is_quantile,
    assert_matches_sql,
    collect_records,
    run_sql,
    read_stored_rows,
    write_tables,
)

USERS = [
    (1, 30, "F", "Search"),
    (2, 45, "M", "Email"),
    (3, 22, "M", "Display"),
    (4, 58, "F", "Social"),
    (5, 35, "F", "Organic"),
    (6, 41, "M", "Search"),
    (7, 29, "F", "Organic"),
    (8, 50, "M", "Email"),
]

ITEMS = [
    (
        1,
        "2023-12-20 02:00:00",
        "Cancelled",
        10,
    ),  # precedes the first purchase but counts as first-day spend
    (1, "2024-01-01 10:30:00", "Complete", 40),
    (1, "2024-01-02 11:29:59", "Complete", 20),  # the last second of the first day
    (1, "2024-01-02 11:30:00", "Returned", 10),
    (
        1,
        "2024-01-31 10:30:00",
        "Shipped",
        20,
    ),  # the last second of the onboarding window
    (1, "2024-01-31 10:30:01", "Complete", 500),
    (2, "2024-02-01 04:59:59", "Complete", 25),  # the last second of the night hours
    (3, "2024-01-10 05:00:00", "Complete", 30),
    (
        3,
        "2024-04-01 23:59:59",
        "Complete",
        30,
    ),  # 90 calendar days before the horizon, but under 90 elapsed days
    (4, "2024-01-10 00:00:00", "Complete", 10),
    (4, "2024-01-20 12:00:00", None, 20),
    (4, "2024-04-02 00:00:00", "Complete", 15),  # inactive for 89 days: censored
    (5, "2024-04-02 09:00:00", "Complete", 10),  # only 89 days of follow-up: excluded
    (6, "2024-01-05 09:00:00", None, 10),
    (6, "2024-06-30 12:00:00", "Cancelled", 99),  # sets the observation horizon
    (7, "2024-04-01 18:00:00", "Complete", 0),
]

EVENTS = [
    (1, "a", 1, "product", "2023-12-15 08:00:00"),
    (1, "a", 2, "cart", "2023-12-15 08:00:30"),
    (1, "a", 3, "product", "2023-12-15 08:01:00"),
    (1, "a", 4, "cart", "2023-12-15 08:02:00"),
    (1, "b", 1, "product", "2024-01-01 07:59:00"),
    (
        1,
        "b",
        2,
        "cart",
        "2024-01-01 07:59:15",
    ),  # the mean of session means is 30; the pooled mean would be 35
    (1, "c", 1, "product", "2024-01-31 10:29:50"),
    (
        1,
        "c",
        2,
        "cart",
        "2024-01-31 10:30:10",
    ),  # outside the window, so not paired with the previous event
    (3, "d", 1, "home", "2024-01-10 04:00:00"),
    (3, "e", 1, "product", "2024-01-11 04:00:00"),
    (3, "e", 2, "home", "2024-01-11 04:01:00"),
    (
        3,
        "e",
        3,
        "cart",
        "2024-01-11 04:03:00",
    ),  # does not directly follow the product view
    (4, "f", 1, "product", "2024-01-09 23:50:00"),
    (4, "f", 2, "cart", "2024-01-09 23:54:00"),
    (
        None,
        "g",
        1,
        "product",
        "2024-07-15 00:00:00",
    ),  # web events do not advance the observation horizon
]


def to_records(column_names, rows):
    records = [
        dict(zip(column_names.split(), row), id=row_id)
        for row_id, row in enumerate(rows)
    ]
    return [
        row | {"created_at": datetime.fromisoformat(row["created_at"])}
        for row in records
    ]


def write_shop(data_dir, items=ITEMS, events=EVENTS):
    return write_tables(
        data_dir,
        shop_users=[
            dict(zip(["id", "age", "gender", "traffic_source"], user)) for user in USERS
        ],
        order_items=to_records("user_id created_at status sale_price", items),
        web_events=to_records(
            "user_id session_id sequence_number event_type created_at", events
        ),
    )


def collect_metrics_by_user(mart_df):
    return {row["user_id"]: tuple(row.values())[4:] for row in collect_records(mart_df)}


def test_mart_metrics_at_rule_boundaries(spark, tmp_path):
    assert collect_metrics_by_user(
        features.feature_mart(spark, write_shop(tmp_path))
    ) == {
        1: (30, 1.31, 222.74, 0.2, 0.4, 0.7, 30, 1),
        2: (999, 0, 0, 1, 0, 1, 0, 1),
        3: (999, 0.88, 0, 0, 0, 1, 82, 1),
        4: (240, 0.4, 0, 0.5, 0, 0.333, 172, 0),
        7: (999, 0, 0, 0, 0, 0, 0, 1),
    }


def test_mart_applies_custom_rules(spark, tmp_path):
    rules = MartRules(window_days=1, inactive_days=89, followup_days=0)
    metrics = collect_metrics_by_user(
        build_mart(read_shop(spark, write_shop(tmp_path)), rules)
    )
    assert set(metrics) == {1, 2, 3, 4, 5, 7}
    assert metrics[4] == (240, 0.4, 0, 1, 0, 1, 83, 1)


def test_encoding_imputes_velocity_and_builds_indicators_and_labels(spark, tmp_path):
    mart_df = build_mart(read_shop(spark, write_shop(tmp_path)))
    encoded_df = MartEncoding.fit(mart_df).model_frame(mart_df).orderBy("user_id")
    assert encoded_df.schema["indicators"].metadata["predictors"][7:] == [
        "gender_M",
        "acquisition_channel_Email",
        "acquisition_channel_Organic",
        "acquisition_channel_Search",
        "acquisition_channel_Social",
    ]
    assert [
        (row["cart_add_velocity_mean"], row["indicators"], row["signed_label"])
        for row in collect_records(encoded_df)
    ] == [
        (30, [0, 0, 0, 1, 0], 31),
        (135, [1, 1, 0, 0, 0], 1),
        (135, [1, 0, 0, 0, 0], 83),
        (240, [0, 0, 0, 0, 1], -173),
        (135, [0, 0, 1, 0, 0], 1),
    ]


def test_metrics_are_unaffected_by_dst_gap_in_session_time_zone(spark, tmp_path):
    items = [
        (1, "2024-03-09 02:30:00", "Complete", 10),
        (1, "2024-03-10 03:30:00", "Complete", 30),
        ITEMS[-2],
    ]
    events = [
        (1, "a", 1, "product", "2024-03-10 01:59:50"),
        (1, "a", 2, "cart", "2024-03-10 03:00:00"),
    ]
    metrics = collect_metrics_by_user(
        build_mart(read_shop(spark, write_shop(tmp_path, items, events)))
    )
    assert metrics == {1: (3610, 0.03, 0, 1, 0, 0.25, 1, 1)}


def test_mart_is_empty_without_purchases(spark, tmp_path):
    mart_df = features.feature_mart(spark, write_shop(tmp_path, items=[]))
    assert mart_df.schema == MART
    assert mart_df.isEmpty()


def test_second_export_overwrites_first(spark, tmp_path):
    features.feature_mart(spark, write_shop(tmp_path / "first"), str(tmp_path))
    mart_df = features.feature_mart(
        spark, write_shop(tmp_path / "second", ITEMS[-2:]), str(tmp_path)
    )
    assert set(collect_metrics_by_user(mart_df)) == {7}


def test_single_month_backfill_preserves_other_partitions(spark, messy_dir, tmp_path):
    month_end = date(2023, 11, 30)
    before = collect_records(
        features.churn_labels_backfill(spark, messy_dir, str(tmp_path))
    )
    assert_matches_sql(
        features.churn_labels_backfill(spark, messy_dir, str(tmp_path), month_end),
        features_sql.CHURN_LABELS_BACKFILL,
        messy_dir,
    )
    items = read_stored_rows(messy_dir, "order_items")
    late_item = {
        "id": -1,
        "user_id": 999,
        "status": "Complete",
        "created_at": datetime(2023, 11, 30) - timedelta(days=90),
    }
    corrected_dir = write_tables(
        tmp_path / "corrected", order_items=[*items, late_item]
    )
    after = collect_records(
        features.churn_labels_backfill(spark, corrected_dir, str(tmp_path), month_end)
    )
    assert len(after) == len(before) + 1
    assert [row for row in after if row not in before] == [
        {"as_of_date": month_end, "user_id": 999, "tenure_days": 0, "is_churned": 1}
    ]


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_approx_session_thresholds_are_within_error_bounds(
    spark, request, thin_slices, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_by_month = {
        row["session_month"]: row
        for row in run_sql(features_sql.MONTHLY_SESSION_VALUES, data_dir)
    }
    thresholds = collect_records(features.approx_session_thresholds(spark, data_dir))
    assert {row["session_month"] for row in thresholds} == set(exact_by_month)
    for row in thresholds:
        exact = exact_by_month[row["session_month"]]
        assert row["n_sessions"] == len(exact["densities"])
        assert row["n_users"] == pytest.approx(exact["n_users"], rel=0.05, abs=3)
        assert_is_quantile(row["density_p99"], exact["densities"], 0.99, 0.002)
        if exact["velocities"]:
            assert_is_quantile(row["velocity_p05"], exact["velocities"], 0.05, 0.002)
        else:
            assert row["velocity_p05"] is None
