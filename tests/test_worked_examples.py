"""Check reports against hand-computed results on a small synthetic dataset. The observation window ends on day 200."""

from datetime import date, datetime, timedelta

import pytest

from churnspan.plans import features, survival
from tests.support import write_tables


def at(days, hours=12, seconds=0):
    return datetime(2024, 1, 1) + timedelta(days=days, hours=hours, seconds=seconds)


ITEMS = [
    # User 1 buys on days 0, 1 and 40, and then churns. One order item row is duplicated.
    (1, 1, 1, "Complete", 10.0, at(0, 5, -1)),
    (1, 1, 1, "Complete", 10.0, at(0, 5, -1)),
    (2, 1, 1, "Returned", 20.0, at(0, 6)),
    (3, 2, 1, "Complete", 30.0, at(1, 5, -1)),
    (4, 3, 1, "Shipped", 40.0, at(1, 5)),
    (5, 4, 1, "Complete", 60.0, at(40)),
    # User 2 buys on days 10 and 150, and is still active after 190 days.
    (6, 5, 2, "Cancelled", 99.0, at(9)),
    (7, 6, 2, "Complete", None, at(10)),
    (8, 7, 2, "Complete", 90.0, at(150)),
    # User 3 buys once, user 4 buys too recently, and user 5 has no valid purchase. User 99 is not in shop_users.
    (9, 8, 3, "Complete", 20.0, at(20)),
    (10, 9, 4, "Complete", 5.0, at(160)),
    (11, 10, 5, None, 5.0, at(30)),
    (12, 11, 99, "Cancelled", 5.0, at(30)),
    (13, 12, None, "Complete", 5.0, at(200)),
]
EVENTS = [
    # User 1 has three single-click sessions, followed by a session with three clicks in six seconds.
    *((n, 1, f"s{n}", 1, "home", at(n)) for n in (1, 2, 3)),
    *((n, 1, "rush", n, "home", at(50, seconds=3 * (n - 4))) for n in (4, 5, 6, 6)),
    (7, 2, "shared", 1, None, at(-5)),
    (8, 4, "shared", 1, "home", at(-5)),
    (9, 3, "too late", 1, "home", at(50, seconds=1)),
    (10, None, "nobody", 1, "home", None),
]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    def build_records(rows, *columns):
        records = [dict(zip(("id", *columns, "created_at"), row)) for row in rows]
        return [
            row | {"received_at": at(300) if row["id"] > 9 else row["created_at"]}
            for row in records
        ]

    input_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        shop_users=[
            {"id": n, "age": 30, "gender": "F", "traffic_source": "Ads"}
            for n in range(1, 6)
        ]
        + [{"id": 6}],
        order_items=build_records(ITEMS, "order_id", "user_id", "status", "sale_price"),
        web_events=build_records(
            EVENTS, "user_id", "session_id", "sequence_number", "event_type"
        ),
    )
    return lambda job: sorted(
        map(tuple, job(spark, input_dir).collect()),
        key=lambda row: (row[0] is None, row),
    )


def test_source_validation(rows_of):
    actual = {
        (table, check): n_rows
        for table, check, n_rows in rows_of(features.source_validation)
    }
    expected = {
        "shop_users": dict(total=6, repeated=0, null_attribute=1),
        "order_items": dict(
            total=14,
            repeated=1,
            no_user=1,
            unknown_user=1,
            late=4,
            null_status=1,
            null_price=1,
        ),
        "web_events": dict(
            total=11,
            repeated=1,
            no_user=1,
            unknown_user=0,
            late=0,
            null_time=1,
            null_type=1,
        )
        | dict(shared_session=2, sequence_clash=2),
    }
    assert actual == {
        (table, check): n_rows
        for table, checks in expected.items()
        for check, n_rows in checks.items()
    }


def test_cohort_attrition(rows_of):
    assert rows_of(features.cohort_attrition) == [
        ("Ads", 5, 5, 4, 3, 2, 1),
        (None, 1, 0, 0, 0, 0, 0),
    ]


def test_churn_threshold_sensitivity(rows_of):
    assert rows_of(features.churn_threshold_sensitivity) == [
        (30, 4, 4, 1.0, (40 + 140) / 4, 2),
        (60, 3, 2, 2 / 3, (40 + 190) / 3, 1),
        (90, 3, 2, 2 / 3, (40 + 190) / 3, 1),
        (120, 3, 2, 2 / 3, (40 + 190) / 3, 1),
        (180, 3, 1, 1 / 3, (200 + 190) / 3, 0),
    ]


def test_order_level_purchase_features(rows_of):
    assert rows_of(features.order_level_purchase_features) == [
        (1, 3, 2 / 3, 1 / 3, (10 + 20 + 30) / 100),
        (2, 1, 0, 0, 0),
        (3, 1, 0, 0, 1),
        (4, 1, 0, 0, 1),
    ]


def test_session_density_surges(rows_of):
    assert rows_of(features.session_density_surges) == [
        (1, "rush", at(50), 3 / (6 / 60 + 1), 3, 1.0)
    ]


def test_channel_lifetime_value(rows_of):
    first_quarter_ltv = (10 + 20) / 3 + 2 / 3 * (30 + 40) / 2 + 2 / 3 * 60 / 2
    expected = (
        "Ads",
        3,
        pytest.approx(first_quarter_ltv),
        pytest.approx(first_quarter_ltv + 1 / 3 * 90),
    )
    assert rows_of(survival.channel_lifetime_value) == [expected]


def test_monthly_cohort_survival(rows_of):
    survival_curve = [
        (0, 3, 2 / 3),
        (30, 2, 2 / 3),
        *((day, 1, 1 / 3) for day in range(60, 190, 30)),
    ]
    expected = [
        (date(2024, 1, 1), day, at_risk, pytest.approx(survival_prob))
        for day, at_risk, survival_prob in survival_curve
    ]
    assert rows_of(survival.monthly_cohort_survival) == expected
