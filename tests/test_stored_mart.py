from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from churnspan.operators.stored_mart import StoredMart
from churnspan.plans import features, features_sql
from churnspan.schemas import SOURCE_TABLES
from churnspan.sources import versioned
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    read_stored_rows,
    write_tables,
)


def test_merge_is_atomic_and_idempotent(spark, messy_dir, tmp_path, monkeypatch):
    stored_mart = StoredMart(spark, str(tmp_path))
    stored_mart.advance(messy_dir, until=datetime(2023, 10, 1))
    before = collect_records(stored_mart.read())
    original_write_note = versioned.write_note

    def fail_before_final_commit(spark, path, content):
        if "/customers/" in path:
            raise InterruptedError
        original_write_note(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "write_note", fail_before_final_commit)
        stored_mart.advance(messy_dir, until=datetime(2024, 2, 1))
    assert_same_rows(collect_records(stored_mart.read()), before)

    for until in (None, None, datetime(2024, 2, 1)):
        StoredMart(spark, str(tmp_path)).advance(messy_dir, until)
        assert_matches_sql(stored_mart.read(), features_sql.FEATURE_MART, messy_dir)
    assert stored_mart.n_deliveries() == 3


def test_late_arriving_purchase_updates_other_user_in_shared_session(spark, tmp_path):
    def make_timestamp(month, second=0):
        return datetime(2024, month, 1, 12, 0, second)

    purchases = [
        (1, make_timestamp(1), make_timestamp(1)),
        (3, make_timestamp(6), make_timestamp(6)),
        (2, make_timestamp(1), make_timestamp(9)),
    ]
    clicks = [(1, "product"), (2, "home"), (1, "cart")]
    shop_dir = write_tables(
        tmp_path,
        shop_users=[{"id": 1}],
        order_items=[
            {
                "id": user_id,
                "user_id": user_id,
                "status": "Complete",
                "created_at": created_at,
                "received_at": received_at,
            }
            for user_id, created_at, received_at in purchases
        ],
        web_events=[
            {
                "id": n,
                "user_id": user_id,
                "session_id": "shared",
                "sequence_number": n,
                "event_type": event_type,
            }
            | {"created_at": make_timestamp(1, n), "received_at": make_timestamp(1, n)}
            for n, (user_id, event_type) in enumerate(clicks)
        ],
    )
    [current_row] = collect_records(
        features.feature_mart_incremental(spark, shop_dir, str(tmp_path / "stored"))
    )
    [previous_row] = collect_records(
        StoredMart(spark, str(tmp_path / "stored")).before_last_delivery()
    )
    assert (
        previous_row["cart_add_velocity_mean"],
        current_row["cart_add_velocity_mean"],
    ) == (2, 999)


def test_incremental_load_detects_changes_by_file_not_arrival_time(
    spark, messy_dir, tmp_path
):
    users, items, events = (
        read_stored_rows(messy_dir, name)
        for name in ("shop_users", "order_items", "web_events")
    )
    shop_dir = write_tables(tmp_path / "shop", shop_users=users[5:])
    stored_mart = StoredMart(spark, str(tmp_path / "stored"))

    def ingest_and_verify(file_name, **tables):
        for name, rows in tables.items():
            (tmp_path / "shop" / f"{name}.parquet").mkdir(exist_ok=True)
            table = pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[name]))
            pq.write_table(table, f"{shop_dir}/{name}.parquet/{file_name}.parquet")
        stored_mart.advance(shop_dir)
        assert_matches_sql(stored_mart.read(), features_sql.FEATURE_MART, shop_dir)

    ingest_and_verify("first", order_items=items[40:], web_events=events[::2])
    ingest_and_verify(
        "copies and a lagging feed",
        order_items=items[:80],
        web_events=events[1::2] + events[:30],
    )
    write_tables(shop_dir, shop_users=users)
    ingest_and_verify("only new accounts")
    ingest_and_verify("first", order_items=items[100:])
