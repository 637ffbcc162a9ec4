"""Streaming tests for what an in-order replay misses: crash recovery, out-of-order data and cross-batch state."""

import itertools
import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from churnspan import cli
from churnspan.operators.alerts import CRITICAL
from churnspan.operators.skew import SLICE_ROWS_SETTING
from churnspan.plans import live, live_sql
from churnspan.plans.scoring import Scoring
from churnspan.schemas import SOURCE_TABLES
from churnspan.sources.mart_files import read_lines
from churnspan.sources.tables import read_table
from churnspan.streaming import clicks
from churnspan.streaming.alerts import AlertFeed, CriticalEntries, CurrentAlerts
from churnspan.streaming.clicks import FastCartAdds, SessionOverload
from churnspan.streaming.landing import EventLanding, MartFileIngestion
from churnspan.streaming.onboarding import OnboardingAlerts
from churnspan.streaming.purchases import FollowupTriggers, Lapses, Lifecycles
from tests.shop_data import MALFORMED_LINES, VALID_LINES, HEADER
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    setting,
    read_stored_rows,
    write_tables,
)

NOON = datetime(2024, 1, 1, 12)
_numbers = itertools.count()


def deliver_and_run(job, table, rows, read=True):
    """Write rows to the job's inbox, run it from its checkpoint, and return its sorted output if `read` is set."""
    write_tables(Path(job.folder, "inbox", str(next(_numbers))), **{table: rows})
    reader = job.spark.readStream.schema(SOURCE_TABLES[table])
    job.catch_up(reader.parquet(f"{job.folder}/inbox", recursiveFileLookup=True))
    return read and sorted(
        (tuple(row.values()) for row in collect_records(job.read())), key=str
    )


def make_order_item(user_id, days, price=10.0):
    purchase = {
        "status": "Complete",
        "sale_price": price,
        "created_at": NOON + timedelta(days=days),
    }
    return {
        "id": next(_numbers),
        "user_id": user_id,
        **purchase,
        "received_at": purchase["created_at"],
    }


def make_click(event_id, event_type, seconds, delay=0, session="s"):
    created_at = NOON + timedelta(seconds=seconds)
    return {
        "id": event_id,
        "user_id": 1,
        "session_id": session,
        "sequence_number": event_id,
        "event_type": event_type,
    } | {
        "created_at": created_at,
        "received_at": created_at + timedelta(seconds=delay),
    }


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail once after the second batch is written but before it is checkpointed, so that Spark replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    pending_errors = [InterruptedError("made-up crash")]

    def patched_foreach_batch(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return original_foreach_batch(writer, process_and_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (AlertFeed, "mart_updates", live_sql.STREAM_ALERTS),
        (CurrentAlerts, "mart_updates", live_sql.STREAM_ALERT_UPSERT),
        (CriticalEntries, "mart_updates", live_sql.STREAM_CRITICAL_ENTRIES),
        (Lifecycles, "order_items", live_sql.STREAM_USER_LIFECYCLE),
        (Lapses, "order_items", live_sql.STREAM_CHURN_LAPSES),
        (FollowupTriggers, "order_items", live_sql.STREAM_FOLLOWUP_TRIGGERS),
        (EventLanding, "web_events", live_sql.STREAM_EVENT_LANDING),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_output_matches_sql_after_shuffled_input_and_crash(
    spark, messy_dir, tmp_path, crash_after_second_batch, kind, table, sql
):
    mart_df = read_table(spark, messy_dir, "mart_extract")
    extra_args = []
    if table == "mart_updates":
        extra_args = [
            Scoring().scale(spark, messy_dir),
            *([] if kind is AlertFeed else [mart_df]),
        ]
    rows = read_stored_rows(messy_dir, table)
    random.Random(1).shuffle(rows)

    def create_job():
        return kind(spark, str(tmp_path), *extra_args)

    deliver_and_run(create_job(), table, rows[0::3])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver_and_run(create_job(), table, rows[1::3])
    deliver_and_run(create_job(), table, rows[2::3] + rows[:40])
    assert_matches_sql(create_job().read(), sql, messy_dir)


@pytest.mark.parametrize(
    "job",
    [
        live.stream_session_overload,
        live.stream_mart_csv_intake,
        live.stream_onboarding_alerts,
    ],
)
def test_backfill_resumes_after_crash(
    spark, messy_dir, tmp_path, crash_after_second_batch, job
):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(spark, messy_dir, str(tmp_path), live.Feed(deliveries=4))
    result_df = job(spark, messy_dir, str(tmp_path), live.Feed(deliveries=4))
    assert_matches_sql(result_df, getattr(live_sql, job.__name__.upper()), messy_dir)


def test_lapse_is_emitted_on_inactivity_and_corrected_by_late_purchases(
    spark, tmp_path
):
    job = Lapses(spark, str(tmp_path))
    lapse = (1, date(2024, 1, 1), date(2024, 3, 31))
    assert (
        deliver_and_run(
            job, "order_items", [make_order_item(1, 0), make_order_item(None, 89)]
        )
        == []
    )
    assert deliver_and_run(job, "order_items", [make_order_item(None, 90)]) == [
        (*lapse, None)
    ]
    assert deliver_and_run(job, "order_items", [make_order_item(1, 91)]) == [
        (*lapse, date(2024, 4, 1))
    ]
    assert deliver_and_run(job, "order_items", [make_order_item(1, 90)]) == []


def test_followup_trigger_fires_when_due_and_late_items_update_or_retract_it(
    spark, tmp_path
):
    job = FollowupTriggers(spark, str(tmp_path))
    assert deliver_and_run(job, "order_items", [make_order_item(1, 0)]) == []
    assert deliver_and_run(job, "order_items", [make_order_item(None, 3)]) == [
        (1, 3, NOON + timedelta(days=3), 10)
    ]
    assert deliver_and_run(
        job, "order_items", [make_order_item(1, -1), make_order_item(1, 1, price=0.0)]
    ) == [(1, 3, NOON + timedelta(days=2), 20)]
    assert deliver_and_run(job, "order_items", [make_order_item(1, 2)]) == []


def test_burst_is_flagged_once_and_only_after_it_is_finalized(spark, tmp_path):
    job = SessionOverload(spark, str(tmp_path), slack_seconds=0)
    future_dated_click = make_click(9, "home", 3e7, delay=-3e7 + 5, session="other")
    assert (
        deliver_and_run(
            job,
            "web_events",
            [make_click(1, "product", 0), make_click(2, "cart", 3), future_dated_click],
        )
        == []
    )
    assert (
        deliver_and_run(
            job, "web_events", [make_click(10, "home", 9003, session="other")]
        )
        == []
    )
    boundary_click = make_click(3, "home", 1803, delay=7200)
    flagged_bursts = deliver_and_run(
        job,
        "web_events",
        [boundary_click, make_click(11, "home", 10804, session="other")],
    )
    assert flagged_bursts == [
        (
            1,
            "s",
            NOON,
            NOON + timedelta(seconds=1803),
            3,
            3 / (1803 / 60 + 1),
            3,
            False,
            True,
        )
    ]
    job.close()
    assert (
        deliver_and_run(
            job, "web_events", [make_click(1, "product", 0), make_click(2, "cart", 3)]
        )
        == flagged_bursts
    )


def test_out_of_order_clicks_are_scored_within_slack_and_quarantined_beyond_it(
    spark, tmp_path, caplog
):
    job = SessionOverload(spark, str(tmp_path))
    deliver_and_run(job, "web_events", [make_click(9, "home", 7310, session="other")])
    too_late_click = make_click(3, "home", -1000, delay=7200, session="old")
    deliver_and_run(
        job,
        "web_events",
        [
            make_click(1, "product", 0, delay=7200),
            make_click(2, "cart", 3, delay=7197),
            too_late_click,
        ],
    )
    job.close()
    assert [(row.session_id, row.cart_velocity) for row in job.read().collect()] == [
        ("s", 3)
    ]
    assert [row.id for row in job.quarantine.read().collect()] == [3]
    assert "1 clicks came too far out of order" in caplog.text


def test_long_running_burst_joins_and_stores_each_click_once(
    spark, tmp_path, rows_opened, monkeypatch
):
    job = SessionOverload(spark, str(tmp_path))
    original_inside = clicks._inside
    join_input_counts = []
    monkeypatch.setattr(
        clicks,
        "_inside",
        lambda clicks_df, bursts_df: join_input_counts.append(clicks_df.count())
        or original_inside(clicks_df, bursts_df),
    )
    for start_id in (0, 100, 200):
        deliver_and_run(
            job,
            "web_events",
            [
                make_click(n, "home", n)
                for n in [*range(start_id, start_id + 100), *[start_id] * 900]
            ],
        )
    assert (
        len(stored_clicks := pq.read_table(tmp_path / "waiting"))
        == len(set(stored_clicks["id"].to_pylist()))
        == 300
    )
    assert set(join_input_counts) == {100} and rows_opened("waiting") == 0
    job.close()
    assert [row.n_events for row in job.read().collect()] == [300]


@pytest.mark.parametrize("kind", [CriticalEntries, FollowupTriggers, Lapses])
def test_rows_read_for_single_user_batch_do_not_scale_with_history(
    spark, messy_dir, tmp_path, rows_opened, kind
):
    table, extra_args, [sample_row, *_] = (
        "order_items",
        [],
        read_stored_rows(messy_dir, "mart_updates"),
    )
    if kind is CriticalEntries:
        table = "mart_updates"
        extra_args = [
            Scoring().scale(spark, messy_dir),
            read_table(spark, messy_dir, "mart_extract"),
        ]
    rows_read = []
    for n_users in (500, 5000):
        job = kind(spark, str(tmp_path / str(n_users)), *extra_args)
        rows = [
            sample_row | make_order_item(user_id, 0) | {"update_id": n}
            for n, user_id in enumerate([*range(n_users), 7])
        ]
        with setting(spark, SLICE_ROWS_SETTING, 100):
            deliver_and_run(job, table, rows[:-1], read=False)
            rows_read_before = rows_opened()
            deliver_and_run(job, table, rows[-1:], read=False)
        rows_read.append(rows_opened() - rows_read_before)
    assert rows_read[1] <= rows_read[0] + 200


def test_watch_mode_ingests_files_added_while_running(spark, messy_dir, tmp_path):
    input_dir = tmp_path / "shop"
    streamed_tables = ("order_items", "web_events")
    shutil.copytree(
        messy_dir,
        input_dir,
        ignore=shutil.ignore_patterns(*(f"{table}.*" for table in streamed_tables)),
    )
    for table in streamed_tables:
        (input_dir / f"{table}.parquet").mkdir()
    cli_args = [
        "--input",
        str(input_dir),
        "--output",
        str(tmp_path),
        "--watch-seconds",
        "0.2",
    ]
    job = OnboardingAlerts(spark, str(tmp_path), None, None)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(cli.main, ["stream_onboarding_alerts", *cli_args])
        try:
            for batch_id, table in enumerate(reversed(streamed_tables)):
                os.link(
                    f"{messy_dir}/{table}.parquet",
                    input_dir / f"{table}.parquet" / "delivery.parquet",
                )
                deadline = time.monotonic() + 300
                while (
                    not (job.critical.changes.has(batch_id) or future.done())
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()
    assert_matches_sql(job.read(), live_sql.STREAM_ONBOARDING_ALERTS, messy_dir)
    critical_alerts = [
        row for row in collect_records(job.read()) if row["alert_level"] == CRITICAL
    ]
    assert_same_rows(collect_records(job.critical.read()), critical_alerts)


def test_fast_cart_add_is_emitted_once_despite_clock_skew_in_other_sessions(
    spark, tmp_path
):
    job = FastCartAdds(spark, str(tmp_path))
    future_dated_clicks = [
        make_click(event_id, event_type, 3e7, delay=-3e7, session="other")
        for event_id, event_type in ((7, "product"), (9, "cart"))
    ]
    cart_click = make_click(2, "cart", 62.5)
    product_click = make_click(1, "product", 57.5, delay=7200)
    assert deliver_and_run(job, "web_events", [*future_dated_clicks, cart_click]) == []
    assert deliver_and_run(job, "web_events", [make_click(3, "home", 7257.5)]) == []
    assert deliver_and_run(job, "web_events", [make_click(4, "home", 7257.5)]) == []
    signals = deliver_and_run(job, "web_events", [product_click, product_click])
    assert signals == [(1, 2, 1, "s", cart_click["created_at"], 5.0)]
    assert deliver_and_run(job, "web_events", [product_click, cart_click]) == signals


def test_landed_events_are_readable_as_source_table(spark, tmp_path):
    job = EventLanding(spark, str(tmp_path))
    valid_event = make_click(1, "home", 0) | {"uri": "/" * 20_000}
    null_timestamp_event = make_click(2, None, 0) | {"created_at": None}
    deliver_and_run(
        job,
        "web_events",
        [valid_event, null_timestamp_event, valid_event, null_timestamp_event],
    )
    assert_same_rows(
        collect_records(read_table(spark, job.folder, "web_events")),
        [{column: valid_event[column] for column in SOURCE_TABLES["web_events"].names}],
    )
    assert [row.id for row in job.quarantine.read().collect()] == [2]


def test_mart_files_are_ingested_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for filename, lines in {
        "good.csv": VALID_LINES,
        "broken.csv": MALFORMED_LINES,
    }.items():
        (inbox / filename).write_text("\n".join([HEADER, *lines]), encoding="utf-8")
        job = MartFileIngestion(spark, str(tmp_path))
        job.catch_up(read_lines(spark.readStream, str(inbox)))
    assert job.mart().count() == len(VALID_LINES)
    assert sorted(row[:2] for row in job.rejected().collect()) == sorted(
        ("broken.csv", line) for line in MALFORMED_LINES
    )


def test_starting_job_does_not_modify_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    deliver_and_run(
        Lifecycles(spark, str(tmp_path)), "order_items", [make_order_item(1, 0)]
    )
    assert spark.conf.getAll == original_conf
