"""End-to-end tests of pipeline runs, most with fewer trials and trees than the defaults."""

from dataclasses import replace

import numpy as np
import pytest

from churnspan import cli
from churnspan.operators.alerts import CRITICAL, STABLE, WARNING
from churnspan.operators.rules import MartRules
from churnspan.plans import features_sql, runs
from churnspan.plans.preparation_sql import impute_velocity
from churnspan.schemas import BURNOUT_RATIO, MART
from churnspan.sources.run_record import Run, open_run, find_unfinished_run
from churnspan.sources.storage import list_names
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_stored_rows,
)


def assert_alerts_on(alerts, mart_sql, data_dir):
    expected = run_sql(
        f"WITH mart AS ({mart_sql}) {impute_velocity('mart', 'mart')}", data_dir
    )
    assert_same_rows(
        [{name: row[name] for name in MART.names} for row in alerts], expected
    )
    scores = [row["predicted_risk_score"] for row in alerts]
    assert (min(scores), max(scores)) == (0, 1)
    tiers = [
        CRITICAL if score >= 0.75 else WARNING if score >= 0.4 else STABLE
        for score in scores
    ]
    assert [row["alert_level"] for row in alerts] == tiers
    assert brute_force.c_index(alerts, "predicted_risk_score") > brute_force.c_index(
        alerts, BURNOUT_RATIO
    )


def test_run_failure_is_recorded_and_reraised(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        runs.churn_alert_run(
            spark,
            "unused",
            str(tmp_path),
            f"{tmp_path}/first",
            f"{tmp_path}/second",
            "doomed",
        )
    [attempt] = Run(spark, str(tmp_path), "doomed").attempts()
    assert attempt["status"] == "failed" and "No mart files" in attempt["error"]


def test_only_latest_run_for_same_input_is_resumed(spark, tmp_path):
    with pytest.raises(InterruptedError), open_run(
        spark, str(tmp_path), "shop A", "stopped"
    ):
        raise InterruptedError
    assert find_unfinished_run(spark, str(tmp_path), "shop A") == "stopped"
    assert find_unfinished_run(spark, str(tmp_path), "shop B") is None
    with open_run(spark, str(tmp_path), "shop A", "finished"):
        pass
    assert find_unfinished_run(spark, str(tmp_path), "shop A") is None


def test_cli_runs_job(spark, messy_dir, tmp_path):
    cli.main(["feature_mart", "--input", messy_dir, "--output", str(tmp_path)])
    assert list((tmp_path / "mart").glob("*.csv"))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/feature_mart.parquet"),
        features_sql.FEATURE_MART,
        messy_dir,
    )
    cli.main(
        [
            "churn_labels_backfill",
            "--input",
            messy_dir,
            "--output",
            str(tmp_path),
            "--month-end",
            "2024-02-29",
        ]
    )
    assert list_names(spark, f"{tmp_path}/labels") == ["as_of_date=2024-02-29"]


def test_cli_overrides_business_rules_and_keeps_other_defaults(
    spark, messy_dir, tmp_path
):
    options = "--undone-statuses Returned cancelled --night-hours 23 0 1 --lookback-days 2 --first-day-hours 73"
    cli.main(
        [
            "feature_mart",
            "--input",
            messy_dir,
            "--output",
            str(tmp_path),
            *options.split(),
        ]
    )
    rules = MartRules(
        ("Returned", "cancelled"),
        lookback_days=2,
        night_hours=(23, 0, 1),
        first_day_hours=73,
    )
    assert_same_rows(
        read_stored_rows(tmp_path, "feature_mart"),
        run_sql(features_sql.build_mart_sql(rules=rules), messy_dir),
    )

    cli.main(
        [
            "rule_change_impact",
            "--input",
            messy_dir,
            "--output",
            str(tmp_path),
            "--warning-from",
            "0.75",
        ]
    )
    rows = read_stored_rows(tmp_path, "rule_change_impact")
    assert all(
        row["is_churned"] == row["default_is_churned"] is not None for row in rows
    )
    transitions = {(row["default_alert_level"], row["alert_level"]) for row in rows}
    assert transitions == {(CRITICAL, CRITICAL), (WARNING, STABLE), (STABLE, STABLE)}


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
