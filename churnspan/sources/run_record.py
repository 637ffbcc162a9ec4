"""Run metadata: the start and end time of each attempt, and which stages have completed."""

import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from churnspan.sources.storage import exists, list_names, read_json, write_note

log = logging.getLogger(__name__)

SUCCEEDED, FAILED = "succeeded", "failed"


class Run:
    """A pipeline run whose stages store their results under ``<output_dir>/runs/<run_id>``."""

    def __init__(self, spark: SparkSession, output_dir: str, run_id: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
            raise ValueError(
                f"A run id is made of letters, digits, '.', '_' and '-', unlike {run_id!r}"
            )
        self.spark = spark
        self.output_dir = output_dir
        self.run_id = run_id
        self.folder = f"{output_dir}/runs/{run_id}"

    def stage(self, name: str, stage_fn: Callable[[], dict | None]) -> dict:
        """Return the stage's metrics, calling ``stage_fn`` unless it has completed since the last successful attempt."""
        success_count = sum(
            attempt.get("status") == SUCCEEDED for attempt in self.attempts()
        )
        marker_path = f"{self.folder}/stages/{success_count}/{name}.json"
        if exists(self.spark, marker_path):
            log.info("Run %s: stage %s is already finished", self.run_id, name)
        else:
            log.info("Run %s: starting stage %s", self.run_id, name)
            write_note(self.spark, marker_path, stage_fn() or {})
        return read_json(self.spark, marker_path)

    def attempts(self) -> list[dict]:
        """Return the run's attempts, oldest first. An attempt without a ``status`` is still running or was killed."""
        attempts_by_number = {}
        for name in list_names(self.spark, f"{self.folder}/record"):
            if match := re.fullmatch(r"(\d+)-(opened|closed)\.json", name):
                attempts_by_number.setdefault(int(match[1]), {}).update(
                    read_json(self.spark, f"{self.folder}/record/{name}")
                )
        return [attempts_by_number[number] for number in sorted(attempts_by_number)]


@contextmanager
def open_run(
    spark: SparkSession, output_dir: str, subject: str, run_id: str | None = None
) -> Iterator[Run]:
    """Start an attempt of a new or existing run and record its status on exit. ``subject`` names the job and input."""
    run = Run(
        spark,
        output_dir,
        run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
    )
    prefix = f"{run.folder}/record/{len(run.attempts())}"
    write_note(
        spark,
        f"{prefix}-opened.json",
        {"subject": subject, "opened_at": _utc_now_iso()},
    )
    try:
        yield run
    except BaseException as error:
        write_note(
            spark,
            f"{prefix}-closed.json",
            {"status": FAILED, "error": repr(error), "closed_at": _utc_now_iso()},
        )
        raise
    write_note(
        spark,
        f"{prefix}-closed.json",
        {"status": SUCCEEDED, "closed_at": _utc_now_iso()},
    )


def find_unfinished_run(
    spark: SparkSession, output_dir: str, subject: str
) -> str | None:
    """Return the run ID of the latest attempt for ``subject``, or None if it succeeded or there are no attempts."""
    attempts = [
        (attempt["opened_at"], run_id, attempt.get("status") == SUCCEEDED)
        for run_id in list_names(spark, f"{output_dir}/runs")
        for attempt in Run(spark, output_dir, run_id).attempts()
        if attempt["subject"] == subject
    ]
    _, run_id, succeeded = max(attempts, default=(None, None, True))
    return None if succeeded else run_id


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="microseconds")
