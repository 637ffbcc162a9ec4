import csv
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnspan.schemas import BIGINT, DATE, TIMESTAMP_NTZ, schema
from churnspan.sources import mart_files
from churnspan.sources.deduplicated import DeduplicatedTable
from churnspan.sources.storage import read_json, get_shared_folder, write_note
from churnspan.sources.tables import (
    SchemaMismatch,
    collect_bounded,
    read_table,
    create_small_df,
)
from tests.shop_data import MALFORMED_LINES, VALID_LINES, HEADER
from tests.support import collect_records, setting

USERS = {
    "id": [1],
    "age": [30],
    "gender": ["F"],
    "traffic_source": ["Search"],
    "created_at": [datetime(2024, 7, 1)],
}


def write_users(data_dir, columns):
    pq.write_table(pa.table(columns), data_dir / "shop_users.parquet")
    return str(data_dir)


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_users"):
        read_table(spark, str(tmp_path), "shop_users")


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="lacks the column age"):
        read_table(
            spark,
            write_users(tmp_path, {k: v for k, v in USERS.items() if k != "age"}),
            "shop_users",
        )
    with pytest.raises(SchemaMismatch, match="age is string, not bigint"):
        read_table(spark, write_users(tmp_path, USERS | {"age": ["30"]}), "shop_users")


def test_tz_aware_timestamps_are_read_as_utc_and_extra_columns_are_ignored(
    spark, tmp_path
):
    data_dir = write_users(
        tmp_path,
        USERS | {"created_at": [datetime(2024, 7, 1, tzinfo=UTC)], "extra": [0]},
    )
    assert (
        collect_records(read_table(spark, data_dir, "shop_users"))
        == pa.table(USERS).to_pylist()
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="More than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_json_metadata_file_cannot_be_overwritten(spark, tmp_path):
    path = f"{tmp_path}/new/_note.json"
    write_note(spark, path, {"level": "メール"})
    with pytest.raises(FileExistsError):
        write_note(spark, path, {})
    assert read_json(spark, path) == {"level": "メール"}


@pytest.fixture
def mart_folder(tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a b+c.csv").write_bytes(
        "\r\n".join(["﻿" + HEADER, *VALID_LINES, "", *MALFORMED_LINES]).encode()
    )
    (folder / "long.csv").write_text("\n".join([HEADER, *[VALID_LINES[0]] * 500, ""]))
    return str(folder)


def test_every_mart_file_line_is_loaded_rejected_or_skipped(
    spark, mart_folder, tmp_path
):
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", 4096),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        result = mart_files.load_mart_files(
            spark, f"{tmp_path}/missing", f"{tmp_path}/lines", fallback=mart_folder
        )
    assert result.counts == {
        "loaded": 500 + len(VALID_LINES),
        "rejected": len(MALFORMED_LINES),
        "skipped": 3,
    }
    assert sorted(row[:2] for row in result.rejected.collect()) == sorted(
        ("a b+c.csv", line) for line in MALFORMED_LINES
    )
    assert [
        tuple(row)
        for row in result.mart.filter("user_id IN (2, 3)").orderBy("user_id").collect()
    ] == [
        (2, None, None, None, 100, 0.5, 5, 0, 0, 1, 7, 0),
        (3, -1, " m ", 'Partner, "Gold"', 1, 1, 1, 1, 1, 1, 7, 1),
    ]


def test_mart_load_raises_when_primary_and_fallback_paths_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="first or .*second"):
        mart_files.load_mart_files(
            spark, f"{tmp_path}/first", f"{tmp_path}/lines", f"{tmp_path}/second"
        )


@pytest.mark.parametrize("adaptive", [True, False])
def test_large_archived_file_is_restored_as_multiple_part_files(
    spark, messy_dir, tmp_path, monkeypatch, adaptive
):
    monkeypatch.setattr(mart_files, "_LINES_PER_PART", 4)
    with setting(spark, "spark.sql.adaptive.enabled", adaptive):
        mart_files.restore_files(
            read_table(spark, messy_dir, "mart_csv_lines"), f"{tmp_path}/files"
        )
    result = mart_files.load_mart_files(spark, f"{tmp_path}/files", f"{tmp_path}/lines")
    assert (
        len(list((tmp_path / "files" / "file_name=mixed.csv").rglob("part-*.txt"))) > 5
    )
    assert (result.counts["loaded"], result.counts["rejected"]) == (
        len(VALID_LINES) + 2,
        len(MALFORMED_LINES),
    )


def test_append_deduplicates_within_and_across_batches(spark, tmp_path):
    table_schema = schema(id=BIGINT, received_at=TIMESTAMP_NTZ)
    table = DeduplicatedTable(spark, str(tmp_path), table_schema, "id", "day")
    # Simulate uncommitted output from a write that was killed after its tasks had finished.
    uncommitted_dir = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_202401010000000000_0001_m_000000"
        / "day=2024-01-01"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [0]}), uncommitted_dir / "part-00000.parquet")
    for ids in ([0, 0, 1, 2], [2, 3, 3, 4], [], [0, 1, 2, 3, 4]):
        rows = [(n, datetime(2024, 2, 1, n), date(2024, 1, 1 + n // 2)) for n in ids]
        table.append(create_small_df(spark, rows, schema(table_schema, day=DATE)))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]
