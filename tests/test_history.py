from churnspan.operators import history
from churnspan.operators.history import HistoryTable, KeyedTable
from churnspan.operators.skew import SLICE_ROWS_SETTING, KeySet
from churnspan.schemas import BIGINT, STRING, schema
from churnspan.sources.storage import (
    WorkTable,
    list_names,
    materialize,
    materialize_and_clean_up,
    get_shared_folder,
    work_scope,
)
from churnspan.sources.tables import create_small_df
from tests.support import setting, list_part_files


def test_keyed_table_applies_batches_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "COMPACT_EVERY", 2)
    table_schema = schema(user_id=BIGINT, day=BIGINT, value=STRING)
    table = KeyedTable(spark, str(tmp_path), table_schema, ["user_id", "day"])

    def make_df(*rows):
        return create_small_df(spark, rows, table_schema)

    def read_rows(before=None):
        return sorted(map(tuple, table.read(before).filter("user_id < 10").collect()))

    def make_user_keys(*user_ids):
        return [
            KeySet(make_df(*((user_id, 0, None) for user_id in user_ids)), "user_id")
        ]

    assert read_rows() == []
    table.upsert(
        0,
        make_df(
            (1, 1, "a"),
            (1, 2, None),
            (1, 3, "c"),
            (2, 1, "d"),
            *((n, 1, "") for n in range(10, 30)),
        ),
    )
    table.reconcile(
        1, make_df((1, 1, None), (1, 2, None), (1, 4, "e")), make_user_keys(1)
    )
    assert table.changes.read([1]).count() == 3
    table.upsert(1, make_df((9, 9, "a committed batch stays as it is")))
    table.upsert(2, make_df((2, 1, "f")))
    assert read_rows() == [(1, 1, None), (1, 2, None), (1, 4, "e"), (2, 1, "f")]
    table.reconcile(3, make_df((1, 3, "back")), make_user_keys(1, 2))
    table.upsert(0, make_df((9, 9, "so does one that was released")))
    assert list_names(spark, f"{tmp_path}/runs") == ["batch=1", "batch=3"]
    assert read_rows() == [(1, 3, "back")]
    assert read_rows(before=2) == [(1, 1, None), (1, 2, None), (1, 4, "e"), (2, 1, "d")]


def test_history_compaction_keeps_all_rows_and_deletes_only_its_own_files(
    spark, tmp_path, rows_opened
):
    def open_table():
        return HistoryTable(spark, str(tmp_path), schema(id=BIGINT), "id")

    table = open_table()
    with setting(spark, SLICE_ROWS_SETTING, 20):
        open_table().append(0, spark.range(30))
        for batch_id in range(1, 9):
            table.append(batch_id, spark.range(20 * batch_id, 20 * batch_id + 30))
    assert list_names(spark, f"{tmp_path}/changes") == ["batch=0", "batch=7", "batch=8"]
    assert len(list_names(spark, f"{tmp_path}/runs")) == 2
    assert open_table().read().count() == 9 * 30
    rows_opened_before = rows_opened()
    assert [
        row.id
        for row in table.read(among=[KeySet(spark.range(45, 46), "id")]).collect()
    ] == [45, 45]
    assert rows_opened() - rows_opened_before <= 30 + 2 * 20


def test_backfill_is_not_compacted_on_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "COMPACT_EVERY", 3)
    table = HistoryTable(spark, str(tmp_path), schema(id=BIGINT), "id")
    latest_runs = []
    with setting(spark, SLICE_ROWS_SETTING, 20):
        for batch_id, n_rows in enumerate([50, 50, 50, 50, 50, 8]):
            table.append(batch_id, spark.range(n_rows))
            latest_runs.append(list_names(spark, f"{tmp_path}/runs")[-1])
            assert (
                table.read(among=[KeySet(spark.range(7, 8), "id")]).count()
                == batch_id + 1
            )
    assert latest_runs == [f"batch={batch_id}" for batch_id in (0, 0, 0, 3, 3, 5)]


def test_work_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    files_before = list_part_files(get_shared_folder(spark))
    with work_scope():
        result_df = materialize_and_clean_up(
            lambda: materialize(WorkTable(outer_df).rows)
        )
        assert {
            file.parent
            for file in list_part_files(get_shared_folder(spark)) - files_before
        } == {
            file.parent
            for file in list_part_files(get_shared_folder(spark))
            if file.as_uri() in result_df.inputFiles()
        }
        assert result_df.count() == 3
    assert (
        list_part_files(get_shared_folder(spark)) == files_before
        and outer_df.count() == 3
    )
