import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from churnspan.operators import sessions
from churnspan.operators.quantiles import exact_median, exact_quantiles
from churnspan.operators.skew import (
    SLICE_ROWS_SETTING,
    KeySet,
    SkewProfile,
    SlicedWindow,
    repeat_rows,
    deduplicate_within_batches,
)
from churnspan.schemas import DOUBLE, schema
from churnspan.sources.tables import read_table, create_small_df
from tests.support import assert_same_rows, get_physical_plan, collect_records, setting


@pytest.fixture
def rows(spark):
    """Yield skewed rows: a third of the keys are 'hot' and a third null. The first sort column has ties and nulls."""
    with setting(spark, SLICE_ROWS_SETTING, 300):
        yield spark.range(0, 9000, 1, 12).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 400) END AS key",
            "nullif(id * 7919 % 50, 0) AS position",
            "nullif(id % 5, 0) AS value",
        )


@pytest.mark.parametrize("keys", [("key",), ()])
def test_sliced_window_matches_unsliced_window(rows, keys):
    def apply_window(window):
        shifted_df = window.lag(
            window.lead(rows, {"next_value": "value"}), {"previous_value": "value"}
        )
        return collect_records(
            window.row_number(
                window.sums_before(shifted_df, {"sum_before": col("value")}), "number"
            )
        )

    sliced_window = SkewProfile.of(rows, "key", "position", "id").window(
        keys, ["position", "id"]
    )
    assert sliced_window.is_sliced
    assert_same_rows(
        apply_window(sliced_window),
        apply_window(SlicedWindow(keys, ("position", "id"))),
    )


def test_slices_stay_under_twice_target_size(rows):
    window = SkewProfile.of(rows, "key", "position", "id").window(
        ["key"], ["position", "id"]
    )
    assert (
        window.assign(rows)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2 * 300
    )


def test_window_is_not_sliced_for_uniform_keys(rows):
    assert (
        not SkewProfile.of(rows, "id", "position")
        .window(["id"], ["position"])
        .is_sliced
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup_df = rows.filter("id < 300").groupBy("key").agg(F.min("id").alias("found"))
    salted_df = SkewProfile.of(rows, "key").join(rows, lookup_df, "key", how)
    assert_same_rows(
        collect_records(salted_df), collect_records(rows.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_df = SkewProfile.of(rows, "key").join(
            rows, rows.select("key").distinct().hint("merge"), "key"
        )
        records = collect_records(
            joined_df.select("key", spark_partition_id().alias("task"))
        )
    assert (
        np.bincount([row["task"] for row in records if row["key"] == "hot"]).max()
        <= 1500
    )


@pytest.mark.parametrize("n_keys", [20, 400])
def test_key_set_is_broadcast_only_when_small(spark, rows, n_keys):
    expected_keys = {"hot", *map(str, range(n_keys))}
    key_set = KeySet(
        rows.filter(col("key").isin(expected_keys) | col("key").isNull()), "key"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert ("Broadcast" in get_physical_plan(key_set.inside(rows))) == (
            n_keys < 300
        )
    assert {
        row["key"] for row in collect_records(key_set.inside(rows))
    } == expected_keys
    assert (
        key_set.inside(rows).count()
        == rows.filter(col("key").isin(expected_keys)).count()
    )


def test_heavily_duplicated_events_are_aggregated_before_shuffle(
    spark, messy_dir, thin_slices
):
    events_df = read_table(spark, messy_dir, "web_events")
    counts_df = sessions.count_duplicates(
        events_df, sessions.build_click_window(sessions.profile_event_skew(events_df))
    )
    total_copies, max_copies = counts_df.agg(F.sum("copies"), F.max("copies")).first()
    assert total_copies == events_df.count()
    assert max_copies > 20


def test_batch_deduplication_keeps_every_key_and_reduces_duplicates(spark):
    deduplicated_df = deduplicate_within_batches(
        spark.range(0, 9000, 1, 4).selectExpr("if(id % 3 = 0, 0, id) AS id"), "id"
    )
    assert (
        deduplicated_df.distinct().count(),
        deduplicated_df.filter("id = 0").count(),
    ) == (6001, 4)


def test_repeated_rows_are_numbered_and_distributed_across_partitions(
    spark, thin_slices
):
    repeated_df = repeat_rows(
        spark.createDataFrame([(1,), (5,), (6,), (200,)], "times long"),
        "times",
        "number",
    )
    records = collect_records(repeated_df.withColumn("task", spark_partition_id()))
    assert sorted((row["times"], row["number"]) for row in records) == [
        (times, number) for times in (1, 5, 6, 200) for number in range(1, times + 1)
    ]
    assert len({row["task"] for row in records if row["times"] == 200}) > 4


@pytest.mark.parametrize("slice_rows", [3, 10_000])
@pytest.mark.parametrize("size", [0, 1, 2, 40, 301])
def test_quantiles_are_exact_whether_or_not_histogram_fits_on_driver(
    spark, slice_rows, size
):
    values = np.random.default_rng(size).normal(size=size).round(2)
    values[: size // 3] = -0.5
    values_df = create_small_df(
        spark, [(value,) for value in [None, *values.tolist()]], schema(x=DOUBLE)
    )
    with setting(spark, SLICE_ROWS_SETTING, slice_rows):
        median = exact_median(values_df, col("x"))
        deciles = exact_quantiles(values_df, {"x": col("x"), "nothing": lit(None)}, 10)
    assert median == (np.median(values) if size else None)
    assert deciles == {
        "x": [np.sort(values)[(k * size - 1) // 10] for k in range(1, 11) if size],
        "nothing": [],
    }
