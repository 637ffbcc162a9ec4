import pickle
from contextlib import closing

import numpy as np
import pytest
from pyspark import RDD

from churnspan.operators import blocks


@pytest.mark.parametrize(("parts", "n_bytes"), [(1, 16), (5, 16), (12, 2**30)])
def test_totals_are_independent_of_aggregation_depth(spark, parts, n_bytes):
    def group_by_remainder(table):
        ids = table["id"].to_numpy()
        return [(key, ids[ids % 3 == key]) for key in range(3)]

    def count_and_sum(block):
        key, ids = block
        return {} if key == 1 else {key: np.array([len(ids), ids.sum()])}

    totals = blocks.sum_blocks(
        blocks.pack_partitions(spark.range(0, 300_000, 1, parts), group_by_remainder),
        count_and_sum,
        n_bytes,
    )
    assert {key: total / count for key, (count, total) in totals.items()} == {
        0: 149_998.5,
        2: 150_000.5,
    }


@pytest.mark.parametrize(("parts", "fan_in"), [(3, 48), (12, 48), (12, 4)])
def test_driver_collects_only_final_total_of_large_partial_sums(
    spark, monkeypatch, parts, fan_in
):
    collected_bytes = []
    original_collect = RDD.collect
    length = 2**17

    def collect_spy(rdd):
        result = original_collect(rdd)
        collected_bytes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    monkeypatch.setattr(blocks, "_FAN_IN", fan_in)
    numbers_rdd = spark.sparkContext.parallelize(range(parts), parts)
    totals = blocks.sum_blocks(
        numbers_rdd, lambda number: {"all": np.full(length, float(number))}, 8 * length
    )
    assert np.array_equal(totals["all"], np.full(length, sum(range(parts))))
    assert 8 * length < sum(collected_bytes) < 9 * length


def test_large_sum_rounding_matches_summing_in_partition_order(spark):
    terms = np.random.default_rng(0).lognormal(sigma=10, size=(12, 100))
    totals = blocks.sum_blocks(
        spark.sparkContext.parallelize(list(terms), 12),
        lambda row: {"all": row},
        1 << 20,
    )
    assert np.array_equal(totals["all"], np.cumsum(terms, axis=0)[-1])


@pytest.mark.parametrize("fan_in", [2, 48])
def test_iterative_aggregator_finalises_with_totals_from_all_passes(
    spark, monkeypatch, fan_in
):
    def make_multiplier(factor):
        return lambda number: {number % 3: np.array([factor * number])}

    def flatten(totals):
        return np.concatenate(totals).tolist()

    monkeypatch.setattr(blocks, "_FAN_IN", fan_in)
    numbers_rdd = spark.sparkContext.parallelize(range(9), 5)
    with closing(blocks.IterativeAggregator(2)) as aggregator:
        assert aggregator.run(
            numbers_rdd, make_multiplier(1), dict.fromkeys(range(3), flatten)
        ) == {0: [9], 1: [12], 2: [15]}
        assert aggregator.run(
            numbers_rdd, make_multiplier(10), {1: flatten, 2: flatten}
        ) == {1: [12, 120], 2: [15, 150]}


def test_tree_depth_grows_with_result_size_and_partition_count():
    assert [blocks.tree_depth(32, megabytes << 20) for megabytes in (1, 16, 200)] == [
        1,
        2,
        5,
    ]
    assert blocks.tree_depth(100_000, 8) == 3


def test_shard_size_is_bounded(spark):
    for n_rows in (10**4, 10**7, 10**10):
        for n_models in (1, 30):
            assert n_rows / blocks.choose_shard_count(spark, n_rows, n_models) <= 10**7
