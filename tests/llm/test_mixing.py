import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from churnspan.llm import jobs
from churnspan.llm.corpus import hash_range_slice
from churnspan.llm.mixing import mix_sources, permute_index
from churnspan.operators.skew import SLICE_ROWS_SETTING
from tests.llm.corpus_data import (
    WIDE_DOCUMENTS,
    make_document,
    documents,
    make_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    setting,
    read_stored_rows,
)


def split(text):
    return re.findall("[^ \t-\r]+", text or "")


def expected_targets(rows):
    """Allocate the word budget by weight, capping each source at three epochs and redistributing the excess."""
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split(row["text"]))
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in weights if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and scale * weights[name] > 3 * size
        }
        if not newly_capped:
            return {
                name: (size, capped.get(name, scale * weights[name]))
                for name, size in sizes.items()
            }
        capped |= newly_capped


def assert_meets_targets(usage, rows):
    targets = expected_targets(rows)
    sizes = Counter((row["doc_id"], len(split(row["text"]))) for row in rows)
    assert Counter((row["doc_id"], row["size"]) for row in usage) == sizes
    for source, (size, target) in targets.items():
        source_rows = [row for row in usage if row["source"] == source]
        assert all(
            row["source_size"] == size and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        epochs = target / max(size, 1)
        assert all(
            np.floor(epochs) * row["size"]
            <= row["taken"]
            <= np.ceil(epochs) * row["size"]
            for row in source_rows
        )


@pytest.fixture(scope="module")
def rows():
    """Return documents whose words encode their document ID and position, with one hot and one undersized source."""
    sources = ["hot"] * 300 + ["Z"] * 60 + ["é"] * 90 + [None] * 50 + ["tiny"] * 3
    return [
        make_document(n, " \n".join(f"{n}.{k}" for k in range(n % 41)), name)
        for n, name in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        documents(spark, rows), (1, 2, 3), block_words=8, shard_blocks=32
    )


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases = [
        (size, key, index)
        for size in (1, 2, 7, 500)
        for key in (1, 2)
        for index in range(size)
    ]
    df = spark.createDataFrame(cases, "size long, key long, index long")
    permutations = defaultdict(list)
    for size, key, permuted in df.select(
        "size", "key", permute_index(*map(col, ("index", "size", "key")))
    ).collect():
        permutations[size, key].append(permuted)
    assert all(
        sorted(indices) == list(range(size))
        for (size, _), indices in permutations.items()
    )
    assert (
        abs(
            np.corrcoef([range(500), permutations[500, 1], permutations[500, 2]])
            - np.eye(3)
        ).max()
        < 0.15
    )


def test_sources_meet_target_word_counts(mix, rows):
    assert_meets_targets(collect_records(mix.usage()), rows)


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix):
    blocks = collect_records(mix.blocks())
    sampled_counts = {
        row["doc_id"]: row["taken"]
        for row in collect_records(mix.usage())
        if row["taken"]
    }
    word_counts = Counter(word for block in blocks for word in split(block["text"]))
    assert (
        Counter(int(word.split(".")[0]) for word in word_counts.elements())
        == sampled_counts
    )
    assert max(word_counts.values()) == 3
    assert all(len(split(block["text"])) == block["n_words"] <= 8 for block in blocks)
    assert sum(block["n_words"] < 8 for block in blocks) <= 3 * 5
    mixed_docs = collect_records(mix.documents())
    assert (
        Counter(word for row in mixed_docs for word in split(row["text"]))
        == word_counts
    )
    assert all(
        list(row) == WIDE_DOCUMENTS.names and row["n_chars"] == len(row["text"])
        for row in mixed_docs
    )


def test_shards_are_full_and_source_counts_have_multinomial_variance(mix):
    slots = collect_records(
        mix.spans.select("shard", "slot", "source_no", "epoch")
        .distinct()
        .orderBy("shard", "slot")
    )
    assert [(row["shard"], row["slot"]) for row in slots] == [
        divmod(n, 32) for n in range(len(slots))
    ]
    source_mask = np.array([row["source_no"] == 1 for row in slots])
    counts = source_mask[: len(slots) // 32 * 32].reshape(-1, 32).sum(axis=1)
    fraction = source_mask.mean()
    assert 0.5 < counts.var() / (32 * fraction * (1 - fraction)) < 1.8
    for source in range(5):
        epochs = [
            epoch
            for _, epoch in sorted(
                (r["shard"], r["epoch"]) for r in slots if r["source_no"] == source
            )
        ]
        assert epochs == sorted(epochs)


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    with setting(spark, SLICE_ROWS_SETTING, 3):
        reordered_mix = mix_sources(
            documents(spark, rows[::-1]).repartition(5),
            (1, 2, 3),
            block_words=8,
            shard_blocks=32,
        )
    assert_same_rows(
        collect_records(reordered_mix.spans.drop("row_no")),
        collect_records(mix.spans.drop("row_no")),
    )


def test_splits_skewed_source_into_bounded_hash_ranges(spark):
    with setting(spark, SLICE_ROWS_SETTING, 1000):
        counts_df = (
            spark.range(100_000)
            .groupBy(hash_range_slice(spark, xxhash64("id"), lit(100_000), 10**9))
            .count()
        )
    assert counts_df.agg(F.max("count")).first()[0] < 1200


def test_applies_per_source_weights_and_budget(spark, rows):
    sources_df = mix_sources(
        documents(spark, rows), {"hot": 3, None: 1, "Z": 0}, budget=0.1
    ).sources
    total_words = sum(len(split(row["text"])) for row in rows)
    expected = {
        "hot": 0.075 * total_words,
        None: 0.025 * total_words,
        "Z": 0,
        "é": 0,
        "tiny": 0,
    }
    assert dict(sources_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_handles_edge_case_rows(spark):
    mix = mix_sources(documents(spark, make_edge_case_rows()), (1, 2, 3))
    usage = collect_records(mix.usage())
    assert_meets_targets(usage, make_edge_case_rows())
    assert sum(
        len(split(row["text"])) for row in collect_records(mix.documents())
    ) == sum(row["taken"] for row in usage)


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, None), make_document(2, " ", "other")]]
)
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), (1, 2, 3))
    assert [(row["target"], row["taken"]) for row in collect_records(mix.usage())] == [
        (0, 0)
    ] * len(rows)
    assert mix.documents().collect() == []


def test_job_meets_targets_without_python_udfs(spark, small_dir):
    usage_df = jobs.source_mix(spark, small_dir)
    assert_meets_targets(
        collect_records(usage_df), read_stored_rows(small_dir, "documents")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(usage_df)
    )
