import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnspan.llm import alignment, jobs, linking
from churnspan.llm.alignment import aligned_items, label_occurrences
from churnspan.llm.components import connected_components
from churnspan.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
    pack_word_hashes,
)
from tests.llm.corpus_data import (
    find_connected_components,
    documents,
    apply_random_edits,
    make_documents,
    make_edge_case_rows,
    with_colliding_columns,
    make_words,
)
from tests.support import assert_same_rows, collect_records, read_stored_rows


def lcs_length(first, second):
    """Return the length of the longest common subsequence, using unbanded dynamic programming."""
    dp_row = np.zeros(len(second) + 1, int)
    second = np.array(second)
    for item in first:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (second == item))
        )
    return dp_row[-1]


def expected_clusters(texts):
    def make_shingles(text):
        words = [
            (word.strip(string.punctuation) or word).lower() for word in text.split()
        ]
        shingles = [
            hash(tuple(words[start : start + 5]))
            for start in range(max(1, len(words) - 4))
        ]
        return shingles, set(shingles)

    def is_near_duplicate(first_doc, second_doc):
        (first, first_set), (second, second_set) = first_doc, second_doc
        if 5 * min(len(first), len(second)) < 4 * max(
            len(first), len(second)
        ) or first_set.isdisjoint(second_set):
            return False
        return 9 * lcs_length(first, second) >= 4 * (len(first) + len(second))

    return find_connected_components(list(map(make_shingles, texts)), is_near_duplicate)


def actual_clusters(spark, texts, **options):
    rows = collect_records(
        cluster_near_duplicates(
            documents(spark, make_documents(texts)), **options
        ).orderBy("doc_id")
    )
    cluster_sizes = Counter(row["class_id"] for row in rows)
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in rows)
    assert all(row["class_size"] == cluster_sizes[row["class_id"]] for row in rows)
    return [row["class_id"] for row in rows]


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts per tile in each comparison round."""
    sizes_by_round = []
    original_tile_links = linking._tile_links

    def tile_links_spy(tiles_df, *args):
        sizes_by_round.append(
            [
                row["count"]
                for row in tiles_df.groupBy("bucket", "low", "high").count().collect()
            ]
        )
        return original_tile_links(tiles_df, *args)

    monkeypatch.setattr(linking, "_tile_links", tile_links_spy)
    return sizes_by_round


@settings(max_examples=300, deadline=None, database=None)
@given(
    *[st.lists(st.integers(0, 3), max_size=40)] * 2,
    st.integers(0, 40),
    st.sampled_from([1, 5, 4096]),
)
def test_banded_alignment_is_exact_within_band_and_never_overestimates(
    first, second, max_gaps, stripe_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIPE", stripe_size)
        actual = aligned_items(
            np.array(first, np.uint64), np.array(second, np.uint64), max_gaps
        )
    expected = lcs_length(first, second)
    assert (
        actual == expected
        if len(first) + len(second) - 2 * expected <= max_gaps
        else actual <= expected
    )


def test_repeated_items_get_unique_labels():
    labels = label_occurrences(np.array([7, 8, 7, 7], np.uint64))
    assert len(set(labels.tolist())) == 4
    assert (
        label_occurrences(np.array([7, 7], np.uint64)).tolist()
        == labels[[0, 2]].tolist()
    )


def test_minhash_collision_rate_reflects_similarity_and_word_order():
    words = make_words(1, 2000)
    minhash = OrderMinHash(n_hashes=2000)
    reordered = [
        word for start in range(1800, -1, -200) for word in words[start : start + 200]
    ]
    texts = pa.array(" ".join(text) for text in (words, words[:1600], reordered))
    original, truncated, shuffled = minhash.buckets(
        [minhash.shingles(text) for text in pack_word_hashes(texts)]
    )
    assert (original == truncated).mean() == pytest.approx(0.8**4, abs=0.04)
    assert (original == shuffled).mean() < 0.01


@pytest.mark.parametrize("block_items", [1_000_000, 3_000])
def test_clusters_match_all_pairs_alignment(spark, thin_slices, block_items):
    rng, texts = random.Random(3), []
    for seed in range(6):
        texts += [
            apply_random_edits(rng, make_words(seed, 150), rng.randint(0, 6))
            for _ in range(14)
        ]
    words = make_words(50, 400)
    texts += [words[start : start + 100] for start in range(0, 200, 9)]
    texts += [make_words(51, 100) + make_words(60 + n, 10 + 3 * n) for n in range(20)]
    texts += [
        words[200:] + words[:200],
        words,
        ["la"] * 50,
        ["la"] * 55,
        ["la"] * 90,
        ["Hi", "you!"],
        ["hi", "you"],
    ]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    assert actual_clusters(spark, texts, block_items=block_items) == expected_clusters(
        texts
    )


def test_splits_large_cluster_into_blocks_without_all_pairs_comparison(
    spark, tile_sizes
):
    rng = random.Random(1)
    texts = [
        " ".join(apply_random_edits(rng, make_words(0, 200), 2)) for _ in range(600)
    ]
    assert set(actual_clusters(spark, texts, block_items=60_000)) == {0}
    assert max(tile_sizes[0]) < 100
    assert sum(map(sum, tile_sizes)) <= len(texts) * OrderMinHash().n_hashes


def test_prunes_texts_sharing_only_a_passage_before_tiling(spark, tile_sizes):
    texts = [" ".join(make_words(0, 140) + make_words(n + 1, 60)) for n in range(500)]
    assert actual_clusters(spark, texts, block_items=3_000) == list(range(500))
    assert sum(tile_sizes[1]) < sum(tile_sizes[0]) / 10


def test_finds_connected_components_in_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((node, nodes[41]) for node in nodes[42:]),
        (5000, 5000),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges * 2, "node long, other long")
        ).collect()
    )
    assert actual == {
        node: min(component)
        for component in (nodes[:41], nodes[41:])
        for node in component
        if node != min(component)
    }


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    truncated_doc = rows[6] | {"doc_id": 30, "text": rows[6]["text"][5000:]}
    deduplicated_df = drop_near_duplicates(documents(spark, [*rows, truncated_doc]))
    assert_same_rows(
        collect_records(deduplicated_df),
        with_colliding_columns([rows[0], rows[3], *rows[6:-1]]),
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_all_pairs_alignment(spark, small_dir):
    docs = sorted(
        read_stored_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        docs[root_index]["doc_id"]
        for root_index in expected_clusters([row["text"] for row in docs])
    ]
    assert [
        row["class_id"]
        for row in collect_records(
            jobs.near_duplicates(spark, small_dir).orderBy("doc_id")
        )
    ] == expected
