import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from churnspan.llm import jobs
from churnspan.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSignatures,
    cluster_by_fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus_data import (
    find_connected_components,
    documents,
    apply_random_edits,
    make_documents,
    make_edge_case_rows,
    make_text,
    make_words,
)
from tests.support import collect_records, read_stored_rows


def signatures(text, length=2, distance=1):
    tokens = [
        (word.strip(string.punctuation) or word).lower()
        for word in (text or "").split()
    ]
    content_words = [word for word in tokens if word not in COMMON_WORDS]
    has_anchors = not COMMON_WORDS.isdisjoint(tokens)
    chains, content_offset = set(), 0
    for position, word in enumerate(tokens):
        content_offset += word not in COMMON_WORDS
        if word in COMMON_WORDS or position == 0 or not has_anchors:
            chains.add(
                (
                    word,
                    *content_words[
                        content_offset
                        + distance
                        - 1 : content_offset
                        + distance * length : distance
                    ],
                )
            )
    return chains


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def expected_clusters(texts, threshold):
    return find_connected_components(
        list(map(signatures, texts)),
        lambda left, right: jaccard(left, right) >= threshold,
    )


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_fingerprints_and_similarity_match_reference_signatures(
    spark, length, distance
):
    rng = random.Random(1)
    long_text = make_text(1, 100_000)
    pairs = [
        (make_text(n, 80), " ".join(apply_random_edits(rng, make_words(n, 80), n)))
        for n in range(30)
    ]
    pairs += [
        (None, ""),
        (" ", "the"),
        ("The cat, a dog!", "the CAT a dog"),
        ("x1 x2 x3 x4", "x0 x2 x3 x4"),
    ]
    pairs += [(long_text, long_text), (long_text, long_text + " and one more thing")]
    extractor = SpotSignatures(chain_length=length, distance=distance)
    left, right = (extractor.fingerprint(col(name)) for name in "ab")
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    result_df = pairs_df.select(
        left,
        fingerprint_similarity(left, right),
        fingerprint_similarity(left, right, 0.7),
    )
    for (fingerprint, exact, pruned), pair in zip(
        result_df.collect(), pairs, strict=True
    ):
        signature_sets = [signatures(text, length, distance) for text in pair]
        assert (len(fingerprint), exact, pruned) == (
            4 * len(signature_sets[0]),
            jaccard(*signature_sets),
            exact if exact >= 0.7 else 0,
        )


@pytest.mark.parametrize(
    ("threshold", "block_items"), [(0.8, 3_000), (0.5, 1_000_000), (1.0, 1_000_000)]
)
def test_partitioning_and_pruning_preserve_clusters(spark, threshold, block_items):
    rng = random.Random(2)
    texts = [
        apply_random_edits(rng, make_words(n % 7, 20 + 25 * (n % 7)), rng.randrange(9))
        for n in range(90)
    ]
    texts += [
        make_words(9, size)
        for size in (8, 12, 16, 20, 30, 40, 50, 62, 80, 130, 160, 400)
    ]
    texts = [" ".join(text) for text in texts]
    clusters_df = cluster_by_fingerprint(
        documents(spark, make_documents(texts)), threshold, block_items=block_items
    )
    assert [
        row["class_id"] for row in collect_records(clusters_df.orderBy("doc_id"))
    ] == expected_clusters(texts, threshold)


def test_clustering_handles_edge_case_rows(spark):
    rows = collect_records(
        cluster_by_fingerprint(documents(spark, make_edge_case_rows()))
    )
    representatives = Counter(
        (row["class_id"], row["class_size"]) for row in rows if row["kept"]
    )
    assert len(rows) == len(make_edge_case_rows())
    assert representatives == Counter(
        [(1, 3), (3, 4), (6, 1), (7, 1), (None, 1), (9, 1), (9, 1), (-11, 1)]
    )
    assert cluster_by_fingerprint(documents(spark, [])).collect() == []


def test_job_matches_all_pairs_comparison(spark, tiny_dir):
    docs = sorted(
        read_stored_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        docs[root_index]["doc_id"]
        for root_index in expected_clusters([row["text"] for row in docs], 0.8)
    ]
    assert [
        row["class_id"]
        for row in collect_records(
            jobs.fingerprint_groups(spark, tiny_dir).orderBy("doc_id")
        )
    ] == expected
