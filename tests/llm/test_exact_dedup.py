import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, substring

from churnspan.llm import jobs, jobs_sql
from churnspan.llm.exact_dedup import (
    Snapshot,
    find_exact_duplicates,
    ingest_batch,
    resolve_duplicates,
    sha256,
)
from churnspan.llm.fuse_filter import FuseFilter
from churnspan.operators.skew import SLICE_ROWS_SETTING
from tests.llm.corpus_data import make_document, documents, make_edge_case_rows
from tests.support import assert_matches_sql, setting


def expected_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            -len(row["text"] or ""),
            row["doc_id"] is None,
            row["doc_id"] or 0,
        ),
    ):
        groups[re.sub("[ \t-\r]", "", row["text"] or "")].append(row["doc_id"])
    return Counter(
        (doc_id, ids[0], len(ids), n == 0)
        for ids in groups.values()
        for n, doc_id in enumerate(ids)
    )


def actual_duplicates(duplicates_df):
    return Counter(map(tuple, duplicates_df.drop("digest").collect()))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(
            2**64, size=size + 100_000, dtype=np.uint64
        ),
        [size],
    )
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.2
    )
    assert size < 200_000 or 8 * fuse_filter.cells.nbytes / size < 9.6


def test_deduplicates_edge_case_rows_across_batches(spark, thin_slices):
    whitespace_rows = [
        make_document(20, "a b\x0b\x0cc"),
        make_document(21, "abc"),
        make_document(19, "ab  c\n"),
        make_document(22, "a bc"),
    ]
    rows = [
        *make_edge_case_rows(),
        *whitespace_rows,
        make_edge_case_rows()[0],
        make_document(23, make_edge_case_rows()[6]["text"] + " "),
    ]
    batches = [
        documents(spark, batch_rows) for batch_rows in (rows[1::2], [], rows[::2])
    ]
    assert actual_duplicates(find_exact_duplicates(batches)) == expected_duplicates(
        rows
    )
    assert find_exact_duplicates([documents(spark, [])]).collect() == []


def test_resolves_hash_collisions_by_content_with_reopened_snapshot(spark, tmp_path):
    def weak_hash(content):
        return substring(content, 1, 1)

    rows = [
        make_document(n, f"{n % 2} text {n % 7 * (n % 5)}" + " " * (n % 3))
        for n in range(60)
    ]
    old_df = documents(spark, rows[:15])
    new_df = documents(spark, rows[15:])
    ingest_batch(old_df, folder=str(tmp_path / "old"), digest=weak_hash)
    snapshot = Snapshot.open(old_df, str(tmp_path / "old"))
    assert actual_duplicates(
        resolve_duplicates(
            [snapshot, ingest_batch(new_df, [snapshot], digest=weak_hash)]
        )
    ) == expected_duplicates(rows)


def test_prefilter_keeps_all_known_digests_with_few_false_positives(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    snapshot = ingest_batch(docs_df.filter("doc_id < 2000"))
    with setting(spark, SLICE_ROWS_SETTING, 1000):
        candidates = snapshot.screen(
            docs_df.select(sha256(col("text")).alias("digest")), 20_000
        ).collect()
    assert {row.digest for row in snapshot.members.collect()} <= {
        row.digest for row in candidates
    }
    assert 2000 < len(candidates) < 2000 + 2 * 18_000 / 256


def test_job_matches_reference_sql(spark, small_dir):
    sql = f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'; {jobs_sql.EXACT_DUPLICATES_SQL}"
    assert_matches_sql(jobs.exact_duplicates(spark, small_dir), sql, small_dir)
