import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from churnspan.sources.storage import list_names, get_shared_folder
from tests.llm.corpus_data import (
    WIDE_DOCUMENTS,
    make_document,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
    make_words,
)
from tests.llm.test_mixing import expected_targets, split
from tests.llm.test_packing import assert_manifest
from tests.support import assert_same_rows, collect_records, read_stored_rows

SHARED_PASSAGE = make_text(999, 60)
CLEAN_DOCS = [
    make_document(100 + n, make_text(100 + n), f"source {n % 4}") for n in range(200)
]
# "zorblat" is a made-up insult used as the toxic term.
TOXIC_DOCS = [
    make_document(400 + n, f"{make_text(400 + n)} zorblat") for n in range(40)
]
SHARED_PASSAGE_DOCS = [
    make_document(500 + n, f"{make_text(500 + n)}\n{SHARED_PASSAGE}") for n in range(3)
]
NEAR_DUPLICATE_DOCS = [
    make_document(
        600 + n, " ".join(apply_random_edits(random.Random(n), make_words(600, 300), n))
    )
    for n in range(3)
]


def write_corpus(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(labels, label_schema), f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Run the pipeline and return the directory containing the source tables and each stage's output."""
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *SHARED_PASSAGE_DOCS,
        *NEAR_DUPLICATE_DOCS,
        *make_edge_case_rows(),
    ]
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row in TOXIC_DOCS)} for row in rows[::2]
    ]
    path = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    entries_before = list_names(spark, get_shared_folder(spark))
    corpus_pipeline.run(spark, path, path)
    assert list_names(spark, get_shared_folder(spark)) == entries_before
    return path


def test_removes_only_toxic_documents(folder):
    expected = [
        row
        for row in read_stored_rows(folder, "documents")
        if row["doc_id"] not in range(400, 440)
    ]
    assert_same_rows(read_stored_rows(folder, "toxicity"), expected)


def test_line_dedup_keeps_only_first_occurrence_of_shared_passage(folder):
    trimmed_docs = {
        doc_id: make_document(doc_id, make_text(doc_id)) for doc_id in (501, 502)
    }
    expected = [
        row | trimmed_docs.get(row["doc_id"], {})
        for row in read_stored_rows(folder, "toxicity")
        if row["doc_id"] != 2
    ]
    assert_same_rows(read_stored_rows(folder, "line_dedup"), expected)


def test_near_dedup_keeps_one_document_per_cluster(folder):
    expected = [row["doc_id"] for row in CLEAN_DOCS + SHARED_PASSAGE_DOCS] + [
        600,
        1,
        3,
        6,
        7,
        None,
        9,
        9,
        -11,
    ]
    assert sorted(
        (row["doc_id"] for row in read_stored_rows(folder, "near_dedup")), key=str
    ) == sorted(expected, key=str)


def test_mix_meets_targets_computed_from_deduplicated_input(folder):
    mixed_docs = read_stored_rows(folder, "mixing")
    assert list(mixed_docs[0]) == WIDE_DOCUMENTS.names
    for source, (_, target) in expected_targets(
        read_stored_rows(folder, "near_dedup")
    ).items():
        assert (
            abs(
                sum(
                    len(split(row["text"]))
                    for row in mixed_docs
                    if row["source"] == source
                )
                - target
            )
            <= 0.5
        )


def test_packs_every_document_occurrence_in_mix(folder):
    assert_manifest(
        read_stored_rows(folder, "packing"), read_stored_rows(folder, "mixing")
    )


def test_rerun_skips_completed_stages(spark, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(
        collect_records(corpus_pipeline.run(spark, folder, folder)),
        read_stored_rows(folder, "packing"),
    )


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
