import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnspan.llm import jobs
from churnspan.llm.packing import assemble_sequences, place_pieces, plan_slots
from churnspan.llm.tokens import Vocabulary, tokenize_into_pieces
from tests.llm.corpus_data import (
    make_document,
    documents,
    make_documents,
    make_edge_case_rows,
    make_text,
)
from tests.support import assert_same_rows, collect_records, read_stored_rows


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, capacity, path=None):
    tokenizer = Tokenizer.from_file(path or tokenizer_path())
    for row in rows:
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for i, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield {
                "doc_id": row["doc_id"],
                "piece": i,
                "start": start,
                "length": len(chunk),
                "ids": chunk.tobytes(),
            }


def best_fit_loads(lengths, capacity):
    """Return the sorted bin loads from naive best-fit decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def assert_best_fit(placements, capacity):
    """Assert that sequences are numbered from 0, have no gaps, and match the loads from best-fit decreasing."""
    loads = defaultdict(int)
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == best_fit_loads(
        [row["length"] for row in placements], capacity
    )


def assert_manifest(placements, docs):
    assert_best_fit(placements, 4096)
    columns = ["doc_id", "piece", "start", "length"]
    expected = [
        [row[name] for name in columns] + [zlib.crc32(row["ids"])]
        for row in expected_pieces(docs, 4096)
    ]
    actual = [[row[name] for name in (*columns, "ids_crc32")] for row in placements]
    assert Counter(map(tuple, actual)) == Counter(map(tuple, expected))


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_histogram_plan_matches_naive_best_fit(histogram):
    slots = [(run, n) for run in plan_slots(histogram, 24) for n in range(run.n_slots)]
    ranks = sorted((run.length, run.first_rank + n) for run, n in slots)
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    placements = [
        {
            "length": run.length,
            "sequence_id": run.first_sequence + n // run.per_sequence,
        }
        | {"offset": run.first_offset + n % run.per_sequence * run.length}
        for run, n in slots
    ]
    assert_best_fit(placements, 24)


def test_plan_size_is_bounded_for_large_counts():
    counts = np.random.default_rng(0).integers(10**8, 10**9, 4096).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 4096)) < 20_000


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_reference_tokenizer_for_edge_case_rows(spark, name, by_word):
    edge_case_text = (
        "ΟΔΟΣ é ́x it 's a<|endoftext|>b \x1c\x85  İ\x00 12 " + "ab" * 3000
    )
    rows = [
        *make_edge_case_rows(),
        make_document(20, edge_case_text),
        make_document(21, "a " * 63),
        make_document(22, "a " * 64),
    ]
    chunks_df = tokenize_into_pieces(
        documents(spark, rows), Vocabulary(tokenizer_path(name), 1, by_word), 64
    )
    assert_same_rows(
        collect_records(chunks_df),
        list(expected_pieces(rows, 64, tokenizer_path(name))),
    )


def test_packs_skewed_lengths_deterministically(spark, thin_slices):
    chunks_df = spark.range(900).selectExpr(
        "id % 800 AS rank", "if(id % 3 = 0, 7, id % 20 + 1) AS length", "0 AS offset"
    )
    placements = collect_records(
        place_pieces(chunks_df.union(chunks_df.filter("rank < 9")), 20)
    )
    assert_best_fit(placements, 20)
    assert_same_rows(
        collect_records(
            place_pieces(
                chunks_df.filter("rank < 9").union(chunks_df).repartition(5), 20
            )
        ),
        placements,
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = make_documents(make_text(n, 3 * n) for n in range(30))
    placements_df = place_pieces(
        tokenize_into_pieces(
            documents(spark, rows), Vocabulary(tokenizer_path(), 1, True), 100
        ),
        100,
    )
    unpacked = [
        (doc_id, row["ids"][4 * start : 4 * end])
        for row in collect_records(assemble_sequences(placements_df))
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], row["length"]]
        )
    ]
    assert sorted(unpacked) == sorted(
        (row["doc_id"], row["ids"]) for row in expected_pieces(rows, 100)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        place_pieces(
            spark.createDataFrame([(None,), (0,), (8,), (9,)], "length int"), 8
        )


def test_job_packs_every_token(spark, tiny_dir):
    assert_manifest(
        collect_records(jobs.packed_pieces(spark, tiny_dir)),
        read_stored_rows(tiny_dir, "documents"),
    )
