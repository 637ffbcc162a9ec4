import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from churnspan.llm import jobs
from churnspan.llm.corpus import sample_ids
from churnspan.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    fit_toxicity_to_labels,
    risk_gradient,
)
from tests.llm.corpus_data import (
    make_document,
    documents,
    make_documents,
    make_edge_case_rows,
    make_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_records, read_stored_rows

# Synthetic insults. Every fifth generated document contains an inflected form of one.
INSULTS = ("zorblat", "quixnar", "jyxwomp")


def text_of(number):
    insult = (
        f" {INSULTS[number % 3]}{['', 's', 'ish', 'y'][number % 4]}, "
        if number % 5 == 0
        else " "
    )
    return make_text(number, 30) + insult + make_text(-number, 30)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            *(make_document(100 + n, text_of(n)) for n in range(900)),
            *make_edge_case_rows(),
        ],
    )


@pytest.fixture(scope="module")
def confirmed(spark):
    """Return positive labels for a third of the toxic documents, leaving the rest unlabelled."""
    return spark.createDataFrame(
        [(100 + n,) for n in range(0, 300, 5)] + [(100,), (None,), (10**9,)],
        "doc_id long",
    )


@pytest.fixture(scope="module")
def model(corpus, confirmed):
    return fit_toxicity(corpus, confirmed, prior=0.2)


def score_texts(spark, model, texts):
    scored_df = documents(spark, make_documents(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def test_classifies_unseen_documents_without_negative_labels(spark, model):
    unseen = np.arange(1000, 1200)
    assert (
        (score_texts(spark, model, map(text_of, unseen.tolist())) >= 0.3)
        == (unseen % 5 == 0)
    ).all()


def test_classifies_correctly_when_positives_are_oversampled(spark, corpus):
    confirmed = spark.range(100, 1000, 5).toDF("doc_id")
    model = fit_toxicity(corpus, confirmed, 0.2, TrainingConfig(150, 300))
    unseen = np.arange(1000, 1200)
    assert (
        (score_texts(spark, model, map(text_of, unseen.tolist())) >= 0.3)
        == (unseen % 5 == 0)
    ).all()


def test_scores_full_text_without_flagging_on_length_alone(spark, model):
    long_text = make_text(0, 200_000)
    null, empty, clean, toxic, unseen_form = score_texts(
        spark, model, [None, "", long_text, f"{long_text}...ZORBLAT!", "quixnarism"]
    )
    assert 0 < null == empty <= clean < 0.3 < min(toxic, unseen_form) < 1


def test_ambiguous_stem_is_flagged_only_when_repeated_nearby(spark):
    def make_text_with_stem(number):
        inflections = (
            ["wumbles", "wumbled", "wumbly"]
            if number % 5 == 0
            else [["wumbles", "wumbled", "wumbly"][number % 3]]
        )
        return " ".join([make_text(number, 20), *inflections, make_text(-number, 20)])

    corpus = documents(
        spark,
        [make_document(number, make_text_with_stem(number)) for number in range(600)],
    )
    model = fit_toxicity(corpus, spark.range(0, 300, 5).toDF("doc_id"), prior=0.2)
    toxic_text = "Wumbler, you wumbling wumblehead!"
    filler = f" {make_text(1, 400)} "
    texts = [
        toxic_text,
        filler + toxic_text + filler,
        filler.join(toxic_text.split()),
        *["wumbles"] * 40,
    ]
    assert (score_texts(spark, model, texts) >= 0.3).tolist() == [True, True] + [
        False
    ] * 41


def test_overestimated_prior_does_not_flag_clean_text(spark, corpus, confirmed):
    clean, toxic = score_texts(
        spark, fit_toxicity(corpus, confirmed, prior=0.29), ["good morning", "zorblat"]
    )
    assert clean < 0.3 < toxic


def test_gradient_matches_corrected_risk_and_reverses_when_clean_risk_is_negative():
    toxic_weights = np.array([0.2, 0.0, 0.1])
    clean_weights = np.array([-0.1, 0.6, 0.2])

    def compute_risk(scores):
        return toxic_weights @ (1 - scores) ** 2 + max(0, clean_weights @ scores**2)

    base_scores = np.array([0.5, 0.3, 0.4])
    numerical_gradient = [
        (compute_risk(base_scores + step) - compute_risk(base_scores - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(base_scores, toxic_weights, clean_weights) == pytest.approx(
        numerical_gradient
    )
    overfitted_scores = np.array([0.9, 0.1, 0.1])
    updated_scores = overfitted_scores - 0.1 * risk_gradient(
        overfitted_scores, toxic_weights, clean_weights
    )
    assert clean_weights @ overfitted_scores**2 < clean_weights @ updated_scores**2 < 0


def test_model_is_independent_of_partitioning(corpus, confirmed, model):
    assert fit_toxicity(corpus.repartition(7), confirmed, prior=0.2) == model


def test_sample_size_and_term_count_respect_limits(spark, corpus, confirmed):
    assert sample_ids(spark.range(50_000), 300, 0).count() == 300
    assert (
        0
        < len(
            fit_toxicity(
                corpus, confirmed, 0.2, TrainingConfig(40, 400, max_terms=2)
            ).terms
        )
        <= 2
    )


def test_scores_fall_back_to_prior_without_positive_examples(spark, corpus, confirmed):
    labels_df = spark.createDataFrame(
        [(1, 0), (2, None), (None, None)], "doc_id long, toxic int"
    )
    assert score_texts(
        spark, fit_toxicity_to_labels(corpus, labels_df), ["zorblat", None]
    ) == pytest.approx(0, abs=1e-5)
    assert score_texts(
        spark, fit_toxicity(documents(spark, []), confirmed, 0.2), ["zorblat"]
    ) == pytest.approx(0.2)
    assert fit_toxicity_to_labels(documents(spark, []), labels_df.limit(0)).terms == ()


def test_filter_preserves_edge_case_rows(spark, model):
    filtered_df = drop_toxic(
        documents(
            spark, [*make_edge_case_rows(), *[make_document(None, "you jyxwomp")] * 2]
        ),
        model,
    )
    assert_same_rows(
        collect_records(filtered_df), with_colliding_columns(make_edge_case_rows())
    )
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_job_is_accurate_on_holdout_without_label_leakage(spark, small_dir, tmp_path):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2

    rows = collect_records(jobs.toxicity_scores(spark, small_dir))
    labels = read_stored_rows(small_dir, "labels")
    assert all(
        row["held_out"] == is_held_out(row)
        and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    predicted = {row["doc_id"]: row["predicted"] for row in rows}
    assert (
        np.mean(
            [
                predicted[row["doc_id"]] == row["toxic"]
                for row in labels
                if is_held_out(row)
            ]
        )
        > 0.92
    )

    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert_same_rows(collect_records(jobs.toxicity_scores(spark, str(tmp_path))), rows)
