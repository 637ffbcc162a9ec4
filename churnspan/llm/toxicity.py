"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al. 2017).

Moderators confirm toxic texts but rarely label clean ones, so the classifier is trained on confirmed positives and
unlabelled text. Given ``prior``, the fraction of toxic texts, the loss on clean texts is estimated as the unlabelled
loss minus ``prior`` times the loss on the positives. A negative estimate indicates overfitting, in which case
training takes a gradient ascent step on it.

The model is linear in binary *term* features: lowercase words and their 4- to 7-character prefixes (stems), which let
inflected forms share weights. A word or stem that occurs two or three times in a short passage is an additional term.
This distinguishes repeated abuse from a long text in which a harmless word happens to share a prefix. Weights are
non-negative, so surrounding text cannot mask a toxic passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from churnspan.llm.corpus import (
    null_safe_join,
    cast_id_to_long,
    sample_ids,
    get_shuffle_partitions,
    stored,
    text_or_empty,
)
from churnspan.llm.words import (
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_slices,
    sorted_distinct,
)
from churnspan.sources.storage import work_scope

_ROLES = ("confirmed", "unlabelled")
_STEM_LENGTHS = (4, 5, 6, 7)
# A form counts as repeated if its occurrences average at most this many words apart. Each repeat adds a term suffix.
_MIN_REPEAT_DISTANCE = 100
_MAX_OCCURRENCES = 3
_REPEAT_SUFFIX = "+"
# Feature selection thresholds for a term's likelihood-ratio statistic and its estimated fraction of toxic texts.
_MIN_EVIDENCE = 10.0
_MIN_TOXIC_SHARE = 0.6
_MIN_CLASS_PRIOR = 1e-6
# Limits how far training can raise the base odds, so an overestimated prior does not flag texts with no toxic terms.
_MAX_BASE_ODDS = 1 / 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier.

    Training uses at most ``max_confirmed`` confirmed and ``max_unlabelled`` unlabelled documents, sampled by id hash,
    and at most ``max_terms`` terms. These three limits bound memory usage regardless of corpus size.
    """

    max_confirmed: int = 5_000
    max_unlabelled: int = 30_000
    max_terms: int = 2_048
    steps: int = 800
    step_size: float = 0.2
    lasso: float = 3e-5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per term. Whole words have a trailing space, and each repeat appends a ``+``."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity score of the whole text, from 0 to 1. Null and empty texts get the model's minimum."""
        terms = pa.array(self.terms, pa.string())
        weights = np.array(self.weights)
        intercept = self.intercept

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), intercept)
            for chunk in iter_chunk_slices(texts):
                _, row_ids, term_ids = _find_term_occurrences(texts[chunk], terms)
                margins[chunk] += np.bincount(
                    row_ids, weights[term_ids], chunk.stop - chunk.start
                )
            return pa.array(_sigmoid(margins))

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model with the ``doc_id`` values in ``confirmed`` as positives and all documents as the unlabelled set.

    ``prior`` is the fraction of toxic documents in the corpus. Documents are deduplicated by id, keeping the maximum
    text. If there are no confirmed documents or no discriminative terms, every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError(
            f"The share of toxic documents must lie between 0 and 1, not at {prior}"
        )
    prior = min(max(prior, _MIN_CLASS_PRIOR), 1 - _MIN_CLASS_PRIOR)
    with work_scope():
        sample = stored(_training_sample(docs, confirmed, config))
        terms = _select_discriminative_terms(sample, prior, config.max_terms)
        if not len(terms):
            return ToxicityModel((), (), math.log(prior / (1 - prior)))
        patterns = _count_term_patterns(sample, terms)
    *weights, intercept = _minimise_risk(patterns, len(terms), prior, config).tolist()
    nonzero_weights = {
        term: weight for term, weight in zip(terms.to_pylist(), weights) if weight > 0
    }
    return ToxicityModel(
        tuple(nonzero_weights), tuple(nonzero_weights.values()), intercept
    )


def fit_toxicity_to_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model from ``labels`` (doc_id, toxic). Label 1 marks positives; label 0 is only used to estimate the prior.

    The labelled rows must therefore be a representative sample of the documents. Null labels are ignored.
    """
    is_toxic = col("toxic").cast("int") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0]
    return fit_toxicity(docs, labels.filter(is_toxic), prior or 0.0, config)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep documents scoring below ``threshold``. Rows are scored independently, so duplicates get the same result."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def _training_sample(
    docs: DataFrame, confirmed: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return sampled texts with ``confirmed`` and ``unlabelled`` flags. A document can be in both samples."""
    positive_ids = sample_ids(
        confirmed.select(cast_id_to_long()).dropna(), config.max_confirmed, config.seed
    )
    unlabelled_ids = sample_ids(
        docs.select(cast_id_to_long()), config.max_unlabelled, config.seed
    )
    roles = (
        positive_ids.withColumn("role", lit(True))
        .unionByName(unlabelled_ids.withColumn("role", lit(False)))
        .groupBy("doc_id")
        .agg(F.max("role").alias("confirmed"), (~F.min("role")).alias("unlabelled"))
    )
    texts = null_safe_join(
        docs.select(cast_id_to_long(), text_or_empty().alias("text")),
        broadcast(roles),
        ["doc_id"],
    )
    repartitioned = texts.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    )
    return (
        repartitioned.groupBy(*roles.columns)
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def _select_discriminative_terms(
    sample: DataFrame, prior: float, max_terms: int
) -> pa.Array:
    """Select the terms most significantly overrepresented in the confirmed documents, ranked by a G-test."""
    n_confirmed, n_unlabelled, n_sampled = sample.agg(
        *map(count_if, _ROLES), count("*")
    ).first()
    if n_confirmed in (0, n_sampled):
        return pa.array([], pa.string())

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                terms, row_ids, term_ids = _find_term_occurrences(batch["text"][chunk])
                role_masks = {
                    role: batch[role][chunk].to_numpy(zero_copy_only=False)[row_ids]
                    for role in _ROLES
                }
                role_counts = {
                    role: np.bincount(term_ids[mask], minlength=len(terms))
                    for role, mask in role_masks.items()
                }
                yield pa.record_batch(
                    {"term": terms, "uses": np.bincount(term_ids)} | role_counts
                )

    def g_test_component(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (doc_freq * expected_rate))
        ).otherwise(0.0)

    confirmed_freq = col("confirmed")
    doc_freq = col("uses")
    confirmed_rate = n_confirmed / n_sampled
    g_statistic = g_test_component(confirmed_freq, confirmed_rate) + g_test_component(
        doc_freq - confirmed_freq, 1 - confirmed_rate
    )
    # Apply Bayes' rule. Term prevalence comes from the unlabelled documents only, as the confirmed sample is biased.
    is_mostly_toxic = (
        prior * confirmed_freq / n_confirmed
        >= _MIN_TOXIC_SHARE * col("unlabelled") / n_unlabelled
    )
    top_terms = (
        sample.mapInArrow(
            count_documents, "term string, uses long, confirmed long, unlabelled long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("uses", *_ROLES)))
        .filter(
            (confirmed_freq > doc_freq * confirmed_rate)
            & is_mostly_toxic
            & (g_statistic >= _MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _count_term_patterns(sample: DataFrame, terms: pa.Array) -> pa.Table:
    """Count the confirmed and unlabelled documents for each distinct set of terms in the sample."""

    @arrow_udf("array<int>")
    def extract_term_ids(texts: pa.Array) -> pa.Array:
        term_lists = []
        for chunk in iter_chunk_slices(texts):
            _, row_ids, term_ids = _find_term_occurrences(texts[chunk], terms)
            offsets = sizes_to_offsets(
                np.bincount(row_ids, minlength=chunk.stop - chunk.start)
            )
            term_lists.append(
                pa.ListArray.from_arrays(offsets, term_ids.astype(np.int32))
            )
        return pa.concat_arrays(term_lists)

    term_sets = sample.select(
        extract_term_ids("text").alias("terms"), "confirmed", "unlabelled"
    )
    pattern_counts = term_sets.groupBy("terms").agg(
        *(count_if(role).alias(role) for role in _ROLES)
    )
    return (
        pattern_counts.withColumn("order", xxhash64("terms")).toArrow().sort_by("order")
    )


def _minimise_risk(
    patterns: pa.Table, n_terms: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Minimise the nnPU risk with Adam, using the bounded squared loss. Return the weights, then the intercept."""
    term_lists = patterns["terms"].combine_chunks()
    row_ids = offsets_to_segment_ids(term_lists.offsets.to_numpy())
    term_ids = term_lists.flatten().to_numpy()
    confirmed_counts, unlabelled_counts = (patterns[role].to_numpy() for role in _ROLES)
    toxic_mass = prior * confirmed_counts / confirmed_counts.sum()
    clean_mass = unlabelled_counts / max(unlabelled_counts.sum(), 1) - toxic_mass

    weights = np.append(np.zeros(n_terms), math.log(prior / (1 - prior)))
    max_intercept = max(weights[-1], math.log(_MAX_BASE_ODDS))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            np.bincount(row_ids, weights[term_ids], len(term_lists)) + weights[-1]
        )
        margin_grads = (
            risk_gradient(scores, toxic_mass, clean_mass) * scores * (1 - scores)
        )
        gradient = np.append(
            np.bincount(term_ids, margin_grads[row_ids], n_terms) + config.lasso,
            margin_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = config.step_size * (1 - 0.95 * step / config.steps)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
        weights[-1] = min(weights[-1], max_intercept)
    return weights


def risk_gradient(
    scores: np.ndarray, toxic_mass: np.ndarray, clean_mass: np.ndarray
) -> np.ndarray:
    """Return the gradient of the nnPU risk with respect to each score.

    The risk is ``toxic_mass @ (1 - scores)**2 + max(0, clean_mass @ scores**2)``. When the second sum is negative,
    its negated gradient is returned instead, so that gradient descent moves it back towards zero.
    """
    if clean_mass @ scores**2 < 0:
        return -2 * clean_mass * scores
    return 2 * clean_mass * scores - 2 * toxic_mass * (1 - scores)


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms (by default, all that occur) and the distinct (text, term) pairs as two index arrays."""
    words = Words.split(texts)
    forms, form_ids, positions = _find_form_occurrences(
        words, None if terms is None else pc.utf8_rtrim(terms, _REPEAT_SUFFIX)
    )
    text_ids = offsets_to_segment_ids(words.bounds)[positions]
    candidate_terms, row_ids, term_ids = [], [], []
    for n_repeats in range(_MAX_OCCURRENCES):
        first = slice(max(len(form_ids) - n_repeats, 0))
        last = slice(n_repeats, None)
        in_window = (text_ids[first] == text_ids[last]) & (
            positions[last] - positions[first] <= n_repeats * _MIN_REPEAT_DISTANCE
        )
        is_match = in_window & (form_ids[first] == form_ids[last])
        candidate_terms.append(
            pc.binary_join_element_wise(forms, _REPEAT_SUFFIX * n_repeats, "")
        )
        row_ids.append(text_ids[first][is_match])
        term_ids.append(form_ids[first][is_match] + n_repeats * len(forms))
    candidate_terms = pa.concat_arrays(candidate_terms)
    row_ids = np.concatenate(row_ids)
    term_ids = np.concatenate(term_ids)
    if terms is None:
        terms = candidate_terms.take(sorted_distinct(term_ids))
    term_ids = pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy()[term_ids]
    return terms, *np.divmod(
        sorted_distinct((row_ids * len(terms) + term_ids)[term_ids >= 0]),
        max(len(terms), 1),
    )


def _find_form_occurrences(
    words: Words, target_forms: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words and stems (all, or ``target_forms``) and the sorted (form, word position) pairs."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+")
    whole_words = pc.binary_join_element_wise(
        pc.if_else(pc.equal(tokens.values, ""), None, tokens.values), " ", ""
    )
    variants = [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS),
    ]
    forms = pc.unique(
        pa.concat_arrays(variants) if target_forms is None else target_forms
    ).drop_null()
    form_lookup = (
        pc.index_in(pa.concat_arrays(variants), forms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(variants), -1)
        .T
    )
    is_form = form_lookup >= 0
    n_words = len(words.codes)
    single_words = replace(words, bounds=np.arange(n_words + 1))
    form_ids, offsets = single_words.expand(
        form_lookup[is_form].astype(np.int64),
        sizes_to_offsets(is_form.sum(axis=1))[tokens.offsets],
    )
    return forms, *np.divmod(
        sorted_distinct(form_ids * n_words + offsets_to_segment_ids(offsets)),
        max(n_words, 1),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
