"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``pages`` tables in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    pmod,
    sha2,
    size,
    to_json,
    transform,
    xxhash64,
)

from churnspan.llm.corpus import read_corpus_table, text_or_empty
from churnspan.llm.exact_dedup import find_exact_duplicates
from churnspan.llm.extraction import Extractor
from churnspan.llm.license_scan import scan_licenses
from churnspan.llm.line_dedup import mark_repeated_lines
from churnspan.llm.mixing import mix_sources
from churnspan.llm.near_dedup import cluster_near_duplicates
from churnspan.llm.packing import place_pieces
from churnspan.llm.secret_scan import GENERIC_RULES, find_secrets
from churnspan.llm.spot_signatures import cluster_by_fingerprint
from churnspan.llm.tokens import Vocabulary, tokenize_into_pieces
from churnspan.llm.toxicity import ToxicityModel, fit_toxicity_to_labels

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document, and list how each notice differs from the reference text."""
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        array_join(array_sort(array_distinct(confirmed.license)), ",").alias(
            "licenses"
        ),
        size(confirmed).cast("long").alias("n_confirmed"),
        (size("notices") - size(confirmed)).cast("long").alias("n_altered"),
        to_json("notices").alias("notices"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    docs = read_corpus_table(spark, data_dir)
    score = toxicity_model(spark, data_dir).score(text_or_empty())
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on ``data_dir``, holding out a quarter of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity_to_labels(read_corpus_table(spark, data_dir), labels)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign every document to a near-duplicate cluster, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir), threshold).drop(
        "content_hash"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing, and return each piece's placement."""
    return packing_manifest(read_corpus_table(spark, data_dir), capacity, tokenizer_dir)


def packing_manifest(
    docs: DataFrame, capacity: int = 4096, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return piece placements with token ids replaced by a checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = tokenize_into_pieces(
        docs, Vocabulary(path, end_id=1, by_word=True), capacity
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, n_snapshots: int = 2
) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and identify the document to keep in each group.

    The full table is ingested as ``n_snapshots`` batches, each checked against the previous ones.
    """
    docs = read_corpus_table(spark, data_dir)
    batch_id = pmod(xxhash64("doc_id"), lit(n_snapshots))
    duplicates = find_exact_duplicates(
        [docs.filter(batch_id == index) for index in range(n_snapshots)]
    )
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", Extractor.fit(pages).main_text(col("html")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str, max_epochs: int = 3) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2 and 3, and count the words each document contributes."""
    return mix_sources(
        read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, max_epochs=max_epochs
    ).usage()


def deduplicated_lines(
    spark: SparkSession, data_dir: str, window: int = 3
) -> DataFrame:
    """Remove duplicate spans of ``window`` lines from every document's text, keeping the first occurrence."""
    return (
        mark_repeated_lines(read_corpus_table(spark, data_dir), window)
        .drop("ranges")
        .fillna("", "text")
    )


def fingerprint_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents that share most of their prose, regardless of its order or the surrounding boilerplate."""
    return cluster_by_fingerprint(read_corpus_table(spark, data_dir), threshold).drop(
        "content_hash"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in every document. The result contains their positions, never their values."""

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
