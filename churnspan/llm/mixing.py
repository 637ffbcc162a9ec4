"""Mix sources to target weights in fixed-size word blocks, using only built-in Spark functions.

1. Each source's documents are concatenated in hash order and split into fixed-size blocks.
2. Each output shard samples its block count per source. The counts are multinomial with the targets as weights,
   conditioned on the per-source totals, so individual shards vary while the overall mix meets its targets.
3. A source's slots, numbered across shards, are mapped to blocks by a pseudorandom permutation. Each pass over a
   source (an *epoch*) uses its own permutation, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks on the block index.

A word is a run of characters other than ASCII whitespace. Only numeric metadata is shuffled until text is requested.
The result is deterministic for given rows and seed, regardless of row order or partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from churnspan.llm.corpus import (
    ROW_KEY,
    WHITE_SPACE,
    evaluate_once,
    nest_documents,
    broadcast_if_small,
    hash_range_slice,
    null_safe_join,
    row_key_columns,
    get_shuffle_partitions,
    stored,
    text_or_empty,
    unnest_documents,
    with_exclusive_prefix_sum,
    deduplicate_by_row_key,
)
from churnspan.operators.skew import repeat_rows, slice_rows

_SWAP_ROUNDS = 24
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix, backed by three materialized DataFrames.

    ``sizes`` has one row per document, and ``sources`` has one row per source with its ``target``. Each row of
    ``spans`` maps ``n_words`` words of a document, starting at ``first_word``, to word position ``offset`` in block
    ``slot`` of ``shard``.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and its sampled word count (``taken``)."""
        sampled_counts = self.spans.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = null_safe_join(
            self.sizes.join(sampled_counts, "row_no", "left"), self.sources, ["source"]
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        ).fillna(0, "taken")

    def documents(self) -> DataFrame:
        """Return the mix as documents, with one row for each time a document is sampled.

        If a source's last epoch samples only some of a document's blocks, that row's text contains only those words.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words")))
        partial_spans = when(F.sum("n_words") < col("size"), spans).alias("parts")
        sampled_docs = (
            self.spans.groupBy(*ROW_KEY, "row_no", "size", "epoch")
            .agg(partial_spans)
            .select(*ROW_KEY, "parts")
        )

        def extract_partial_text(words: Column) -> Column:
            return array_join(
                transform(
                    "parts",
                    lambda part: _extract_passage(words, part.first_word, part.n_words),
                ),
                "\n",
            )

        text = when(isnull("parts"), col("row.text")).otherwise(
            evaluate_once(_words_with_whitespace(col("row.text")), extract_partial_text)
        )
        return unnest_documents(
            null_safe_join(sampled_docs, self._texts(), ROW_KEY), text
        )

    def blocks(self) -> DataFrame:
        """Return the mix as text blocks: ``shard``, ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``text``."""
        span = struct("shard", "slot", "offset", "first_word", "n_words")
        doc_spans = self.spans.groupBy(*ROW_KEY, "row_no").agg(
            collect_list(span).alias("spans")
        )

        def add_span_text(words: Column) -> Column:
            return transform(
                "spans",
                lambda s: s.withField(
                    "text", _extract_passage(words, s.first_word, s.n_words)
                ),
            )

        passages = null_safe_join(doc_spans, self._texts(), ROW_KEY).select(
            "doc_id",
            "row.source",
            inline(
                evaluate_once(_words_with_whitespace(col("row.text")), add_span_text)
            ),
        )
        parts = sort_array(collect_list(struct("offset", "doc_id", "text"))).alias(
            "parts"
        )
        blocks = passages.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"), parts
        )
        output_columns = {
            "doc_ids": col("parts.doc_id"),
            "text": array_join("parts.text", "\n"),
        }
        return blocks.withColumns(output_columns).drop("parts")

    def _texts(self) -> DataFrame:
        duplicate_keys = stored(
            self.sizes.groupBy(*ROW_KEY).count().filter("count > 1").drop("count")
        )
        return deduplicate_by_row_key(
            nest_documents(self.docs, "source"), duplicate_keys
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. A list is instead assigned round-robin to
    the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight. A source's last block is truncated so it meets its rounded target exactly.

    Null and empty texts have size 0 and are never sampled. Null is treated as its own source. Duplicate rows count as
    separate documents, so each copy adds to the source size and may be sampled up to ``max_epochs`` times.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or budget < 0:
        raise ValueError(
            "Epochs, block and shard sizes must be at least 1, and the budget must not be negative"
        )
    spark = docs.sparkSession
    word_counts = docs.select(
        *row_key_columns("source"),
        col("source").cast("string"),
        word_count(text_or_empty()).alias("size"),
    )
    sizes = stored(word_counts.withColumn("row_no", monotonically_increasing_id()))
    sources = stored(
        _with_quotas(
            compute_source_targets(sizes, weights, budget, max_epochs), block_words
        )
    )
    n_slots, n_docs = (
        total or 0 for total in sources.agg(F.sum("n_slots"), F.sum("n_docs")).first()
    )
    quotas = broadcast_if_small(sources.drop("source"))

    sliced_docs = (
        null_safe_join(
            sizes.filter("size > 0"),
            sources.select("source", "source_no", "n_docs"),
            ["source"],
        )
        .withColumn("order", xxhash64(lit(seed), *ROW_KEY))
        .withColumn("slice", hash_range_slice(spark, "order", col("n_docs"), n_docs))
        .drop("source", "n_docs")
    )
    doc_offsets = with_exclusive_prefix_sum(
        sliced_docs, "start", col("size"), "source_no", ["order", *ROW_KEY, "row_no"]
    )
    shard_counts = _shard_counts(sources.drop("source"), n_slots, shard_blocks, seed)
    slots = _assign_slots(shard_counts, quotas, block_words, seed)
    spans = (
        _blocks(doc_offsets, block_words)
        .join(slots, ["source_no", "block"])
        .filter("offset < wanted")
        .withColumn("n_words", expr("least(n_words, wanted - offset)"))
        .select(
            "shard",
            "slot",
            "offset",
            "source_no",
            "epoch",
            *ROW_KEY,
            "row_no",
            "size",
            "first_word",
            "n_words",
        )
    )
    return MixPlan(docs, sizes, sources, stored(spans))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count from (source, size) rows.

    The unpartitioned windows process only one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = sources.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumn("weight", _source_weight(weights))

    # Water-filling: sources reach their caps in this order as the level (words per unit of weight) rises. Each row
    # computes a candidate level assuming only the preceding sources are capped. No candidate exceeds the true level
    # and at least one equals it, so take the maximum.
    cap = col("source_size") * max_epochs
    weight = col("weight")
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source_no")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(cap_window) + weight
    )
    candidate_level = when(
        weight > 0,
        (budget * F.sum("source_size").over(full_window) - capped_words)
        / remaining_weight,
    )
    level = coalesce(F.max("guess").over(full_window), lit(0.0))
    return (
        sources.withColumn("guess", candidate_level)
        .withColumn("target", least(cap, level * weight))
        .drop("guess")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which supports any size without a lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            return when(
                xxhash64(key, round_no, greatest(position, partner)) < 0, partner
            ).otherwise(position)

        return evaluate_once(
            pmod(pmod(xxhash64(key, round_no), size) - position, size), maybe_swap
        )

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Weights must be given and must not be negative")
    if not isinstance(weights, Mapping):
        return lit(values)[col("source_no") % len(values)]
    weight_cases = (
        when(col("source").eqNullSafe(lit(source)), value)
        for source, value in zip(weights, values)
    )
    return coalesce(*weight_cases, lit(0.0))


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota and the number of blocks needed to meet it (full epochs plus a partial one)."""
    n_slots_sql = f"quota div source_size * n_blocks + (quota % source_size + {block_words - 1}) div {block_words}"
    return (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "n_blocks", expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn("n_slots", when(col("quota") > 0, expr(n_slots_sql)).otherwise(0))
        .withColumn(
            "first_ticket",
            F.sum("n_slots").over(Window.orderBy("source_no")) - col("n_slots"),
        )
    )


def _blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each document at its source's block boundaries, returning one row per document and block."""
    first_block = expr(f"start div {block_words}")
    last_block = expr(f"(start + size - 1) div {block_words}")
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_end = least(col("start") + col("size"), block_start + block_words)
    return doc_offsets.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).withColumns(
        {
            "offset": span_start - block_start,
            "first_word": span_start - col("start"),
            "n_words": span_end - span_start,
        }
    )


def _shard_counts(
    sources: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the block count per shard and source, with the source's running total over preceding shards.

    Shards sample without replacement from a pool with one entry for each block in each source's quota.
    """
    spark = sources.sparkSession
    slot_pool = repeat_rows(
        sources.filter("n_slots > 0").select("source_no", "n_slots", "first_ticket"),
        "n_slots",
        "no",
    )
    permuted_index = permute_index(
        expr("first_ticket + no - 1"), lit(max(n_slots, 1)), lit(seed)
    )
    counts = slot_pool.select("source_no", permuted_index.alias("turn")).groupBy(
        "source_no", expr(f"turn div {shard_blocks} AS shard")
    )
    counts = stored(counts.agg(count("*").alias("n_drawn")))
    sliced_counts = counts.withColumn("slice", expr(f"shard div {slice_rows(spark)}"))
    return with_exclusive_prefix_sum(
        sliced_counts, "drawn_before", col("n_drawn"), "source_no", ["shard"]
    )


def _assign_slots(
    shard_counts: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a source block to each shard slot, along with the source's remaining word quota (``wanted``).

    A source's trailing partial block stays last in every epoch, so the number of words sampled before a slot can be
    derived from its index.
    """
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    slots = (
        shard_counts.repartition(
            get_shuffle_partitions(shard_counts.sparkSession), "shard"
        )
        .withColumn(
            "draw", expr("explode(sequence(drawn_before, drawn_before + n_drawn - 1))")
        )
        .withColumn("slot", row_number().over(shard_window) - 1)
    )
    n_full_blocks = expr(f"source_size div {block_words}")
    position = col("place")
    permuted_index = permute_index(
        position, n_full_blocks, xxhash64(lit(seed), "source_no", "epoch")
    )
    return (
        slots.join(quotas, "source_no")
        .withColumns(
            {"epoch": expr("draw div n_blocks"), "place": expr("draw % n_blocks")}
        )
        .withColumn(
            "wanted", expr(f"quota - epoch * source_size - place * {block_words}")
        )
        # The explode prevents the null check on the join key from evaluating the permutation a second time.
        .withColumn(
            "block",
            explode(
                array(
                    when(position < n_full_blocks, permuted_index).otherwise(position)
                )
            ),
        )
        .select("source_no", "block", "shard", "slot", "epoch", "wanted")
    )


def _words_with_whitespace(text: Column) -> Column:
    """Split text into words, preserving each word's trailing whitespace."""
    return regexp_extract_all(text, lit(rf"{_WORD_PATTERN}[\x20\x09-\x0D]*"), 0)


def _extract_passage(words: Column, first_word: Column, n_words: Column) -> Column:
    passage_words = F.slice(words, (first_word + 1).cast("int"), n_words.cast("int"))
    return btrim(array_join(passage_words, ""), lit(WHITE_SPACE))
