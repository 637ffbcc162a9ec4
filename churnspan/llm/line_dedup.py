"""Passage deduplication over sliding windows of lines, using only built-in Spark functions.

Text is split on ``\\n``. Lines are trimmed before comparison, and blank lines are skipped. By default, a window is
three consecutive lines. The first occurrence of a window is kept, ordered by ``doc_id`` (nulls last) and then by line
number. Every line covered by a later occurrence is removed, whether in the same document or another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from churnspan.llm.corpus import (
    ROW_KEY,
    WHITE_SPACE,
    evaluate_once,
    nest_documents,
    null_safe_join,
    row_key_columns,
    stored,
    text_or_empty,
    unnest_documents,
)
from churnspan.operators.skew import slice_rows
from churnspan.sources.storage import materialize_and_clean_up


def repeated_line_ranges(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return the row key and zero-based (first, last) line ``ranges`` to remove for each affected document.

    Overlapping or adjacent windows are merged into one range, including any blank lines inside them. Texts shorter
    than a window, including null and empty ones, have no ranges. Rows with the same id and text count as one document.
    Different texts with the same id are ordered by their hash. Windows are identified by a 128-bit hash.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line")

    def find_ranges() -> DataFrame:
        windows = stored(
            docs.select(*row_key_columns(), "text").select(
                *ROW_KEY, inline(_line_windows(text_or_empty(), window_size))
            )
        )
        sort_key = struct(isnull("doc_id"), *ROW_KEY, "first")
        repeated = (
            windows.groupBy("high_hash", "low_hash")
            .agg(F.min(sort_key).alias("earliest"), count("*").alias("uses"))
            .filter("uses > 1")
        )
        duplicates = null_safe_join(
            windows, repeated, ["high_hash", "low_hash"]
        ).filter(sort_key > col("earliest"))
        # A document has at most one window per line, so the collected set is bounded by the document's size.
        doc_ranges = duplicates.groupBy(*ROW_KEY).agg(
            sort_array(collect_set(struct("first", "last"))).alias("ranges")
        )
        return doc_ranges.select(
            *ROW_KEY, evaluate_once(col("ranges"), _merge_windows).alias("ranges")
        )

    return materialize_and_clean_up(find_ranges)


def mark_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``ranges`` for each input row.

    Texts with no lines to remove, including nulls, are returned unchanged. See :func:`repeated_line_ranges`.
    """
    rows = _with_ranges(docs.select("doc_id", "text"), window_size)
    ranges = coalesce("ranges", array())
    return rows.select(
        "doc_id",
        _remaining_text().alias("text"),
        size(split(text_or_empty("row.text"), "\n")).cast("long").alias("n_lines"),
        aggregate(
            ranges,
            lit(0).cast("long"),
            lambda acc, span: acc + span.last - span.first + 1,
        ).alias("n_removed"),
        ranges.alias("ranges"),
    )


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove repeated lines and drop documents left blank as a result. Documents that were already empty are kept."""
    rows = _with_ranges(docs, window_size).select(
        "row", "ranges", explode(array(_remaining_text())).alias("left")
    )
    return unnest_documents(
        rows.filter(isnull("ranges") | (btrim("left", lit(WHITE_SPACE)) != "")),
        col("left"),
    )


def _with_ranges(docs: DataFrame, window_size: int) -> DataFrame:
    ranges = repeated_line_ranges(docs, window_size)
    n_ranges = ranges.agg(F.sum(size("ranges"))).first()[0] or 0
    can_broadcast = n_ranges <= slice_rows(docs.sparkSession)
    return null_safe_join(
        nest_documents(docs),
        broadcast(ranges) if can_broadcast else ranges,
        ROW_KEY,
        "left",
    )


def _line_windows(text: Column, window_size: int) -> Column:
    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(WHITE_SPACE))
        hashes = (
            xxhash64(lit(seed), trimmed).alias(name)
            for seed, name in enumerate(("high", "low"))
        )
        return when(trimmed != "", struct(line_number.alias("number"), *hashes))

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, start: Column) -> Column:
            window_lines = [lines[start + offset] for offset in range(window_size)]
            return struct(
                xxhash64(*(line.high for line in window_lines)).alias("high_hash"),
                xxhash64(*(line.low for line in window_lines)).alias("low_hash"),
                first_line.number.alias("first"),
                window_lines[-1].number.alias("last"),
            )

        return transform(
            F.slice(lines, 1, greatest(size(lines) - window_size + 1, lit(0))),
            hash_window,
        )

    return evaluate_once(
        array_compact(transform(split(text, "\n"), hash_line)), build_windows
    )


def _merge_windows(spans: Column) -> Column:
    """Merge sorted windows into ranges. All have the same line count, so sorting by start also sorts by end."""
    start_spans = F.filter(
        spans,
        lambda span, i: coalesce(span.first > get(spans, i - 1).last + 1, lit(True)),
    )
    end_spans = F.filter(
        spans,
        lambda span, i: coalesce(span.last < get(spans, i + 1).first - 1, lit(True)),
    )
    return zip_with(
        start_spans,
        end_spans,
        lambda start, end: struct(start.first.alias("first"), end.last.alias("last")),
    )


def _remaining_text() -> Column:
    def drop_ranges(lines: Column) -> Column:
        removed_indices = flatten(
            transform("ranges", lambda span: sequence(span.first, span.last))
        )
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    text = col("row.text")
    return when(isnull("ranges"), text).otherwise(
        evaluate_once(split(text, "\n"), drop_ranges)
    )
