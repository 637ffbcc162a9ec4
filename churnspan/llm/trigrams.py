"""An inverted index of byte trigrams, and Boolean trigram queries derived from regular expressions (Cox 2012).

ASCII letters are lowercased for indexing, so one index supports both case-sensitive and case-insensitive patterns.
"""

import operator
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_or,
    col,
    explode,
    expr,
    lit,
)

from churnspan.llm.corpus import cast_id_to_long, text_or_empty
from churnspan.llm.words import sizes_to_offsets, iter_chunk_slices, sorted_distinct

_MAX_EXACT_STRINGS = 16
_MASK_BITS = 63


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR over ``parts``, which are integer-encoded trigrams or subqueries."""

    needs_all: bool
    parts: frozenset["TrigramQuery | int"]

    def trigrams(self) -> set[int]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, int) else part.trigrams())
        }


def required_trigrams(pattern: str) -> TrigramQuery | None:
    """Return a query that every text matching ``pattern`` (with ``re.ASCII``) satisfies, or None if unconstrained."""
    return _to_trigram_query(*_analyse(syntax.parse(pattern, re.ASCII)))


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[int] | None = None
) -> DataFrame:
    """Build posting lists (trigram, doc_ids), optionally restricted to the given ``trigrams``.

    Each list covers a few megabytes of text, so a frequent trigram gets many short lists instead of one long one.
    """
    selected = None if trigrams is None else np.fromiter(trigrams, np.int64)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_selected = (
            np.ones(1 << 24, bool) if selected is None else np.zeros(1 << 24, bool)
        )
        is_selected[selected] = True
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _build_postings(
                    batch["doc_id"][chunk], batch["text"][chunk], is_selected
                )

    return docs.select(cast_id_to_long(), text_or_empty().alias("text")).mapInArrow(
        index_batches, "trigram int, doc_ids array<long>"
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return the ``doc_id`` of each document matching any query, with one flag per query in ``satisfied``.

    Posting lists are intersected by grouping by document and aggregating a bitmask with one bit per trigram. Rows
    with duplicate ids have their trigrams merged, which can only add candidates.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    bit_positions = {
        trigram: divmod(i, _MASK_BITS) for i, trigram in enumerate(trigrams)
    }
    mask_cols = [
        f"mask_{mask_idx}" for mask_idx in range(-(-len(trigrams) // _MASK_BITS))
    ]

    def build_predicate(query: TrigramQuery | int) -> Column:
        if isinstance(query, int):
            mask_idx, bit = bit_positions[query]
            return expr(f"getbit({mask_cols[mask_idx]}, {bit}) = 1")
        return reduce(
            operator.and_ if query.needs_all else operator.or_,
            map(build_predicate, query.parts),
        )

    trigram_idx = array_position(lit(trigrams), col("trigram")).cast("int") - 1
    mask_exprs = (
        f"if(number div {_MASK_BITS} = {mask_idx}, shiftleft(1L, number % {_MASK_BITS}), 0) AS {mask_col}"
        for mask_idx, mask_col in enumerate(mask_cols)
    )
    return (
        index.filter(col("trigram").isin(trigrams))
        .withColumn("number", trigram_idx)
        .selectExpr("doc_ids", *mask_exprs)
        .select(explode("doc_ids").alias("doc_id"), *mask_cols)
        .groupBy("doc_id")
        .agg(*(bit_or(mask_col).alias(mask_col) for mask_col in mask_cols))
        .select("doc_id", array(*map(build_predicate, queries)).alias("satisfied"))
        .filter(array_contains("satisfied", True))
    )


def _build_postings(
    doc_ids: pa.Array, texts: pa.Array, is_selected: np.ndarray
) -> pa.RecordBatch:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    text_bytes = np.frombuffer(
        b"".join(texts.cast(pa.binary()).to_numpy(False)).lower(), np.uint8
    ).astype(np.int32)
    trigrams = text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:]
    starts = np.flatnonzero(is_selected[trigrams])
    row_ids = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + 3 <= offsets[row_ids + 1]
    sorted_trigrams, row_ids = np.divmod(
        sorted_distinct(
            trigrams[starts[in_bounds]] * np.int64(len(texts)) + row_ids[in_bounds]
        ),
        len(texts),
    )
    list_starts = np.flatnonzero(np.diff(sorted_trigrams, prepend=-1))
    postings = pa.ListArray.from_arrays(
        np.append(list_starts, len(sorted_trigrams)), doc_ids.take(row_ids)
    )
    return pa.record_batch(
        {"trigram": sorted_trigrams[list_starts].astype(np.int32), "doc_ids": postings}
    )


def _analyse(
    sequence: Iterable[tuple],
) -> tuple[set[bytes] | None, TrigramQuery | None]:
    """Return the exact strings a sequence of regex elements can match if there are few, otherwise a trigram query."""
    current_strings, subqueries, is_exact = {b""}, [], True
    for opcode, argument in sequence:
        exact_strings, query = _analyse_element(opcode, argument)
        if (
            exact_strings is not None
            and len(current_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            current_strings = {
                prefix + suffix
                for prefix in current_strings
                for suffix in exact_strings
            }
        else:
            subqueries += [_to_trigram_query(current_strings, None), query]
            current_strings, is_exact = exact_strings or {b""}, False
    return (
        (current_strings, None)
        if is_exact
        else (None, _all_of([*subqueries, _to_trigram_query(current_strings, None)]))
    )


def _analyse_element(
    opcode: object, argument
) -> tuple[set[bytes] | None, TrigramQuery | None]:
    if opcode is syntax.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}, None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}, None
    if opcode is syntax.SUBPATTERN:
        return _analyse(argument[-1])
    if opcode in (syntax.IN, syntax.BRANCH):
        branches = (
            [_analyse([member]) for member in argument]
            if opcode is syntax.IN
            else list(map(_analyse, argument[1]))
        )
        if all(exact_strings is not None for exact_strings, _ in branches):
            return set().union(*(exact_strings for exact_strings, _ in branches)), None
        return None, _any_of([_to_trigram_query(*branch) for branch in branches])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, subpattern = argument
        exact_strings, query = _analyse(subpattern)
        if (min_repeats, max_repeats) == (0, 1) and exact_strings is not None:
            return exact_strings | {b""}, None
        return None, _to_trigram_query(exact_strings, query) if min_repeats else None
    return None, None


def _to_trigram_query(
    exact_strings: set[bytes] | None, query: TrigramQuery | None
) -> TrigramQuery | None:
    if exact_strings is None:
        return query
    return _any_of(
        [
            _all_of(
                [int.from_bytes(literal[i : i + 3]) for i in range(len(literal) - 2)]
            )
            for literal in exact_strings
        ]
    )


def _all_of(operands: list[TrigramQuery | int | None]) -> TrigramQuery | None:
    required = frozenset(operands) - {None}
    return TrigramQuery(True, required) if required else None


def _any_of(operands: list[TrigramQuery | None]) -> TrigramQuery | None:
    return None if None in operands else TrigramQuery(False, frozenset(operands))
