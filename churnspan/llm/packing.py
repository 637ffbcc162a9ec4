"""Best-fit bin packing of token pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity (Krell et al. 2021).
Best-fit decreasing can therefore run on counts, so its cost depends on the sequence length rather than the corpus
size. Pieces are then joined to the planned slots on their length and their rank within that length.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from churnspan.llm.corpus import hash_range_slice, stored, with_exclusive_prefix_sum
from churnspan.sources.tables import create_small_df


class SlotRun(NamedTuple):
    """An assignment of ``n_slots`` pieces of ``length`` tokens, starting at ``first_rank``, to consecutive sequences.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` contiguous pieces from ``first_offset``.
    """

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan a best-fit decreasing packing for ``histogram[length]`` pieces of each length.

    Sequences with the same layout are tracked as ranges. Each length adds at most two ranges, and each range holds
    fewer than ``sqrt(2 * capacity)`` distinct lengths. This keeps the plan under 750,000 runs at a capacity of 4,096.
    """
    ranges_by_free_space: dict[int, list[range]] = defaultdict(list)
    free_spaces: list[int] = []
    runs: list[SlotRun] = []
    n_sequences = 0

    def add_open_sequences(sequences: range, free_space: int) -> None:
        if sequences and free_space:
            if not ranges_by_free_space[free_space]:
                insort(free_spaces, free_space)
            ranges_by_free_space[free_space].append(sequences)

    for length in sorted(histogram, reverse=True):
        rank, count = 0, histogram[length]
        while rank < count:
            best_fit_index = bisect_left(free_spaces, length)
            free_space = (
                free_spaces[best_fit_index]
                if best_fit_index < len(free_spaces)
                else capacity
            )
            # The selected sequence remains the best fit until it has no space for another piece of this length.
            per_sequence = min(free_space // length, count - rank)
            n_required = (count - rank) // per_sequence
            if best_fit_index < len(free_spaces):
                sequences = ranges_by_free_space[free_space].pop()
                if not ranges_by_free_space[free_space]:
                    del free_spaces[best_fit_index]
            else:
                sequences = range(n_sequences, n_sequences + n_required)
                n_sequences += n_required
            assigned = sequences[:n_required]
            runs.append(
                SlotRun(
                    length,
                    rank,
                    len(assigned) * per_sequence,
                    assigned.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += len(assigned) * per_sequence
            add_open_sequences(assigned, free_space - per_sequence * length)
            add_open_sequences(sequences[n_required:], free_space)
    return runs


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in row hash order, so
    the result is deterministic. Each duplicate row gets its own slot. Existing ``sequence_id`` and ``offset`` columns
    are overwritten, and all others pass through. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    nested_pieces = pieces.drop("sequence_id", "offset").select(
        col("length").cast("long"), struct("*").alias("row")
    )
    nested_pieces = stored(nested_pieces.withColumn("order", xxhash64(to_json("row"))))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(nested_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces have no length from 1 to {capacity}"
        )

    length_counts = create_small_df(
        spark, histogram.items(), _long_schema("length", "n_pieces")
    )
    sliced_pieces = nested_pieces.join(broadcast(length_counts), "length").withColumn(
        "slice",
        hash_range_slice(spark, "order", col("n_pieces"), sum(histogram.values())),
    )
    ranked_pieces = with_exclusive_prefix_sum(
        sliced_pieces, "rank", lit(1), "length", ["order"]
    )
    plan = create_small_df(
        spark, plan_slots(histogram, capacity), _long_schema(*SlotRun._fields)
    )
    slots = ranked_pieces.join(broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < first_rank + n_slots"
    )
    return slots.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into sequences: ``sequence_id``, ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _long_schema(*names: str) -> StructType:
    return StructType([StructField(name, LongType()) for name in names])
