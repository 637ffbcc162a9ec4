"""DataFrame helpers shared by the corpus operators.

Most operators work on narrow rows that identify a document by its *row key*, and join back to the text only to
apply their results. Intermediate results are written as Parquet to shared storage, so they survive executor loss.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from churnspan.operators.skew import slice_rows
from churnspan.sources.storage import WorkTable

ROW_KEY = ("doc_id", "content_hash")
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def cast_id_to_long(name: str = "doc_id") -> Column:
    return col(name).cast("long").alias(name)


def row_key_columns(*extra_cols: Column | str) -> list[Column]:
    """Return the id and a hash of the text and ``extra_cols``. The hash disambiguates duplicate or null ids."""
    return [
        cast_id_to_long(),
        xxhash64(text_or_empty(), *extra_cols).alias("content_hash"),
    ]


def nest_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each document in a ``row`` struct alongside its row key, to avoid column name collisions."""
    return docs.select(*row_key_columns(*extra_cols), struct("*").alias("row"))


def unnest_documents(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Flatten the ``row`` struct, optionally replacing the text. Update ``n_chars``, if present, for changed texts."""
    if text is None:
        return df.select("row.*")
    row = col("row").withField("text", col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = when(col("text").eqNullSafe(col("row.text")), col("row.n_chars"))
        row = row.withField(
            "n_chars",
            length.otherwise(F.length("text").cast(row_schema["n_chars"].dataType)),
        )
    return df.select("row", text.alias("text")).select(row.alias("row")).select("row.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def stored(df: DataFrame) -> DataFrame:
    return WorkTable(df).rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if its row count is small, to avoid shuffling the text."""
    return broadcast(df) if df.count() <= slice_rows(df.sparkSession) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Spark reshuffles both sides for this condition, even after grouping by the same keys. The resulting plan lets
    adaptive query execution (AQE) split a skewed join key in ``left`` across several tasks.
    """
    right_keys = {key: f"{key}_twin" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def deduplicate_by_row_key(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one nested document per row key in the materialised table ``duplicate_keys``. Other rows pass through."""
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys)
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduplicated = (
        null_safe_join(df, duplicate_keys, ROW_KEY, "left_semi")
        .groupBy(*ROW_KEY)
        .agg(canonical_row)
    )
    return null_safe_join(df, duplicate_keys, ROW_KEY, "left_anti").unionByName(
        deduplicated
    )


def sample_ids(ids: DataFrame, size: int, seed: int) -> DataFrame:
    """Deterministically sample, by hash, at most ``size`` distinct values from a single-column DataFrame."""
    (id_col,) = ids.columns
    uniform = pmod(xxhash64(id_col, lit(seed)), lit(1 << 53)) / (1 << 53)
    fraction = min(1.0, 1.5 * size / max(ids.count(), 1))
    return (
        ids.filter(uniform < fraction).distinct().orderBy(uniform, id_col).limit(size)
    )


def hash_range_slice(
    spark: SparkSession, order_hash: Column | str, group_size: Column, total_rows: int
) -> Column:
    """Return a slice index that splits groups ordered by a 64-bit hash into consecutive, task-sized slices.

    Slices are hash ranges, so the row order within a group does not depend on the number of slices.
    """
    slice_size = max(
        1, min(slice_rows(spark), total_rows // (2 * get_shuffle_partitions(spark)))
    )
    normalised_hash = shiftright(order_hash, 12) / (1 << 52) + 0.5
    return floor(normalised_hash * ceil(group_size / slice_size))


def with_exclusive_prefix_sum(
    df: DataFrame, name: str, value: Column, group: str, order: Sequence[str]
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, for groups of any size.

    The ``slice`` column must partition each group into ranges consistent with ``order``; it is dropped from the
    result. Each slice is summed independently, and only the slice totals go through a per-group window.
    """

    def sum_preceding(column: Column | str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    totals = df.groupBy(group, "slice").agg(F.sum(value).alias("slice_total"))
    slice_offset = sum_preceding(
        "slice_total", Window.partitionBy(group).orderBy("slice")
    )
    local_sums = df.withColumn(
        name, sum_preceding(value, Window.partitionBy(group, "slice").orderBy(*order))
    )
    return (
        local_sums.join(
            totals.select(group, "slice", slice_offset.alias("slice_start")),
            [group, "slice"],
        )
        .withColumn(name, col(name) + col("slice_start"))
        .drop("slice", "slice_start")
    )
