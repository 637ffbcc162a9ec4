"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory. All but the last
preserve their input columns. Null and empty texts pass the first two stages, are deduplicated to one row by the
third, and are dropped by mixing, which samples by word count. The third stage also removes duplicate rows; mixing then
upsamples documents intentionally, and every copy is packed. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from churnspan.llm import jobs
from churnspan.llm.corpus import read_corpus_table
from churnspan.llm.line_dedup import remove_repeated_lines
from churnspan.llm.mixing import mix_sources
from churnspan.llm.near_dedup import drop_near_duplicates
from churnspan.llm.toxicity import drop_toxic
from churnspan.sources.storage import exists, new_temp_path, work_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled corpus in ``sf_dir``."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans after their first occurrence, and drop documents that contain nothing else."""
    return remove_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of words."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each output is written as Parquet under the stage's name and read back.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    base_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{base_dir}/{name}.parquet"
        if not exists(spark, f"{path}/_SUCCESS"):
            with work_scope():
                stage(spark, docs, sf_dir).write.parquet(path, "overwrite")
        docs = spark.read.parquet(path)
    return docs
