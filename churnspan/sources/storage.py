"""Shared cluster storage, and file utilities that work on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scope_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="churnspan-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    _register_folder(
        frame.sparkSession,
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed


@contextmanager
def work_scope() -> Iterator[None]:
    """On exit, delete the checkpoints and work tables created inside the ``with`` block.

    DataFrames that depend on them become unreadable, so the block must write out its results.
    """
    created_dirs: list[tuple[SparkSession, str]] = []
    token = _scope_folders.set(created_dirs)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for spark, managed_dir in created_dirs:
            _delete_managed_folder(spark, managed_dir)


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Store the result of ``compute`` as a work table, then delete its intermediate checkpoints and work tables."""
    outer_scope = _scope_folders.get()
    with work_scope():
        result = compute()
        _scope_folders.set(outer_scope)
        return WorkTable(result).rows


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class ManagedFolder:
    """A directory that this object creates and can therefore safely delete. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        fs, hadoop_path = _locate(spark, path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise FileExistsError(f"{path} cannot be created")
        self._spark, self._own_folder = spark, path

    def discard(self) -> None:
        _delete_managed_folder(self._spark, self._own_folder)


class WorkTable(ManagedFolder):
    """An intermediate result written to its own temporary directory, which can be deleted when no longer needed."""

    def __init__(self, frame: DataFrame):
        super().__init__(frame.sparkSession, new_temp_path(frame.sparkSession, "work"))
        _register_folder(self._spark, self._own_folder)
        frame.write.parquet(self._own_folder, "append")
        self.rows = self._spark.read.schema(frame.schema).parquet(self._own_folder)


def cache_blocks(blocks: RDD) -> RDD:
    """Lazily cache an RDD of large elements in deserialized form, to avoid decompressing it on every pass."""
    # A serializer batch size of 1 lets the RDD be zipped without being pickled again.
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


class CachedBlocks:
    """A cached RDD whose partitions are recovered from a checkpoint after executor loss."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        get_shared_folder(spark)
        self._spark = spark
        self.blocks = cache_blocks(blocks)
        self.blocks.checkpoint()
        self.blocks.count()

    def close(self) -> None:
        self.blocks.unpersist()
        _delete_managed_folder(self._spark, self.blocks.getCheckpointFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each data file at or under ``path`` to a size and modification time fingerprint, to detect rewrites."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return dict(
        files.selectExpr(
            "path", "concat(length, '@', unix_millis(modificationTime))"
        ).collect()
    )


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file, so that readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was already written")


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _register_folder(spark: SparkSession, managed_dir: str) -> None:
    if (created_dirs := _scope_folders.get()) is not None:
        created_dirs.append((spark, managed_dir))


def _delete_managed_folder(spark: SparkSession, managed_dir: str) -> None:
    fs, hadoop_path = _locate(spark, managed_dir)
    fs.delete(hadoop_path, True)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
