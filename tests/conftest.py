import os
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, SparkSession

from churnspan.operators.skew import SLICE_ROWS_SETTING
from tests.shop_data import make_messy_tables, make_training_tables
from tests.support import setting, write_tables

# The tests run thousands of tiny Spark jobs. These settings reduce startup overhead without changing query plans.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks once to mimic a cluster. A time zone with DST exposes any dependence on local time.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=FAST_STARTUP_CONFIG)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def thin_slices(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with setting(spark, SLICE_ROWS_SETTING, 5):
        yield


@pytest.fixture
def rows_opened(monkeypatch):
    """Return a function that counts rows in the Parquet files opened so far, optionally filtered by path substring."""
    opened_files = []
    original_read = DataFrameReader.parquet

    def parquet_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        opened_files.extend(
            (uri, pq.read_metadata(unquote(urlparse(uri).path)).num_rows)
            for uri in df.inputFiles()
        )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return lambda path_filter="": sum(
        n_rows for uri, n_rows in opened_files if path_filter in uri
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def roomy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("roomy"), **make_training_tables())
