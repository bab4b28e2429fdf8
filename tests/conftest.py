import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

# Test jobs are too short to benefit from the optimising (C2) JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session set up to expose bugs: a non-UTC time zone and multiple shuffle partitions even for small data."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    from tests import awkward

    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which every table is empty except for one row in ``saved_models``."""
    from tests import awkward

    tables = {
        name: rows[:1] if name == "saved_models" else []
        for name, rows in awkward.tables().items()
    }
    return awkward.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def learnable_history(tmp_path_factory) -> str:
    """Write ``learnable.generate_history()`` to Parquet and return its path."""
    from tests import learnable, support

    path = tmp_path_factory.mktemp("learnable") / "transactions.parquet"
    return support.write_parquet(
        path, learnable.generate_history(), support.TABLE_SCHEMAS["transactions"]
    )
