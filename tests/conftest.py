import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # The suite runs hundreds of tiny plans, so favor fast JIT compilation over peak speed.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # On a local filesystem, the default checkpoint file manager spawns a process per file.
        .config(
            "spark.sql.streaming.checkpointFileManagerClass",
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone. This one has a half-hour UTC offset
        # and a DST transition within the data's date range.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that small tables use shuffle joins, as at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_sample_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory, tiny_dir):
    """Return a factory for data directories with only the given rows and the sample config."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("data"), tiny_dir, tables
    )


@pytest.fixture(scope="session")
def awkward_dir(data_folder):
    return data_folder(**generate_edge_case_tables(seed=7))
