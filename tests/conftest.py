import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tierline.plans.lake import BY_BATCH, BY_DAY, Lake
from tierline.sources.raw import RawZone

# Tests run many jobs too short to benefit from the optimizing JIT compiler, and spawn a process per file written.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseSerialGC",
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession with a non-UTC time zone to catch code that depends on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs TEST_DATA_DIR")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture(params=[BY_DAY, BY_BATCH], ids=["by day", "by batch"])
def any_lake(spark, tmp_path, request) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"), event_layout=request.param)


@pytest.fixture
def zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw"))
