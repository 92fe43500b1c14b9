import os
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapemill.operators.cuts import TASK_ROWS_SETTING
from tapemill.operators.joins import BROADCAST_BYTES_SETTING
from tapemill.session import configured
from tapemill.settings import Settings
from tapemill.warehouse import Warehouse
from tests.support.awkward import write_edge_case_datasets
from tests.support.datasets import Datasets

# Force the large-input code paths on small data: series are split and lookups are not broadcast.
LARGE_INPUT_CONF = {TASK_ROWS_SETTING: "100", BROADCAST_BYTES_SETTING: "0"}

# Without Hadoop's native library, the default manager spawns processes for every checkpoint file.
FAST_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a half-hour UTC offset to catch time-zone-dependent results."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
        "-Duser.timezone=UTC",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
    ]
    session = (
        SparkSession.builder.master("local[3]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_CHECKPOINT_CONF)
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", " ".join(java_options))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored(spark: SparkSession, test_data: Path) -> Iterator[Datasets]:
    with closing(Datasets(spark, str(test_data / "sf0.01"))) as datasets:
        yield datasets


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Datasets]:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(data_dir)
    with closing(Datasets(spark, str(data_dir))) as datasets:
        yield datasets


@pytest.fixture(params=["stored", "awkward"])
def data(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[Datasets]:
    """Provide stored datasets with default settings, then edge cases with `LARGE_INPUT_CONF`."""
    with configured(spark, LARGE_INPUT_CONF if request.param == "awkward" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path, awkward: Datasets) -> Warehouse:
    """Provide an empty warehouse that uses the edge-case datasets as inputs."""
    return Warehouse(spark, Settings(str(tmp_path / "warehouse"), awkward.path))
