import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("nimbus-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        folder = session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(
            prefix="nimbus-test-checkpoint-"
        )
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def tables():
    base = data_dir()
    return {"sf0.001": f"{base}/sf0.001", "sf0.01": f"{base}/sf0.01", "odd": f"{base}/odd"}


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
