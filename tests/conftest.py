import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("langmood-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        session.sparkContext.setCheckpointDir(work)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-")
