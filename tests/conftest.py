import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from trackside.session import DEFAULT_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("trackside-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="trackside-ckpt-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    from trackside.session import new_work_dir

    return new_work_dir(spark, "test")
