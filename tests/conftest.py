import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from intentarena.session import configure


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="intentarena-test-ckpt-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("intentarena-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("intentarena.cache.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    configure(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="intentarena-test-")
