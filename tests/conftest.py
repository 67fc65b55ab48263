import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1")
    return d


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[*]").appName("lakeflowkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="lakeflowkit-ckpt-"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for files a single test writes."""
    return tempfile.mkdtemp(prefix="lakeflowkit-test-")
