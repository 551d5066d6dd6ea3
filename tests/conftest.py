import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="regstack-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("regstack-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    from tests.oracle import tables_dir

    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    from tests.oracle import tables_dir

    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.oracle import data_root

    return os.path.join(data_root(), "odd")
