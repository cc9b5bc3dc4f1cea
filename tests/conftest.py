import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``odd`` ...);
    TEST_DATA_DIR names the folder that holds them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="loanwise-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("loanwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def fresh_root(spark, scratch):
    """A new output root for one test."""
    root = tempfile.mkdtemp(prefix="root-", dir=scratch)
    spark.conf.set("spark.loanwise.outputRoot", root)
    yield root
    spark.conf.unset("spark.loanwise.outputRoot")
