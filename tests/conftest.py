import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from taxaspark.session import build_session
from taxaspark.workspace import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        # Test data is small, so favour fast JVM startup over JIT optimization.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry each failed task once, to mimic a cluster.
    session = build_session("tests", "local[4,2]", conf)
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the data directory for end-to-end query tests, preferring the copy with extra nulls and duplicates."""
    edge_case_dir = data_root / "odd"
    return str(edge_case_dir if edge_case_dir.is_dir() else data_root / "sf0.01")
