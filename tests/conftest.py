import os
import threading
from pathlib import Path

import pytest

from tenure.operators.skew import HOT_KEY_ROWS_SETTING
from tenure.session import build_session, session_settings
from tests.odd_tables import write_edge_case_tables
from tests.tables import Tables

MAX_INJECTED_FAILURES = 25


@pytest.fixture(scope="session")
def spark():
    """Create a small local SparkSession. It is deliberately non-UTC, as results must not depend on the time zone."""
    session = build_session(
        "tenure-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Return a realistic dataset with a few hundred subscriptions."""
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    """Return a realistic dataset large enough to evaluate estimates and models."""
    return Tables(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def hot_keys(spark):
    """Lower the hot key threshold to 12 rows and disable AQE partition coalescing so hot keys stay split."""
    with session_settings(
        spark,
        {
            HOT_KEY_ROWS_SETTING: 12,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield


@pytest.fixture
def failing_executor(spark):
    """Simulate repeated executor loss. A local session has one executor, so all shuffle outputs are dropped."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(MAX_INJECTED_FAILURES):
            if stop_event.wait(0.4):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
