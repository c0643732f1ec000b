import os
from pathlib import Path
from threading import Event, Thread

import pytest

from shelfwork import build_session
from shelfwork.operators import keys, partitioning
from tests import samples
from tests.support import write_data_dir

# Thousands of tiny jobs gain nothing from the JVM's optimizing compiler, which would use half the cores.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)
# Executors often run without a locale, so results must not depend on the default encoding.
ASCII_ENCODING_JVM_OPTION = "-Dfile.encoding=US-ASCII"


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} {ASCII_ENCODING_JVM_OPTION}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that mimics large-table plans by disabling auto broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the task size to 1,000 rows and return a session with auto broadcast joins disabled."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1_000, raising=False)
    monkeypatch.setattr(partitioning, "SAMPLED_ROWS", 32, raising=False)
    monkeypatch.setattr(keys, "SPAN_BITS", 8)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("small"), **samples.SMALL_CATALOG)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output():
        delay_seconds = 1.0
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.1

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
