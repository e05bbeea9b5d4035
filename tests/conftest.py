import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cupel import Warehouse, build_session
from tests.awkward_tables import write_awkward_tables, write_empty_tables
from tests.support import session_settings

# Test inputs are too small to benefit from the optimizing JIT compiler, and every local file
# spawns a helper process.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time to expose any reliance on UTC.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("cupel-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def small_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session", params=["small", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    """Return a directory of shop tables with sample data, edge-case data or no rows."""
    if request.param == "small":
        return request.getfixturevalue("small_data_dir")
    folder = tmp_path_factory.mktemp(request.param)
    write_tables = (
        write_awkward_tables if request.param == "awkward" else write_empty_tables
    )
    write_tables(folder)
    return str(folder)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the module's selected jobs concurrently in one session, as a scheduler would."""
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = [
        item.callspec.params["job"]
        for item in test_items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(job, spark, data_dir) for job in dict.fromkeys(jobs)}
        pool.shutdown(cancel_futures=True)
