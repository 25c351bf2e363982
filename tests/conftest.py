import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from rainshed.session import build_session
from tests import odd_tables

# Short queries finish before the JVM's optimising compiler pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
MAX_CONCURRENT_TESTS = 6
OUTCOME_STASH_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with daylight saving and small Arrow batches to expose any dependence on either.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables, large enough to train models on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables that cover edge cases."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", autouse=True)
def start_together(request, tmp_path_factory):
    """Run a module's tests marked `together` concurrently, since one small Spark job leaves most cores idle."""

    def resolve_argument(test: pytest.Function, name: str):
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name == "data_dir":
            return request.getfixturevalue(parameters[name])
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS)
    for test in request.session.items:
        if test.module is request.module and test.get_closest_marker("together"):
            arguments = {
                name: resolve_argument(test, name)
                for name in inspect.signature(test.function).parameters
            }
            test.stash[OUTCOME_STASH_KEY] = pool.submit(test.function, **arguments)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of a test submitted by `start_together` instead of running it again."""
    if OUTCOME_STASH_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_STASH_KEY].result()
    return True
