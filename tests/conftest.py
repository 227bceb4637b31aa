import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from wordweir.scaling.joins import ROWS_PER_SALT
from wordweir.session import build_session
from wordweir.sources.user_store import USER_BUCKETS

# The tests run many short queries, so the JVM's optimizing JIT compiler isn't worth its overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            USER_BUCKETS: "4",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """A session with auto-broadcast disabled, a low salting threshold and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set(ROWS_PER_SALT, "5")
    return session


@pytest.fixture(scope="session")
def given_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smallest_dir(given_tables) -> str:
    return os.path.join(given_tables, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(given_tables) -> str:
    return os.path.join(given_tables, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in made_up.tables().items():
        made_up.write(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def run_ahead(request) -> Iterator[Callable[[str, Callable], dict[tuple, Future]]]:
    """Run all selected cases of a test concurrently, since a single job leaves cores idle."""
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_name: str, run_case: Callable) -> dict[tuple, Future]:
        items = (
            item for item in request.session.items if item.originalname == test_name
        )
        cases = [item.callspec.params["case"] for item in items]
        return {case: pool.submit(run_case, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
