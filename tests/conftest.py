from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from halfstar.session import build_session
from halfstar.sources.store import Store
from halfstar.sources.tables import SCHEMAS
from tests.awkward import build_edge_case_tables
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use UTC+14 to catch date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Disable the optimizing JIT compiler: its overhead is wasted on thousands of tiny plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("halfstar-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def out(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session config for one test and restore it afterward."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["small", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
