import os
from pathlib import Path

import pytest

from orelake.lake import Lake
from orelake.session import build_session
from tests import odd_shop

_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Tests run thousands of tiny jobs, so the optimizing JIT compiler is not worth its overhead.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("orelake-tests", "local[4]", _TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots() -> Path:
    """Return the directory containing the generated snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(snapshots) -> str:
    return str(snapshots / "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    empty_tables = dict.fromkeys(odd_shop.generate_tables(), [])
    return odd_shop.write(tmp_path_factory.mktemp("empty_shop"), empty_tables)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_shop.write(
        tmp_path_factory.mktemp("odd_shop"), odd_shop.generate_tables()
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
