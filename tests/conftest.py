import pytest

from carrel.session import build_session, temporary_settings
from tests import libraries
from tests.support import LARGE_DATA_SETTINGS, sample_folder, write_library


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "carrel tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Small jobs finish before the JVM's slower, optimizing JIT compiler (C2) pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Fail any job whose plan requires a cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so use one with a half-hour UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    return write_library(tmp_path_factory.mktemp("small"), **libraries.SMALL_LIBRARY)


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_library(
        tmp_path_factory.mktemp("messy"), files=3, **libraries.MESSY_LIBRARY
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_library(tmp_path_factory.mktemp("empty"))
