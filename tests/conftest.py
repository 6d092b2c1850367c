import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.messy_tables import write_empty_tables, write_messy_tables
from wayledger.operators.ordered import SLICE_ROWS_SETTING
from wayledger.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone with DST, since results must not depend on the session time zone."""
    settings = {
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Small test DataFrames need several partitions, but not one per core.
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def set_setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for a test and restore them on teardown."""
    original_settings = {}

    def override_setting(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_setting
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_slicing(request, set_setting) -> None:
    """Run a test twice: with the default slice size, and with a tiny one that forces groups to be split."""
    if request.param == "sliced groups":
        set_setting(SLICE_ROWS_SETTING, 3)
