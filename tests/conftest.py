from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from broadsheet.operators.sequence import SLICE_ROWS_SETTING
from broadsheet.session import build_session
from broadsheet.workspace import LARGE_TABLE_SETTING, scratch_scope

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def session() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes timestamp_ntz values that are misinterpreted as local time.
        "spark.sql.session.timeZone": "Europe/Prague",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Lower the size thresholds so that small inputs exercise the code paths for large tables and hot keys."""
    configure(SLICE_ROWS_SETTING, 2)
    configure(LARGE_TABLE_SETTING, 0)
