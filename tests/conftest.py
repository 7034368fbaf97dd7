"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests import odd_shop
from tests.support import data_dir
from tillworks.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Tests run many tiny queries, so compilation and call-site capture would dominate runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("tillworks-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_shop.write(tmp_path_factory.mktemp("odd"), odd_shop.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0) for name, table in odd_shop.tables(seed=1).items()
    }
    return odd_shop.write(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def shop_dir(request):
    """Parametrize a test over the sample, edge-case and empty extract directories."""
    if request.param == "sample":
        return data_dir("sf0.001")
    return request.getfixturevalue(f"{request.param}_dir")
