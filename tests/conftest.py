import os

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from shelfcast.sources.scratch import scratch_scope
from tests import shops

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def five_day_shop(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("five_days"), shops.FIVE_DAY_TABLES)


@pytest.fixture(scope="session")
def patterned_shop(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("patterned"), shops.make_patterned_tables()
    )
