import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from clickloom.session import configured, session_builder
from tests.rough_tables import write_edge_case_tables

# Force large-data code paths on small tables: every frequent key is split as a hot key, broadcasts
# are disabled, and most baskets count as wide. The time zone skipped a day and is far from UTC.
LARGE_DATA_SETTINGS = {
    "spark.clickloom.hotKeyRows": 1,
    "spark.clickloom.broadcastRows": 0,
    "spark.clickloom.wideBasket": 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "Pacific/Apia",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("rough"))
