import os
from pathlib import Path

import pytest

from daylake import Store, get_spark
from tests.odd_tables import write_empty_tables, write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Havana skips midnight when DST starts, which exposes unintended conversions through the session time zone.
        "spark.sql.session.timeZone": "America/Havana",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_spark("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark):
    return Store.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    return write_edge_case_tables(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory):
    return write_empty_tables(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
