import os
from pathlib import Path

import pytest

from adtally.session import build_session
from adtally.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.support import LARGE_INPUT_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow two attempts per task so that tests can inject a task failure.
    return build_session("local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
