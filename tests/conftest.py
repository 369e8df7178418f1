import logging
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from latecast.plans.processing import Processed, write_processed
from latecast.queries.stages import materialize_consolidated
from latecast.session import build_session
from tests.awkward_shop import write_edge_case_shop
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with daylight saving to catch date arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def consolidated(spark, medium) -> DataFrame:
    return materialize_consolidated(spark, medium)


@pytest.fixture(scope="session")
def processed(consolidated, tmp_path_factory) -> Processed:
    return write_processed(
        consolidated, str(tmp_path_factory.mktemp("stages") / "processed")
    )


@pytest.fixture
def job_log(caplog) -> pytest.LogCaptureFixture:
    caplog.set_level(logging.INFO, logger="latecast")
    return caplog
