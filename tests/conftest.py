import os

import pytest

from centroidal.session import build_session
from centroidal.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Limit JIT compilation: tests run many short queries, where compiling costs more than executing.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("centroidal-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd") / "tables with spaces"
    odd_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-tables")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(params=["medium_data", "odd_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
