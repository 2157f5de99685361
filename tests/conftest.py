import os

import pytest

from tessera.session import build_session

from tests.compare import duck_connection


def data_folder(scale: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tessera-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def landing(request) -> str:
    return data_folder(request.param)


@pytest.fixture(scope="session")
def duck(landing):
    con = duck_connection(landing)
    yield con
    con.close()
