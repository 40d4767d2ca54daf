import os

import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_shop_tables
from tillhouse.session import build_session


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample exports {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a local session in a time zone with DST to expose accidental conversion of timezone-naive timestamps."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_ranges():
    """Lower ROWS_PER_RANGE so the sample tables are split into many key ranges, as production tables are."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillhouse.operators.ordering.ROWS_PER_RANGE", 150)
        yield


@pytest.fixture(scope="session")
def sample_shop():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_shop():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory):
    return write_shop_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_shop_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop", "empty_shop"])
def any_shop(request):
    return request.getfixturevalue(request.param)
