import pytest

from desklake.operators.sequences import HOT_KEY_SETTING
from desklake.session import get_session
from desklake.sources.warehouse import Warehouse
from tests import awkward
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    """Create a small data directory of edge cases: ties, gaps, nulls and malformed JSON."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot-key threshold so that small datasets exercise the skew-handling path."""
    with settings(
        spark,
        {
            HOT_KEY_SETTING: "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
