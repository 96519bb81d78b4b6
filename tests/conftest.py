"""Shared fixtures. ``TEST_DATA_DIR`` must point to the folder with sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from listenlake.session import build_session, overridden
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("listenlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    """Yield the Spark session, parametrized with ANSI mode on and off."""
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Return the input folder, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")
