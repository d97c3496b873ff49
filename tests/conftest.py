from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import odd_shop
from tillhouse.session import build_session
from tillhouse.sources.files import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes any step that wrongly depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # On tiny inputs, JIT compilation, codegen and call-site tracing dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.wholeStage": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory that contains one dataset per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write a small dataset of edge-case rows and return its directory."""
    return odd_shop.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so that every join takes the large-table code path."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
