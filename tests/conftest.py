"""Shared fixtures for the Spark session and the input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lexmill.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        "lexmill-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write small tables with edge-case rows and hot keys, and return their directory."""
    return awkward.write(awkward.tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write an empty table for every input schema and return their directory."""
    return awkward.write(
        {name: [] for name in awkward.SCHEMAS}, tmp_path_factory.mktemp("empty")
    )
