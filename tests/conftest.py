"""Shared fixtures: a local Spark session and source datasets."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest

from starhouse.session import build_session
from tests.support.awkward import awkward
from tests.support.exports import build_minimal_tables, write_exports
from tests.support.newsroom import newsroom

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Stockholm",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the generated exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    """Return the path of a generated dataset large enough for model training."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), awkward(seed=1))


@pytest.fixture(scope="session")
def newsroom_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("newsroom"), newsroom())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def exports(tmp_path):
    """Return a factory that writes source exports and returns their path. Omitted tables default to one valid row."""
    counter = itertools.count()
    return lambda **tables: write_exports(
        tmp_path / f"exports{next(counter)}", build_minimal_tables() | tables
    )


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
