"""Shared fixtures: a SparkSession, test data folders, and settings that simulate large datasets."""

import os
import time
from pathlib import Path

import pytest

from starsift.plans import joins, overlap
from starsift.session import build_session
from tests import awkward_tables

os.environ["TZ"] = "UTC"
time.tzset()


def _get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("starsift tests", settings)


@pytest.fixture(scope="session")
def small_folder():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def folder():
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return awkward_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    originals = {}

    def set_conf(name, value):
        originals.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in originals.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(configure, monkeypatch):
    """Disable auto-broadcast and partition coalescing, and lower skew thresholds to simulate scale."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(joins, "SAMPLED_ROWS_PER_HOT_KEY", 4)
    monkeypatch.setattr(overlap, "CROWD", 4)
    monkeypatch.setattr(overlap, "MAX_ASIDE", 3)
    monkeypatch.setattr(overlap, "TILE_ROWS", 3)
