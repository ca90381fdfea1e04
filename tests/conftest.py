from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from runwatch.session import build_session
from tests.builders import write_data_folder
from tests.messy_tables import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    overrides = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # Disable coalescing so that even small inputs span multiple tasks and partitions.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # An unusual UTC offset and DST shift expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("runwatch-tests", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def mounted_path(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFS URI that only Hadoop can resolve."""
    mount_table = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./folder", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/folder"


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
