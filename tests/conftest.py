"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder that contains the sample datasets."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fadeout.session import JOB_SETTINGS, settings
from fadeout.sources.workspace import Workspace
from tests.awkward import generate_edge_case_tables, write_dataset

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=JOB_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The tests run many short queries, which finish before higher JIT tiers would pay off.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        # A fixed partition count makes random forest training reproducible across machines.
        .config("spark.fadeout.trainingPartitions", "2")
        .config("spark.fadeout.parallelFits", "12")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must be in UTC regardless of session time zone, so test with an unusual offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path), f"test_{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
