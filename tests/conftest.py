"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.folders import write_empty_dataset, write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with an unusual UTC offset and DST, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to the sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_folder(tmp_path_factory, sample_folder):
    """Write a small edge-case dataset with nulls, duplicates, hot keys and boundary timestamps."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("rough"), sample_folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, sample_folder):
    """Write a dataset in which all tables are empty except the saved models."""
    return write_empty_dataset(tmp_path_factory.mktemp("empty"), sample_folder)


@pytest.fixture(params=["sample", "rough", "empty"])
def any_folder(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_folder")
