"""Shared fixtures: one local Spark session and the test-table folders.

Tables come from the folder named by the TEST_DATA_DIR environment variable,
which holds the sf0.001, sf0.01 and sf0.1 folders.
"""

from __future__ import annotations

import os

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import rosterflow
from rosterflow.session import ensure_checkpoint_dir

# Tasks carry the package's code, so tests also pass when Python workers start
# outside the repository folder.
cloudpickle.register_pickle_by_value(rosterflow)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("rosterflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    """Small tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    inside = os.path.join(data_root, "odd")
    beside = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return inside if os.path.isdir(inside) else beside
