import os
from pathlib import Path

import pytest

from tests.awkward_dataset import write_edge_case_dataset
from tidebook.operators.hot_groups import MIN_SLICE_ROWS_SETTING
from tidebook.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tidebook-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small edge-case dataset and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(folder)
    return str(folder)


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that small inputs exercise the skew-handling path."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
