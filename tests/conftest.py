"""Shared fixtures that provide directories of input tables."""

import os

import pytest
from tests.awkward import generate_edge_case_tables
from tests.support import write_input_tables


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables at the smallest scale factor."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of sample tables with enough students to test a model."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with many ties, boundary values and malformed data."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty input tables."""
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})
