"""Fixtures: a local Spark session and the table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the ``odd``
set with nulls and repeated keys) comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from helpers import make_spark


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the sf0.001/sf0.01/sf0.1 table sets", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    yield make_spark()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
