"""The tokenizer file, from the folder that the TOKENIZER_DIR environment variable names, and a middle-sized table set."""

from __future__ import annotations

import os

import pytest

from cellwise.llm.tokens import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_path():
    return default_tokenizer()


@pytest.fixture(scope="session")
def middle_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
