"""Fixtures for the corpus tests."""

import os

import pytest

from cohortspark.llm.pieces import DEFAULT_MODEL, Vocabulary


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def vocabulary(model_path):
    return Vocabulary.load(model_path)
