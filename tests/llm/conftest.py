"""Shared fixtures and Hypothesis settings for the corpus tests."""

from __future__ import annotations

import os

import pytest
from hypothesis import settings

from earshot.llm import tokenizer

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder that holds the tokenizer")
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_MODEL)


@pytest.fixture(scope="session")
def model(model_path) -> tokenizer.Tokenizer:
    return tokenizer.load(model_path)
