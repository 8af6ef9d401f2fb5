"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from tradestrata.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def definition() -> str:
    """Return the default tokenizer's JSON definition; skip if TOKENIZER_DIR is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
