"""Fixtures of the training-data operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"
