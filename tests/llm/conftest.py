"""Shared tokenizer vocabulary fixture."""

from __future__ import annotations

import os

import pytest

from postweir.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer models")
    return Vocabulary()
