"""Reference tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from delaylens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_folder):
    return Tokenizer.from_file(str(tokenizer_folder / BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_folder):
    return Tokenizer.from_file(str(tokenizer_folder / WORD_TOKENIZER))
