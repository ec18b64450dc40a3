"""Shared DataFrame and vocabulary fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyhaul.llm.vocabulary import load_vocabulary
from tests.llm.support import table


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) rows."""
    return lambda rows: table(spark, rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def word_bpe(tokenizer_folder):
    """Load our vocabulary and the reference `tokenizers.Tokenizer` from the same file."""
    path = str(tokenizer_folder / "word_bpe_49k.json")
    return load_vocabulary(path), Tokenizer.from_file(path)


@pytest.fixture(scope="session")
def byte_bpe(tokenizer_folder):
    path = str(tokenizer_folder / "byte_bpe_50k.json")
    return load_vocabulary(path), Tokenizer.from_file(path)
