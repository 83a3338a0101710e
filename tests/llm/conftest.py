"""Fixtures for the sample corpus and the tokenizer."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillmark.llm.encoder import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the path to the sample corpus: 1,000 documents with labels, pages and a benchmark."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def read_rows(corpus_dir):
    """Return a function that reads selected columns of a sample corpus table as tuples."""

    def read(table, *columns):
        rows = (
            pq.read_table(f"{corpus_dir}/{table}.parquet").select(columns).to_pylist()
        )
        return [tuple(row.values()) for row in rows]

    return read


@pytest.fixture(scope="session")
def sample_rows(read_rows):
    return read_rows("documents", "doc_id", "text")


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Return a reference encoder that tokenizes an entire text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
