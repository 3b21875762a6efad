"""Shared fixtures for the vocabulary and sample documents."""

import pytest

from commitlake.llm.corpus import tokenizer_file
from commitlake.llm.merges import read_vocabulary
from commitlake.llm.queries import BYTE_RANKS
from tests.support import get_data_folder, read_table


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary(tokenizer_file(BYTE_RANKS))


@pytest.fixture(scope="session")
def sample_folder():
    return get_data_folder("0.01")


@pytest.fixture(scope="session")
def sample_records(sample_folder):
    return [
        (row["doc_id"], row["text"]) for row in read_table(sample_folder, "documents")
    ]
