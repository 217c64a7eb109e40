"""Shared fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from loadcrest.llm.queries import WORD_TOKENIZER
from loadcrest.llm.tokenizing import get_tokenizer_path
from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_data) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(sample_data, "documents")}


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer):
    """Return a reference encoder that maps a whole text to token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
