"""Fixtures for the training-data operators."""

import pytest

from newslens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from newslens.llm.tokenization import get_tokenizer_path
from newslens.session import SHUFFLE_PARTITIONS_KEY


@pytest.fixture(scope="package")
def session(spark):
    """A session with few shuffle partitions, since these operators start a Python task for each."""
    isolated_session = spark.newSession()
    isolated_session.conf.set(SHUFFLE_PARTITIONS_KEY, 3)
    return isolated_session


@pytest.fixture(scope="session")
def byte_tokenizer():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return get_tokenizer_path(WORD_TOKENIZER)
