import os

import pytest

from clickloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from clickloom.llm.vocabulary import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def byte_vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark, get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark, get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
