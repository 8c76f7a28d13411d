import os

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.tokenizing import TextEncoder
from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus(
        tmp_path_factory.mktemp("corpus"), corpora.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def encoder(spark) -> TextEncoder:
    return TextEncoder(spark, corpora.get_tokenizer_path(), end_id=1)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(corpora.get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
