import pytest
from tokenizers import Tokenizer

from studyfacts.llm.tokenizing import (
    EOS_TOKEN_ID,
    BroadcastTokenizer,
    default_tokenizer,
)
from tests.llm.support import make_edge_case_documents


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def tokenizer(spark):
    return BroadcastTokenizer(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a whole text directly with the ``tokenizers`` library and appends EOS."""
    reference_tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
