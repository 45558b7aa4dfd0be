import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the public vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder that holds the vocabularies")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that converts a full text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
