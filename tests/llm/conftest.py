import os

import pytest


@pytest.fixture
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to run the tests that tokenize")
    return os.environ["TOKENIZER_DIR"]
