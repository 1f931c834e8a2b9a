import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Folder with the public tokenizer files, from TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]
