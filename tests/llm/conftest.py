import os

import pytest
from tokenizers import Tokenizer

from orderloom.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library():
    """Load the default tokenizer with the ``tokenizers`` library as a reference implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
