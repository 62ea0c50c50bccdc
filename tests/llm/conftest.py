import pytest
from tokenizers import Tokenizer

from daylake.llm.queries import END_ID, TOKENIZER
from daylake.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER, END_ID)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that tokenizes a whole text directly and appends END_ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
