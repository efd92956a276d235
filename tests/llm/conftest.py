import pytest
from tokenizers import Tokenizer

from hourmesh.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def library_ids(word_bpe):
    """Return a reference encoder that runs `tokenizers` on the full text and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(word_bpe)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
