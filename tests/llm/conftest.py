import pytest

from tests.builders import load_rows
from trackside.llm.inputs import resolve_tokenizer_path
from trackside.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def sample_documents(small_dir) -> list[dict]:
    return load_rows(small_dir, "documents")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_json(resolve_tokenizer_path("byte_bpe_50k.json"))
