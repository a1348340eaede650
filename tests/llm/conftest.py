import pytest

from starhouse.llm.jobs import load_tokenizer


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()
