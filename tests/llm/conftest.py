import pytest

from tests.llm import support


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark):
    return support.edge_case_corpus(spark)


@pytest.fixture(scope="session")
def empty(spark):
    return support.corpus(spark, [])
