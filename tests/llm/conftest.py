import pytest

from tests.llm.corpus import make_documents, edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])
