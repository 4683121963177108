"""Corpus fixtures shared across test modules."""

import pytest

from tests.helpers import read_table_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows, create_dirty_df


@pytest.fixture(scope="session")
def corpus(folder):
    return [row[:4] for row in read_table_rows(folder, "documents")]


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd):
    return create_dirty_df(spark, odd)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
