"""Fixtures for the corpus operators."""

from functools import partial

import pytest

from tests.llm.corpus import edge_case_documents, table, with_conflicting_columns


@pytest.fixture
def make_docs(spark, tmp_path):
    """Return a factory that builds a table from (doc_id, text) pairs or rows of another schema."""
    return partial(table, spark, tmp_path)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    return with_conflicting_columns(
        table(spark, tmp_path_factory.mktemp("odd"), edge_case_documents())
    )


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    return table(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="session")
def sample_corpus(samples):
    return str(samples / "sf0.01")
