"""Synthetic corpus fixtures shared by the document operator tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.corpora import edge_case_documents, benchmark_items, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    """Path to a corpus with duplicate texts, passages, rows and ids, nulls, very long texts and column collisions."""
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"),
        edge_case_documents(),
        benchmark_items(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Path to a corpus with empty ``documents`` and ``benchmark`` tables."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(scope="module")
def pool():
    """Thread pool for running a module's Spark jobs concurrently, since they mostly wait on small stages."""
    with ThreadPoolExecutor(8) as executor:
        yield executor
