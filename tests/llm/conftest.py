"""Shared data directory fixtures for the corpus operator tests."""

import pytest

from tests.llm.support import make_edge_case_documents, read_corpus, write_corpus


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, sample_dir) -> str:
    """Return a data directory containing both sample and edge-case documents."""
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        read_corpus(sample_dir) + make_edge_case_documents(),
    )


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory) -> str:
    """Return a data directory containing an empty documents table."""
    return write_corpus(tmp_path_factory.mktemp("no-documents"), [])
