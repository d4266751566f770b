"""Test data fixtures for the corpus queries."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, read_rows, write_corpus


@pytest.fixture(scope="session")
def mixed_rows(small_dir) -> list[tuple]:
    """Return the edge-case rows combined with sample documents."""
    return EDGE_CASE_ROWS + [
        (doc_id + 100, text)
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
    ]


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, mixed_rows) -> str:
    labels = [
        (1, 1, 0),
        (2, None, None),
        (None, 1, 1),
        (3, 0, 1),
        (3, 0, 1),
        (4, 1, 0),
        (8, 0, 0),
        (8, 1, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        mixed_rows,
        labels,
        [None, "", "http://a.net/"],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-corpus"), [], [], [])
