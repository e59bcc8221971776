"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, write_documents


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    """Directory with the sample documents followed by ten copies of each edge-case text."""
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    return write_documents(
        tmp_path_factory.mktemp("corpus"), [*texts, *EDGE_CASE_TEXTS * 10]
    )
