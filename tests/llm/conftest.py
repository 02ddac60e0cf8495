"""Shared corpus fixtures for the training-data operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(request):
    """Return the directory containing the `documents`, `labels`, `pages` and `embeddings` tables."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--larger-tables"))
    )


@pytest.fixture(scope="session")
def stored(corpus_dir):
    """Return a function that reads a table from `corpus_dir` as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{corpus_dir}/{table_name}.parquet"
    ).to_pylist()
