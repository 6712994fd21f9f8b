import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to a corpus of 1,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Return the path to a corpus of 10,000 documents, large enough to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
