import pytest


@pytest.fixture(scope="session")
def corpus_dir(telecom_dir: str) -> str:
    """Return the corpus data directory, which is shared with the telecom tables."""
    return telecom_dir
