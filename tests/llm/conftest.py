"""Snapshot fixture for the text operator tests."""

import pytest


@pytest.fixture(scope="session")
def corpus(snapshots: str) -> str:
    """Return the path to a snapshot with 1,000 documents."""
    return f"{snapshots}/sf0.01"
