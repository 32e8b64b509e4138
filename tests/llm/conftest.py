"""Fixtures for the corpus operator tests."""

import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    """A seeded random number generator for reproducible test data."""
    return random.Random(7)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Directory with a small sample corpus."""
    return str(data_root / "sf0.01")
