"""Fixtures shared by all tests."""

import pytest

from tests.support.chain import Chain
from tests.support.sessions import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def chain(spark, tmp_path):
    """Return an empty synthetic chain for the test to populate."""
    return Chain(spark, tmp_path)
