import pytest

from rollbook.session import build_session
from tests import golden


@pytest.fixture(scope="session")
def spark():
    # The session is shared with any other suite in the same run and ends
    # with the process.
    return build_session(master="local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def golden_docs(spark):
    return golden.golden_documents(spark).cache()
