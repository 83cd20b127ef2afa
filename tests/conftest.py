import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from ledgerflow.session import local_session, shared_folder


@pytest.fixture(scope="session")
def spark():
    s = local_session("ledgerflow-tests", 8)
    shared_folder(s)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
