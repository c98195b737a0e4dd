import os
import tempfile
from pathlib import Path

import pytest

from gradeframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gradeframe-tests-", dir="/tmp")
    session = build_session("local[8]", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="gradeframe-run-", dir="/tmp")
