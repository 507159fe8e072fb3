import os
import tempfile

import pytest

from applens.session import local_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the small 'odd' copy)."""
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("applens-tests", cores=8, shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        root = tempfile.mkdtemp(prefix="applens-tests-")
        session.sparkContext.setCheckpointDir(root)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="applens-run-")
