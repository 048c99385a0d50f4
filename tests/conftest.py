import tempfile

import pytest

from tests.helpers import data_root


@pytest.fixture(scope="session")
def spark():
    data_root()
    from premia.session import checkpoint_dir, local_session

    session = local_session(cores="*", shuffle_partitions=8, app="premia-tests")
    session.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir(session) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="premia-ckpt-", dir="/tmp"))
    if not session.conf.get("spark.premia.workdir", None):
        session.conf.set("spark.premia.workdir", tempfile.mkdtemp(prefix="premia-work-", dir="/tmp"))
    yield session
    session.stop()
